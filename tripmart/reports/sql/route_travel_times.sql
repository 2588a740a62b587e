-- Exact percentiles of each route's durations.
WITH routes AS (
    SELECT pickup_locationid, dropoff_locationid, count(*) AS trips, list(seconds ORDER BY seconds) AS sorted
    FROM timed_facts
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sorted),
    sorted[ceil(trips / 2)::BIGINT] AS median_seconds,
    sorted[ceil(9 * trips / 10)::BIGINT] AS p90_seconds,
    sorted[ceil(99 * trips / 100)::BIGINT] AS p99_seconds
FROM routes
