-- The most trips under way at once per day, with each trip cut into the days that it touches.
WITH pieces AS (
    SELECT
        service_type, pickup_datetime, dropoff_datetime,
        unnest(range(pickup_datetime::DATE::TIMESTAMP, dropoff_datetime, INTERVAL 1 DAY)) AS midnight
    FROM fact_trips
),
changes AS (
    SELECT service_type, midnight, greatest(pickup_datetime, midnight) AS instant, 1 AS step FROM pieces
    UNION ALL
    SELECT service_type, midnight, dropoff_datetime, -1 FROM pieces
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY service_type, midnight ORDER BY instant)::BIGINT AS under_way FROM changes
)
SELECT
    service_type, midnight::DATE AS trip_date,
    max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
