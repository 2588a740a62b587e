-- Demand and speed per year, borough and hour of the week.
WITH hours AS (
    SELECT
        year, pickup_borough, isodow(pickup_datetime)::INTEGER AS weekday, hour(pickup_datetime)::INTEGER AS hour,
        count(*) AS trips,
        sum(trip_distance) FILTER (isfinite(trip_distance) AND trip_distance > 0)
        / sum(seconds / 3600) FILTER (isfinite(trip_distance) AND trip_distance > 0) AS speed_mph
    FROM timed_facts
    GROUP BY ALL
)
SELECT * EXCLUDE (speed_mph), trips / sum(trips) OVER (PARTITION BY year, pickup_borough) AS share, speed_mph FROM hours
