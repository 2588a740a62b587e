-- The wait from each dropoff to the service's next pickup in that zone.
WITH waits AS (
    SELECT
        arriving.service_type, arriving.year, arriving.dropoff_locationid,
        (epoch_us(leaving.pickup_datetime) - epoch_us(arriving.dropoff_datetime)) / 1e6 AS seconds
    FROM fact_trips AS arriving
    ASOF LEFT JOIN fact_trips AS leaving
        ON leaving.service_type = arriving.service_type AND leaving.pickup_locationid = arriving.dropoff_locationid
        AND arriving.dropoff_datetime < leaving.pickup_datetime
)
SELECT
    service_type, year, dropoff_locationid,
    count(*) AS dropoffs,
    count(seconds) AS followed,
    count(*) FILTER (seconds <= 600) AS within_10_minutes,
    avg(seconds) AS avg_wait_seconds
FROM waits
GROUP BY ALL
