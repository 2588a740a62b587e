-- Faulty records per service, file month and vendor.
WITH judged AS (
    SELECT
        *,
        least(pickup, dropoff) < make_date(year, month, 1)
        OR greatest(pickup, dropoff) > last_day(file_date) + TIME '23:59:59' AS outside,
        pulocationid IN (SELECT id FROM dim_zones) AND dolocationid IN (SELECT id FROM dim_zones) AS located
    FROM raw_records
)
SELECT
    service_type, year, month, vendorid,
    count(*) AS records,
    count(*) - count(*) FILTER (dropoff > pickup) AS bad_duration,
    count(*) FILTER (outside) AS outside_month,
    count(*) - count(*) FILTER (located) AS unknown_zone
FROM judged
GROUP BY ALL
