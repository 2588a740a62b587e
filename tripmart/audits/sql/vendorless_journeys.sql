-- The journeys that meet every rule of the fact table, and of which no record names a vendor.
WITH journeys AS (
    SELECT
        service_type, year, month, pulocationid, dolocationid, pickup_datetime, dropoff_datetime,
        count(*) AS records, max(total_amount)::DOUBLE AS total_amount
    FROM regular_records
    WHERE vendorid IS NULL
        AND pulocationid IN (SELECT id FROM dim_zones) AND dolocationid IN (SELECT id FROM dim_zones)
        AND make_date(year, month, 1) <= pickup_datetime AND pickup_datetime < dropoff_datetime
        AND dropoff_datetime <= last_day(make_date(year, month, 1)) + TIME '23:59:59'
    GROUP BY ALL
)
SELECT * RENAME (pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid)
FROM (
    SELECT *
    FROM journeys
    ANTI JOIN (SELECT * FROM regular_records WHERE vendorid IS NOT NULL)
        USING (service_type, pulocationid, dolocationid, pickup_datetime, dropoff_datetime)
)
