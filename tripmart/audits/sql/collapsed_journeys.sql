-- The journeys that meet every rule of the fact table and yet are not in it.
WITH journeys AS (
    SELECT
        service_type, md5(vendorid || '-' || pickup_datetime) AS id, year, month,
        pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid, pickup_datetime, dropoff_datetime,
        max(total_amount)::DOUBLE AS total_amount
    FROM regular_records
    WHERE vendorid IS NOT NULL
        AND pulocationid IN (SELECT id FROM dim_zones) AND dolocationid IN (SELECT id FROM dim_zones)
        AND make_date(year, month, 1) <= pickup_datetime AND pickup_datetime < dropoff_datetime
        AND dropoff_datetime <= last_day(make_date(year, month, 1)) + TIME '23:59:59'
    GROUP BY ALL
)
SELECT *
FROM journeys
ANTI JOIN fact_trips USING (service_type, id, pickup_locationid, dropoff_locationid, dropoff_datetime)
