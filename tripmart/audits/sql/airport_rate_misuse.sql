-- The trips at an airport rate, and those of them with no airport at either end.
WITH rated AS (
    SELECT
        *,
        NOT EXISTS (
            SELECT 1
            FROM dim_zones AS zones
            WHERE service_zone = 'Airports' AND zones.id IN (pickup_locationid, dropoff_locationid)
        ) AS in_town
    FROM fact_trips
    WHERE rate_code IN ('JFK', 'Newark')
)
SELECT
    service_type, year, vendorid,
    count(*) AS airport_rate_trips,
    count(*) FILTER (in_town) AS town_trips,
    town_trips / airport_rate_trips AS town_share,
    sum(if(in_town AND isfinite(fare_amount), fare_amount, 0)) AS town_fare_amount
FROM rated
GROUP BY service_type, year, vendorid
