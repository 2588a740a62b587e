-- The fares beyond 1.5 interquartile ranges of their route.
WITH fares AS (
    SELECT service_type, id, pickup_locationid, dropoff_locationid, fare_amount
    FROM fact_trips
    WHERE isfinite(fare_amount)
),
quartiles AS (
    SELECT
        pickup_locationid, dropoff_locationid,
        list(fare_amount ORDER BY fare_amount)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(fare_amount ORDER BY fare_amount)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM fares
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT * FROM fares JOIN quartiles USING (pickup_locationid, dropoff_locationid)
WHERE greatest(q1 - fare_amount, fare_amount - q3) > 1.5 * (q3 - q1)
