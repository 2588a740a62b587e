-- Each month's fares against the year before. The price effect values every trip at its route's former mean.
WITH fares AS (
    SELECT service_type, year, month, pickup_borough, dropoff_borough, fare_amount
    FROM fact_trips
    WHERE isfinite(fare_amount)
),
former_routes AS (
    SELECT service_type, year + 1 AS year, month, pickup_borough, dropoff_borough, avg(fare_amount) AS former_fare
    FROM fares
    GROUP BY ALL
),
months AS (
    SELECT
        service_type, year, month, count(*) AS trips, sum(fare_amount) AS fare_amount,
        coalesce(sum(fare_amount - former_fare), 0) AS price_effect
    FROM fares LEFT JOIN former_routes USING (service_type, year, month, pickup_borough, dropoff_borough)
    GROUP BY ALL
)
SELECT
    later.service_type, later.year, later.month,
    earlier.fare_amount AS prior_fare_amount,
    (later.trips / earlier.trips - 1) * earlier.fare_amount AS volume_effect,
    later.fare_amount - later.price_effect - later.trips / earlier.trips * earlier.fare_amount AS mix_effect,
    later.price_effect,
    later.fare_amount
FROM months AS later
JOIN months AS earlier
    ON earlier.service_type = later.service_type AND earlier.year = later.year - 1 AND earlier.month = later.month
