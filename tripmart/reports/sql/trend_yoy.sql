-- Each service's months against the year before.
WITH months AS (
    SELECT service_type, year, month, count(*) AS trips, sum(fare_amount) AS fare_amount FROM fact_trips GROUP BY ALL
),
earlier AS (
    SELECT service_type, year + 1 AS year, month, trips AS prior_trips, fare_amount AS prior_fare_amount FROM months
)
SELECT *, trips / prior_trips - 1 AS trips_change, fare_amount / nullif(prior_fare_amount, 0) - 1 AS fare_change
FROM months LEFT JOIN earlier USING (service_type, year, month)
