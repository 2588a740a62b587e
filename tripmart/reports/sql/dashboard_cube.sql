-- Totals for every subset of the four filters.
SELECT
    year, service_type, pickup_borough, payment_type,
    count(*) AS trips,
    count(DISTINCT (pickup_locationid, dropoff_locationid)) AS routes,
    sum(total_amount) AS total_amount,
    avg(trip_distance) AS avg_distance
FROM fact_trips
GROUP BY CUBE (year, service_type, pickup_borough, payment_type)
HAVING count(*) > 0
