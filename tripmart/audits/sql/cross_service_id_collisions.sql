-- The ids in the facts of both services.
SELECT
    id, vendorid, pickup_datetime,
    max(total_amount) FILTER (service_type = 'Yellow') AS yellow_total_amount,
    max(total_amount) FILTER (service_type = 'Green') AS green_total_amount,
    count(DISTINCT (pickup_locationid, dropoff_locationid)) = 1 AS same_route
FROM fact_trips
GROUP BY ALL
HAVING count(*) = 2
