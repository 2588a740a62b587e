-- The city's trips and fares per month.
SELECT
    year, month,
    count(*) AS trips,
    count(*) FILTER (service_type = 'Yellow') AS yellow_trips,
    count(*) FILTER (service_type = 'Green') AS green_trips,
    sum(fare_amount) AS fare_amount,
    sum(total_amount) AS total_amount,
    avg(fare_amount) AS avg_fare
FROM fact_trips
GROUP BY ALL
