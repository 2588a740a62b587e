-- Each service's ten busiest routes per month.
WITH ranked AS (
    SELECT
        service_type, year, month,
        row_number() OVER (
            PARTITION BY service_type, year, month ORDER BY count(*) DESC, pickup_locationid, dropoff_locationid
        )::INTEGER AS route_rank,
        pickup_locationid, dropoff_locationid, count(*) AS trips, year * 12 + month AS month_number
    FROM fact_trips
    GROUP BY service_type, year, month, pickup_locationid, dropoff_locationid
),
earlier AS (
    SELECT
        service_type, pickup_locationid, dropoff_locationid,
        month_number + 1 AS month_number, route_rank AS previous_rank
    FROM ranked
)
SELECT * EXCLUDE (month_number)
FROM ranked LEFT JOIN earlier USING (service_type, pickup_locationid, dropoff_locationid, month_number)
WHERE route_rank <= 10
