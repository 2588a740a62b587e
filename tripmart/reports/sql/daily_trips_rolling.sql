-- Each service's days without gaps.
WITH calendar AS (
    SELECT
        service_type,
        unnest(generate_series(min(pickup_datetime::DATE), max(pickup_datetime::DATE), INTERVAL 1 DAY))::DATE
            AS pickup_date
    FROM fact_trips
    GROUP BY service_type
),
days AS (
    SELECT service_type, pickup_date, count(id) AS trips, coalesce(sum(total_amount), 0) AS total_amount
    FROM calendar
    LEFT JOIN (SELECT *, pickup_datetime::DATE AS pickup_date FROM fact_trips) USING (service_type, pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    avg(trips) OVER (PARTITION BY service_type ORDER BY pickup_date ROWS 6 PRECEDING) AS avg_trips_7d,
    sum(total_amount) OVER (PARTITION BY service_type, last_day(pickup_date) ORDER BY pickup_date)
        AS month_to_date_amount
FROM days
