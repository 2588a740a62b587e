-- Every day from each service's first file month through its last, and whether its own file has a pickup on it.
WITH file_months AS (
    SELECT service_type, make_date(year, month, 1) AS first_day, count(*) AS records FROM regular_records GROUP BY ALL
),
days AS (
    SELECT service_type, unnest(generate_series(min(first_day), last_day(max(first_day)), INTERVAL 1 DAY))::DATE AS day
    FROM file_months
    GROUP BY service_type
),
busy_days AS (
    SELECT DISTINCT service_type, pickup_datetime::DATE AS day, true AS is_busy
    FROM regular_records
    WHERE year(pickup_datetime) = year AND month(pickup_datetime) = month
),
months AS (
    SELECT
        service_type, date_trunc('month', day)::DATE AS first_day, count(*) AS days_in_month,
        count(*) FILTER (is_busy IS NULL) AS empty_days, min(day) FILTER (is_busy IS NULL) AS first_empty_day
    FROM days LEFT JOIN busy_days USING (service_type, day)
    GROUP BY ALL
)
SELECT
    service_type, year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
    CASE WHEN records IS NULL THEN 'missing' WHEN empty_days > 0 THEN 'gaps' ELSE 'complete' END AS status,
    coalesce(records, 0) AS records, empty_days::INTEGER AS empty_days, first_empty_day,
    coalesce(records, 0) / days_in_month
        / lag(records / days_in_month) OVER (PARTITION BY service_type ORDER BY first_day) - 1 AS volume_change
FROM months LEFT JOIN file_months USING (service_type, first_day)
