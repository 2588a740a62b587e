-- What each service holds per pickup date.
SELECT
    service_type,
    pickup_datetime::DATE AS pickup_date,
    count(*) AS row_count,
    count(DISTINCT (year, month)) AS file_months,
    sum(total_amount) AS total_amount
FROM regular_records
GROUP BY ALL
