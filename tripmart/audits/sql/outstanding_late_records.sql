-- Each pickup month's records by the file that they came in, and the usual share of the files that are not there.
WITH filed AS (
    SELECT
        service_type, year * 12 + month - 1 AS file_month,
        year(pickup_datetime) * 12 + month(pickup_datetime) - 1 AS pickup_month, count(*) AS records
    FROM regular_records
    GROUP BY ALL
),
delivered AS (
    SELECT service_type, file_month, coalesce(sum(records) FILTER (pickup_month = file_month), 0) AS punctual
    FROM filed
    GROUP BY ALL
),
rates AS (
    SELECT
        own.service_type, later.file_month - own.file_month AS lag,
        coalesce(sum(records), 0) / nullif(sum(own.punctual), 0) AS rate
    FROM delivered AS own
    JOIN delivered AS later ON later.service_type = own.service_type AND later.file_month >= own.file_month
    LEFT JOIN filed ON filed.service_type = own.service_type
        AND filed.pickup_month = own.file_month AND filed.file_month = later.file_month
    GROUP BY ALL
),
calendar AS (
    SELECT service_type, unnest(generate_series(min(file_month), max(file_month))) AS number
    FROM delivered
    GROUP BY service_type
),
months AS (
    SELECT
        service_type, number, list(file_month) AS files, max(punctual) FILTER (file_month = number) AS own_records,
        (
            arg_max(punctual, file_month) FILTER (file_month <= number)
            + arg_min(punctual, file_month) FILTER (file_month >= number)
        ) / 2 AS usual_records
    FROM calendar JOIN delivered USING (service_type)
    GROUP BY ALL
),
late AS (
    SELECT service_type, pickup_month AS number, sum(records) AS records
    FROM filed
    WHERE file_month > pickup_month
    GROUP BY ALL
)
SELECT
    service_type, (number // 12)::INTEGER AS year, (number % 12 + 1)::INTEGER AS month,
    coalesce(own_records, 0)::BIGINT AS punctual_records, coalesce(records, 0)::BIGINT AS late_records,
    coalesce(sum(usual_records * rate) FILTER (NOT list_contains(files, number + lag)), 0) AS outstanding_records,
    if(own_records IS NULL, 'missing', 'delivered') AS status
FROM months
JOIN rates USING (service_type)
LEFT JOIN late USING (service_type, number)
GROUP BY ALL
