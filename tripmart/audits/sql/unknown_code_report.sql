-- The codes without a label in each file.
WITH codes AS (
    SELECT
        service_type, year, month,
        count(*) OVER (PARTITION BY service_type, year, month) AS file_rows,
        unnest(['ratecodeid', 'payment_type', 'trip_type']) AS column_name,
        unnest([6, 6, 2]) AS highest_code,
        try_cast(trunc(unnest([ratecodeid, payment_type, trip_type])) AS INTEGER) AS code
    FROM raw_records
)
SELECT service_type, year, month, column_name, code, count(*) AS records, count(*) / max(file_rows) AS share
FROM codes
WHERE (code IS NULL OR code NOT BETWEEN 1 AND highest_code) AND (service_type, column_name) <> ('Yellow', 'trip_type')
GROUP BY ALL
