-- Each month of 2019 to 2021 for each service, loaded or missing.
WITH months AS (
    SELECT
        unnest(['Yellow', 'Green']) AS service_type,
        (2019 + n // 12)::INTEGER AS year, (n % 12 + 1)::INTEGER AS month
    FROM range(36) AS numbers (n)
)
SELECT
    service_type, year, month,
    if(count(source_table) > 0, 'loaded', 'missing') AS status,
    count(source_table) AS row_count,
    sum(total_amount) AS total_amount
FROM months LEFT JOIN regular_records USING (service_type, year, month)
GROUP BY ALL
