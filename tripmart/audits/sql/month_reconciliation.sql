-- Each file's records at each step towards the facts.
WITH steps AS (
    SELECT 'raw' AS step, service_type, year, month, vendorid, total_amount::DOUBLE AS total_amount FROM regular_records
    UNION ALL
    SELECT 'staged', service_type, year, month, vendorid, total_amount FROM staged_trips
    UNION ALL
    SELECT 'fact', service_type, year, month, vendorid, total_amount FROM fact_trips
)
SELECT
    service_type, year, month,
    count(*) FILTER (step = 'raw') AS raw_rows,
    count(*) FILTER (vendorid IS NULL) AS no_vendor,
    count(vendorid) FILTER (step = 'raw') - count(*) FILTER (step = 'staged') AS duplicates,
    count(*) FILTER (step = 'staged') - count(*) FILTER (step = 'fact') AS rejected,
    count(*) FILTER (step = 'fact') AS fact_rows,
    sum(total_amount) FILTER (step = 'raw') AS raw_total,
    sum(total_amount) FILTER (step = 'fact') AS fact_total
FROM steps
GROUP BY ALL
