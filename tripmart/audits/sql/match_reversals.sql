-- Negative and positive records per trip and amount.
SELECT
    service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, abs(total_amount) AS amount,
    count(*) FILTER (total_amount < 0) AS reversals,
    count(*) FILTER (total_amount > 0) AS charges,
    greatest(-sum(sign(total_amount)), 0)::BIGINT AS unmatched
FROM regular_records
WHERE isfinite(total_amount)
GROUP BY ALL
HAVING reversals > 0
