-- Statistics of each numeric column in each raw file.
WITH cells AS (
    FROM raw_records UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, congestion_surcharge, total_amount, airport_fee, ehail_fee
    ))
)
SELECT
    service_type, year, month, column_name,
    count(*) AS records,
    count(*) - count(cell) AS null_values,
    count(*) FILTER (NOT isfinite(cell)) AS non_finite_values,
    count(*) FILTER (isfinite(cell) AND cell < 0) AS negative_values,
    count(DISTINCT cell) FILTER (isfinite(cell)) AS distinct_values,
    min(cell) FILTER (isfinite(cell)) AS min_value,
    max(cell) FILTER (isfinite(cell)) AS max_value,
    avg(cell) FILTER (isfinite(cell)) AS mean_value
FROM cells
WHERE column_name <> if(service_type = 'Yellow', 'ehail_fee', 'airport_fee')
GROUP BY ALL
