-- Each file's records by the months between their pickup and the file.
SELECT
    service_type, year, month,
    ((year - year(pickup)) * 12 + month - month(pickup))::INTEGER AS lag_months,
    count(*) AS records,
    count(*) FILTER (store_and_fwd_flag = 'Y') AS held_records
FROM raw_records
GROUP BY ALL
