-- Each yellow month before and after the later delivery replaces whole months.
WITH deliveries AS (
    SELECT source_table, year, month, count(*) AS row_count, sum(total_amount) AS total_amount
    FROM conformed_records
    GROUP BY ALL
)
SELECT
    year, month,
    CASE
        WHEN new.row_count IS NULL THEN 'untouched' WHEN old.row_count IS NULL THEN 'added' ELSE 'replaced'
    END AS action,
    coalesce(old.row_count, 0) AS rows_before,
    coalesce(new.row_count, old.row_count) AS rows_after,
    if(new.row_count IS NULL, old.total_amount, new.total_amount) AS total_amount
FROM (FROM deliveries WHERE source_table = 'yellow_trips') AS old
FULL JOIN (FROM deliveries WHERE source_table = 'yellow_trips_reissued') AS new USING (year, month)
