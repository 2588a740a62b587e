-- The rows of each dataset in the raw area.
SELECT 'yellow_tripdata' AS dataset, strftime(file_date, '%Y-%m') AS file_month, count(*) AS row_count
FROM yellow_trips GROUP BY file_month
UNION ALL
SELECT 'green_tripdata', strftime(file_date, '%Y-%m') AS file_month, count(*) FROM green_trips GROUP BY file_month
UNION ALL
SELECT 'taxi_zone', NULL, count(*) FROM taxi_zones
