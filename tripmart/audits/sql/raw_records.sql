-- The regular records of both services with their raw values.
WITH both_services AS (
    SELECT 'Yellow' AS service_type, * RENAME (tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'Green' AS service_type, * RENAME (lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff)
    FROM green_trips
)
SELECT *, year(file_date)::INTEGER AS year, month(file_date)::INTEGER AS month FROM both_services
