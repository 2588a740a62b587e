-- The lowest hundredth of the ids of each service and month.
SELECT
    service_type, id, year, month, pickup_borough, dropoff_borough, total_amount,
    count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS weight
FROM fact_trips
WINDOW stratum AS (PARTITION BY service_type, year, month)
QUALIFY row_number() OVER (stratum ORDER BY id) <= ceil(count(*) OVER stratum / 100)
