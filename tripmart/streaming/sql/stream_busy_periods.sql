-- Runs of yellow pickups in a zone without a pause above 30 minutes.
WITH paused AS (
    SELECT pulocationid, pickup, pickup - lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) AS pause
    FROM raw_records
    WHERE service_type = 'Yellow' AND pulocationid IS NOT NULL AND pickup IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY pulocationid ORDER BY pickup) AS period
    FROM paused
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS pickups
FROM numbered
GROUP BY pulocationid, period
HAVING count(*) >= 2
