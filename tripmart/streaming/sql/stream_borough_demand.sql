-- Pickups per borough in one-hour windows that start every half hour.
WITH placed AS (
    SELECT borough, time_bucket(INTERVAL 30 MINUTE, pickup) - to_minutes(unnest([0, 30])) AS window_start, total_amount
    FROM raw_records JOIN dim_zones ON id = pulocationid
    WHERE pickup IS NOT NULL
)
SELECT borough, window_start, count(*) AS pickups, sum(total_amount) AS total_amount FROM placed GROUP BY ALL
