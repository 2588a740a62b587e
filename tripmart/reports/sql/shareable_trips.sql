-- The trips with another on the same route within five minutes.
WITH counted AS (
    SELECT
        year, month, pickup_borough,
        count(*) OVER (
            PARTITION BY pickup_locationid, dropoff_locationid ORDER BY pickup_datetime
            RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
        ) - 1 AS partners
    FROM fact_trips
)
SELECT
    year, month, pickup_borough,
    count(*) AS trips,
    count(*) FILTER (partners > 0) AS shareable,
    sum(partners)::BIGINT AS partner_links,
    max(partners) AS max_partners
FROM counted
GROUP BY ALL
