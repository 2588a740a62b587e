-- Arrivals and departures per year, zone and hour of day.
WITH moves AS (
    SELECT year, pickup_locationid AS locationid, hour(pickup_datetime)::INTEGER AS hour, -1 AS inflow FROM fact_trips
    UNION ALL
    SELECT year, dropoff_locationid, hour(dropoff_datetime)::INTEGER, 1 FROM fact_trips
)
SELECT
    year, locationid, hour,
    count(*) FILTER (inflow < 0) AS departures,
    count(*) FILTER (inflow > 0) AS arrivals,
    sum(inflow)::BIGINT AS net_inflow,
    sum(sum(inflow)) OVER (PARTITION BY year, locationid ORDER BY hour)::BIGINT AS running_inflow
FROM moves
GROUP BY year, locationid, hour
