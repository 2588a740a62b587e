-- Chains of like facts whose pickups are at most a minute apart.
WITH signed AS (
    SELECT *, (service_type, vendorid, pickup_locationid, dropoff_locationid, trip_distance, total_amount) AS signature
    FROM fact_trips
    WHERE NOT isnan(trip_distance) AND NOT isnan(total_amount)
),
paused AS (
    SELECT *, pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY signature ORDER BY pickup_datetime) AS pause
    FROM signed
),
chained AS (
    SELECT
        *, count(*) FILTER (pause > INTERVAL 60 SECOND) OVER (PARTITION BY signature ORDER BY pickup_datetime) AS chain
    FROM paused
)
SELECT service_type, id, arg_min(id, pickup_datetime) OVER members AS first_id, count(*) OVER members AS group_size
FROM chained
WINDOW members AS (PARTITION BY signature, chain)
QUALIFY group_size > 1
