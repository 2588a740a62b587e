-- Tips, distance and airport fares per borough route.
SELECT
    pickup_borough, dropoff_borough,
    count(*) AS trips,
    avg(tip_amount) AS avg_tip,
    avg(tip_amount) FILTER (payment_type = 'Credit Card') AS avg_card_tip,
    avg(trip_distance) AS avg_distance,
    avg((rate_code IN ('JFK', 'Newark'))::INTEGER) AS airport_share
FROM fact_trips
GROUP BY ALL
