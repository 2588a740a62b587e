-- Least squares of the card tip on distance and an airport flag, by partialling out the flag.
WITH tipped AS (
    SELECT service_type, tip_amount AS tip, trip_distance AS miles, rate_code IN ('JFK', 'Newark') AS airport
    FROM fact_trips
    WHERE payment_type = 'Credit Card' AND isfinite(tip) AND tip >= 0 AND miles > 0 AND miles <= 100
),
partialled AS (
    SELECT *, miles - avg(miles) OVER (PARTITION BY service_type, airport) AS extra_miles FROM tipped
),
fitted AS (
    SELECT
        service_type, count(*) AS trips, count(*) FILTER (airport) AS airport_trips,
        avg(tip) FILTER (airport) - avg(tip) FILTER (NOT airport) AS raw_gap,
        if(raw_gap IS NOT NULL AND var_pop(extra_miles) > 1e-20, regr_slope(tip, extra_miles), NULL) AS per_mile,
        avg(tip) FILTER (NOT airport) - per_mile * avg(miles) FILTER (NOT airport) AS intercept,
        avg(tip) FILTER (airport) - per_mile * avg(miles) FILTER (airport) - intercept AS airport_premium
    FROM partialled
    GROUP BY service_type
)
SELECT service_type, trips, airport_trips, intercept, per_mile, airport_premium, raw_gap FROM fitted
