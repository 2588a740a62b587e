-- Least squares of the standard fare on distance and minutes, by partialling out the distance.
WITH metered AS (
    SELECT service_type, year, fare_amount AS fare, trip_distance AS miles, seconds / 60 AS minutes
    FROM timed_facts
    WHERE rate_code = 'Standard Rate' AND miles > 0 AND miles <= 100 AND fare > 0 AND fare <= 500
        AND minutes BETWEEN 1 AND 180
),
partialled AS (
    SELECT *, minutes - miles * regr_slope(minutes, miles) OVER (PARTITION BY service_type, year) AS delay FROM metered
),
fitted AS (
    SELECT
        service_type, year,
        if(var_pop(nullif(delay, 'NaN')) > 1e-12 * var_pop(minutes), regr_slope(fare, nullif(delay, 'NaN')), NULL)
            AS per_minute,
        regr_slope(fare, miles) - per_minute * regr_slope(minutes, miles) AS per_mile,
        avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_fare
    FROM partialled
    GROUP BY service_type, year
)
SELECT
    service_type, year, count(*) AS trips, base_fare, per_mile, per_minute,
    sqrt(avg(pow(fare - base_fare - per_mile * miles - per_minute * minutes, 2))) AS rmse
FROM metered JOIN fitted USING (service_type, year)
GROUP BY ALL
