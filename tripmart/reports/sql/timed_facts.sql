-- The facts with their duration.
SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds FROM fact_trips
