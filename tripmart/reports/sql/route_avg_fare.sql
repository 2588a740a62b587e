-- Borough routes ranked by mean fare.
SELECT
    pickup_borough, dropoff_borough, count(*) AS trips, avg(fare_amount) AS avg_fare,
    rank() OVER (ORDER BY round(avg(fare_amount), 4) DESC NULLS LAST)::INTEGER AS fare_rank
FROM fact_trips
GROUP BY pickup_borough, dropoff_borough
