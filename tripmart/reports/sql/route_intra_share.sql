-- The trips that stay in their borough.
SELECT
    pickup_borough,
    count(*) AS trips,
    count(*) FILTER (dropoff_borough = pickup_borough) AS intra_trips,
    intra_trips / trips AS intra_share,
    intra_trips / (SELECT count(*) FROM fact_trips) AS share_of_all
FROM fact_trips
GROUP BY pickup_borough
