-- Each charge's share of the payments per borough route.
WITH sums AS (
    SELECT
        pickup_borough, dropoff_borough, count(*) AS trips,
        sum(coalesce(COLUMNS('_amount$|_surcharge$|^extra$|^mta_tax$|^ehail_fee$'), 0))
    FROM fact_trips
    GROUP BY ALL
)
SELECT
    pickup_borough, dropoff_borough, trips, total_amount,
    fare_amount / nullif(total_amount, 0) AS fare_share,
    extra / nullif(total_amount, 0) AS extra_share,
    mta_tax / nullif(total_amount, 0) AS tax_share,
    tip_amount / nullif(total_amount, 0) AS tip_share,
    tolls_amount / nullif(total_amount, 0) AS tolls_share,
    (improvement_surcharge + congestion_surcharge + ehail_fee) / nullif(total_amount, 0) AS surcharge_share
FROM sums
