-- The facts, and those of them for which a record with the negated total exists.
WITH judged AS (
    SELECT
        service_type, year, month,
        if(isfinite(total_amount), total_amount, 0) AS amount,
        amount > 0 AND EXISTS (
            SELECT 1
            FROM regular_records AS record
            WHERE record.service_type = trip.service_type AND record.vendorid = trip.vendorid
                AND record.pickup_datetime = trip.pickup_datetime AND record.dropoff_datetime = trip.dropoff_datetime
                AND pulocationid = pickup_locationid AND dolocationid = dropoff_locationid
                AND record.total_amount = -trip.total_amount
        ) AS is_reversed
    FROM fact_trips AS trip
)
SELECT
    service_type, year, month,
    count(*) AS trips,
    count(*) FILTER (is_reversed) AS reversed_trips,
    sum(amount) AS gross_amount,
    sum(if(is_reversed, amount, 0)) AS reversed_amount,
    sum(if(is_reversed, 0, amount)) AS net_amount
FROM judged
GROUP BY ALL
