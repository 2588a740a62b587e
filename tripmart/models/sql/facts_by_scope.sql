-- The facts of each set of staged trips.
SELECT
    scope, trip.id, year, month, vendorid, service_type, pickup_locationid, dropoff_locationid,
    origin.borough AS pickup_borough, origin.zone AS pickup_zone,
    destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
    pickup_datetime, dropoff_datetime, rate_code, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
    payment_type, congestion_surcharge
FROM staged_by_scope AS trip
JOIN dim_zones AS origin ON origin.id = pickup_locationid
JOIN dim_zones AS destination ON destination.id = dropoff_locationid
WHERE start_of_month <= pickup_datetime AND pickup_datetime < dropoff_datetime AND dropoff_datetime <= end_of_month
