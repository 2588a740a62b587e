-- Conformed records under the columns of the yellow months.
SELECT
    source_table, vendorid, pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime,
    passenger_count, trip_distance, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
    year, month, rate_code
FROM conformed_records
