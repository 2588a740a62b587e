-- Conformed records under the columns of the green months.
SELECT
    source_table, vendorid, pickup_datetime AS lpep_pickup_datetime, dropoff_datetime AS lpep_dropoff_datetime,
    store_and_fwd_flag, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
    congestion_surcharge, year, month, rate_code, meter_note
FROM conformed_records
