-- The records of every trip table in their target types, before codes are labelled and gaps filled.
WITH delivered AS (
    SELECT 'yellow_trips' AS source_table, * FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'yellow_trips_reissued' AS source_table, * FROM yellow_trips_reissued
    UNION ALL BY NAME
    SELECT 'yellow_trips_text' AS source_table, * FROM yellow_text_values
    UNION ALL BY NAME
    SELECT 'green_trips' AS source_table, * FROM green_trips
    UNION ALL BY NAME
    SELECT 'green_trips_retyped' AS source_table, * REPLACE (store_and_fwd_flag::VARCHAR AS store_and_fwd_flag)
    FROM green_trips_retyped
)
SELECT
    source_table,
    if(source_table LIKE 'yellow%', 'Yellow', 'Green') AS service_type,
    year(file_date)::INTEGER AS year,
    month(file_date)::INTEGER AS month,
    coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
    coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime,
    store_and_fwd_flag,
    meter_note,
    try_cast(trunc(COLUMNS([
        'vendorid', 'passenger_count', 'pulocationid', 'dolocationid', 'ratecodeid', 'payment_type', 'trip_type'
    ])) AS INTEGER),
    COLUMNS([
        'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
        'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'
    ])::FLOAT
FROM delivered
