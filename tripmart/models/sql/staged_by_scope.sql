-- The staged trips of several sets of records, each staged on its own across all of its months:
--   regular     both services as first delivered
--   reissued    the later yellow delivery
--   superseded  the first version of the months in that delivery
--   refreshed   both services once the later delivery has replaced those months
--   history     both services as first delivered, with the months in other layouts
WITH marked AS (
    SELECT
        *,
        service_type = 'Yellow'
            AND make_date(year, month, 1) IN (SELECT date_trunc('month', file_date) FROM yellow_trips_reissued)
            AS in_reissue
    FROM conformed_records
    WHERE vendorid IS NOT NULL
),
candidates AS (
    SELECT
        unnest(CASE
            WHEN source_table = 'yellow_trips_reissued' THEN ['reissued', 'refreshed']
            WHEN source_table IN ('yellow_trips_text', 'green_trips_retyped') THEN ['history']
            WHEN in_reissue THEN ['regular', 'superseded', 'history']
            ELSE ['regular', 'refreshed', 'history']
        END) AS scope,
        service_type,
        md5(vendorid || '-' || coalesce(pickup_datetime::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS id,
        vendorid, year, month, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
        pickup_datetime, dropoff_datetime, rate_code, passenger_count, trip_distance::DOUBLE AS trip_distance,
        store_and_fwd_flag, if(service_type = 'Yellow', 'Street-hail', trip_type) AS trip_type, payment_type,
        COLUMNS(['fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount'])::DOUBLE,
        ehail_fee::DOUBLE AS ehail_fee,
        COLUMNS(['improvement_surcharge', 'total_amount', 'congestion_surcharge'])::DOUBLE,
        if(service_type = 'Green', 0, airport_fee)::DOUBLE AS airport_fee,
        make_timestamp(year, month, 1, 0, 0, 0) AS start_of_month,
        last_day(make_date(year, month, 1)) + TIME '23:59:59' AS end_of_month
    FROM marked
)
SELECT * FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY scope, service_type, vendorid, pickup_datetime
    ORDER BY
        pickup_datetime BETWEEN start_of_month AND end_of_month DESC, dropoff_datetime NULLS LAST,
        airport_fee DESC, congestion_surcharge DESC, dropoff_locationid DESC, ehail_fee DESC, end_of_month DESC,
        extra DESC, fare_amount DESC, improvement_surcharge DESC, mta_tax DESC, passenger_count DESC,
        payment_type DESC, pickup_locationid DESC, rate_code DESC, store_and_fwd_flag DESC, tip_amount DESC,
        tolls_amount DESC, total_amount DESC, trip_distance DESC, trip_type DESC
)
