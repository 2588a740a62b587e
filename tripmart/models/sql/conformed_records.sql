-- The conformed records of every trip table, with the times under their common names.
-- NaN is told by its text: DuckDB answers isnan from Parquet statistics, which leave NaN out.
SELECT
    * EXCLUDE (ratecodeid) REPLACE (
        coalesce(store_and_fwd_flag, 'Unknown') AS store_and_fwd_flag,
        if(ehail_fee::VARCHAR NOT LIKE '%nan', ehail_fee, 0) AS ehail_fee,
        if(improvement_surcharge::VARCHAR NOT LIKE '%nan', improvement_surcharge, 0) AS improvement_surcharge,
        if(congestion_surcharge::VARCHAR NOT LIKE '%nan', congestion_surcharge, 0) AS congestion_surcharge,
        CASE payment_type
            WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided Trip' ELSE 'Unknown'
        END AS payment_type,
        CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE 'Unknown' END AS trip_type
    ),
    CASE ratecodeid
        WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
        WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride' ELSE 'Unknown'
    END AS rate_code
FROM typed_records
