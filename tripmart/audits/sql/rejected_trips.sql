-- The staged trips that are not facts, each with the first rule that it breaks.
SELECT
    service_type, id, year, month, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime,
    CASE
        WHEN NOT EXISTS (FROM dim_zones AS z WHERE z.id = pickup_locationid) THEN 'unknown_pickup_zone'
        WHEN NOT EXISTS (FROM dim_zones AS z WHERE z.id = dropoff_locationid) THEN 'unknown_dropoff_zone'
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
        WHEN dropoff_datetime <= pickup_datetime THEN 'non_positive_duration'
        WHEN pickup_datetime NOT BETWEEN start_of_month AND end_of_month THEN 'pickup_outside_month'
        ELSE 'dropoff_outside_month'
    END AS reason
FROM staged_trips ANTI JOIN fact_trips USING (service_type, id)
