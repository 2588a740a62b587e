-- The facts as they are with the newest edition merged into the zones.
SELECT
    service_type, trip.id, year, month, pickup_locationid, dropoff_locationid,
    origin.borough AS pickup_borough, origin.zone AS pickup_zone,
    destination.borough AS dropoff_borough, destination.zone AS dropoff_zone, total_amount
FROM staged_trips AS trip
JOIN upsert_zone_lookup AS origin ON origin.id = pickup_locationid AND origin.borough <> 'Unknown'
JOIN upsert_zone_lookup AS destination ON destination.id = dropoff_locationid AND destination.borough <> 'Unknown'
WHERE start_of_month <= pickup_datetime AND pickup_datetime < dropoff_datetime AND dropoff_datetime <= end_of_month
