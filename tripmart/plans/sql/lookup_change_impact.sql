-- Each trip with sound times, placed under the zones in use and under the merged lookup.
WITH merged_zones AS (
    SELECT * FROM upsert_zone_lookup WHERE borough <> 'Unknown'
),
placed AS (
    SELECT
        service_type, year, month,
        if(isfinite(total_amount), total_amount, 0) AS amount,
        old_origin.id IS NOT NULL AND old_destination.id IS NOT NULL AS was_fact,
        new_origin.id IS NOT NULL AND new_destination.id IS NOT NULL AS is_fact,
        old_origin.zone IS DISTINCT FROM new_origin.zone AS has_other_name,
        old_origin.borough <> new_origin.borough
            OR old_destination.borough <> new_destination.borough AS has_other_borough
    FROM staged_trips
    LEFT JOIN dim_zones AS old_origin ON old_origin.id = pickup_locationid
    LEFT JOIN dim_zones AS old_destination ON old_destination.id = dropoff_locationid
    LEFT JOIN merged_zones AS new_origin ON new_origin.id = pickup_locationid
    LEFT JOIN merged_zones AS new_destination ON new_destination.id = dropoff_locationid
    WHERE start_of_month <= pickup_datetime AND pickup_datetime < dropoff_datetime AND dropoff_datetime <= end_of_month
)
SELECT
    service_type, year, month,
    count(*) FILTER (was_fact) AS fact_trips,
    count(*) FILTER (was_fact AND NOT is_fact) AS dropped_trips,
    count(*) FILTER (is_fact AND NOT was_fact) AS admitted_trips,
    count(*) FILTER (was_fact AND is_fact AND has_other_name) AS renamed_trips,
    count(*) FILTER (was_fact AND is_fact AND has_other_borough) AS moved_trips,
    sum(amount * (is_fact::INTEGER - was_fact::INTEGER)) AS amount_change
FROM placed
GROUP BY ALL
