-- Every failure of a data test, with the key of its row.
WITH staged AS (
    SELECT *, 'staging_' || lower(service_type) || '_trips' AS model FROM staged_trips
),
tested AS (
    SELECT
        model,
        unnest(['not_null', 'not_null', 'not_null', 'relationships', 'relationships']) AS test,
        unnest(['id', 'year', 'month', 'pickup_locationid', 'dropoff_locationid']) AS column_name,
        'warn' AS severity, service_type, id, NULL::VARCHAR AS revenue_zone, year, month,
        unnest([NULL, NULL, NULL, pickup_locationid, dropoff_locationid]) AS locationid,
        unnest([id IS NULL, year IS NULL, month IS NULL, false, false]) AS is_missing
    FROM staged
)
SELECT * EXCLUDE (is_missing)
FROM tested
WHERE is_missing OR locationid IS NOT NULL AND NOT EXISTS (FROM conform_zones AS z WHERE z.id = locationid)
UNION ALL
SELECT model, 'unique', 'id', 'warn', service_type, id, NULL, NULL, NULL, NULL
FROM staged
GROUP BY model, service_type, id
HAVING count(id) > 1
UNION ALL
SELECT
    'fact_trips_monthly', 'not_null', 'revenue_monthly_total_amount', 'error',
    service_type, NULL, revenue_zone, year, month, NULL
FROM fact_trips_monthly
WHERE revenue_monthly_total_amount IS NULL
