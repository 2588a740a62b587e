-- The failures and status of each data test.
WITH staged AS (
    SELECT
        *,
        'staging_' || lower(service_type) || '_trips' AS model,
        row_number() OVER (PARTITION BY service_type, id) AS occurrence
    FROM staged_trips
),
counted AS (
    SELECT
        model,
        unnest(['unique', 'not_null', 'not_null', 'not_null', 'relationships', 'relationships']) AS test,
        unnest(['id', 'id', 'year', 'month', 'pickup_locationid', 'dropoff_locationid']) AS column_name,
        'warn' AS severity,
        unnest([
            count(id) FILTER (occurrence = 2),
            count(occurrence) - count(id),
            count(occurrence) - count(year),
            count(occurrence) - count(month),
            count(pickup_locationid) FILTER (NOT EXISTS (FROM conform_zones AS z WHERE z.id = pickup_locationid)),
            count(dropoff_locationid) FILTER (NOT EXISTS (FROM conform_zones AS z WHERE z.id = dropoff_locationid))
        ]) AS failures
    FROM (VALUES ('staging_yellow_trips'), ('staging_green_trips')) AS models (model)
    LEFT JOIN staged USING (model)
    GROUP BY model
    UNION ALL
    SELECT
        'fact_trips_monthly', 'not_null', 'revenue_monthly_total_amount', 'error',
        count(*) - count(revenue_monthly_total_amount)
    FROM fact_trips_monthly
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted
