-- Control totals of the three marts, and the worst test outcome.
WITH marts AS (
    SELECT 'dim_zones' AS table_name, count(*) AS row_count, NULL::BIGINT AS trips, NULL::DOUBLE AS total_amount
    FROM dim_zones
    UNION ALL
    SELECT 'fact_trips', count(*), count(*), sum(total_amount) FROM fact_trips
    UNION ALL
    SELECT
        'fact_trips_monthly', count(*), coalesce(sum(total_monthly_trips), 0)::BIGINT, sum(revenue_monthly_total_amount)
    FROM fact_trips_monthly
)
SELECT *, (SELECT arg_max(status, list_position(['pass', 'warn', 'error'], status)) FROM run_data_tests) AS test_status
FROM marts
