-- The monthly revenue table of each set of facts.
SELECT
    scope, pickup_zone AS revenue_zone, year, month, service_type,
    sum(fare_amount) AS revenue_monthly_fare,
    sum(COLUMNS([
        'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee', 'improvement_surcharge', 'total_amount',
        'congestion_surcharge'
    ])) AS "revenue_monthly_\0",
    count(*) AS total_monthly_trips,
    avg(COLUMNS(['passenger_count', 'trip_distance'])) AS "avg_montly_\0"
FROM facts_by_scope
GROUP BY ALL
