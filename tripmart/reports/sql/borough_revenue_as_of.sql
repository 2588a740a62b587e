-- Revenue by the borough that each pickup zone lay in at the time.
SELECT
    year, month, period.borough,
    count(*) AS trips,
    sum(total_amount) AS total_amount,
    count(*) FILTER (period.borough <> pickup_borough) AS moved_trips
FROM fact_trips
LEFT JOIN zone_history AS period
    ON period.id = pickup_locationid
    AND pickup_datetime::DATE >= valid_from AND pickup_datetime::DATE < coalesce(valid_to, 'infinity')
GROUP BY ALL
