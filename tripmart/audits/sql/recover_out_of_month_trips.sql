-- The trips that only the month rule rejects, within the months that their service has files for.
WITH covered AS (
    SELECT service_type, min(make_date(year, month, 1)) AS first_day, last_day(max(file_date)) AS final_day
    FROM raw_records
    GROUP BY ALL
)
SELECT
    service_type, id,
    year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month,
    trip.year AS file_year, trip.month AS file_month,
    CASE
        WHEN date_trunc('month', pickup_datetime) < start_of_month THEN 'late'
        WHEN date_trunc('month', pickup_datetime) > start_of_month THEN 'early'
        ELSE 'crosses_month_end'
    END AS cause,
    pickup_datetime, dropoff_datetime, total_amount
FROM staged_trips AS trip ANTI JOIN fact_trips USING (service_type, id) JOIN covered USING (service_type)
WHERE pickup_locationid IN (SELECT id FROM dim_zones) AND dropoff_locationid IN (SELECT id FROM dim_zones)
    AND dropoff_datetime > pickup_datetime AND pickup_datetime::DATE BETWEEN first_day AND final_day
