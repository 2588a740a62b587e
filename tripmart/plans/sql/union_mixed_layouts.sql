-- Control totals of each service's months in all layouts.
SELECT
    service_type, year, month,
    count(*) AS row_count,
    count(vendorid) AS with_vendor,
    count(pickup_datetime) AS with_pickup,
    sum(passenger_count)::BIGINT AS passenger_count,
    sum(total_amount) AS total_amount,
    sum(congestion_surcharge) AS congestion_surcharge
FROM conformed_records
WHERE source_table <> 'yellow_trips_reissued'
GROUP BY ALL
