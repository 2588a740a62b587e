-- The staged trips whose charges miss their total by over half a cent.
SELECT
    service_type, id, vendorid, year, month, total_amount,
    list_sum([
        0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
        congestion_surcharge, airport_fee
    ]) AS charges
FROM staged_trips
WHERE isfinite(total_amount) AND isfinite(charges) AND abs(total_amount - charges) > 0.005
