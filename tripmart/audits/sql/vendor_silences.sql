-- Each vendor's ten longest gaps between pickups.
WITH silences AS (
    SELECT
        service_type, vendorid, pickup_datetime AS silent_from,
        lead(pickup_datetime) OVER (PARTITION BY service_type, vendorid ORDER BY pickup_datetime) AS silent_until,
        (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
    FROM fact_trips
)
SELECT
    service_type, vendorid,
    row_number() OVER (PARTITION BY service_type, vendorid ORDER BY seconds DESC, silent_from)::INTEGER AS silence_rank,
    silent_from, silent_until, seconds
FROM silences
WHERE silent_until IS NOT NULL
QUALIFY silence_rank <= 10
