-- The shift in the distribution of distances from each month to the next.
WITH binned AS (
    SELECT
        service_type, year, month,
        CASE
            WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 0
            WHEN trip_distance <= 0 THEN 1 WHEN trip_distance <= 1 THEN 2 WHEN trip_distance <= 2 THEN 3
            WHEN trip_distance <= 5 THEN 4 WHEN trip_distance <= 10 THEN 5 ELSE 6
        END AS bin,
        count(*) AS in_bin
    FROM fact_trips
    GROUP BY ALL
),
bins AS (
    SELECT service_type, year, month, sum(in_bin)::BIGINT AS trips, unnest(range(7)) AS bin
    FROM binned
    GROUP BY service_type, year, month
),
shares AS (
    SELECT *, year * 12 + month AS month_number, (coalesce(in_bin, 0) + 1) / (trips + 7) AS share
    FROM bins LEFT JOIN binned USING (service_type, year, month, bin)
)
SELECT p.service_type, p.year, p.month, p.trips, sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares AS p
LEFT JOIN shares AS q ON q.service_type = p.service_type AND q.bin = p.bin AND q.month_number = p.month_number - 1
GROUP BY ALL
