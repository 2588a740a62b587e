-- Runs of consecutive editions that describe a zone alike.
WITH editions AS (
    SELECT edition_date, row_number() OVER (ORDER BY edition_date) AS edition FROM zone_csv_lines GROUP BY edition_date
),
numbered AS (
    SELECT *, edition - row_number() OVER (PARTITION BY id, borough, zone, service_zone ORDER BY edition) AS run
    FROM zones_per_edition JOIN editions USING (edition_date)
),
runs AS (
    SELECT id, borough, zone, service_zone, min(edition_date) AS valid_from, max(edition) + 1 AS edition
    FROM numbered
    GROUP BY id, borough, zone, service_zone, run
)
SELECT runs.* EXCLUDE (edition), edition_date AS valid_to FROM runs LEFT JOIN editions USING (edition)
