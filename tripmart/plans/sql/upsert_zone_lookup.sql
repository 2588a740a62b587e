-- The stored zones with the newest edition laid over them.
WITH versions AS (
    SELECT id, (borough, zone, service_zone) AS description, false AS is_new FROM conform_zones WHERE id IS NOT NULL
    UNION ALL
    SELECT id, (borough, zone, service_zone), true
    FROM zones_per_edition
    WHERE edition_date = (SELECT max(edition_date) FROM zone_csv_lines)
)
SELECT
    id,
    last(description ORDER BY is_new)[1] AS borough,
    last(description ORDER BY is_new)[2] AS zone,
    last(description ORDER BY is_new)[3] AS service_zone,
    CASE
        WHEN count(*) = 1 THEN if(bool_or(is_new), 'inserted', 'kept')
        ELSE if(count(DISTINCT description) = 2, 'updated', 'unchanged')
    END AS action
FROM versions
GROUP BY id
