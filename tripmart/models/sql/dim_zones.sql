-- The zones of known borough.
SELECT * REPLACE (replace(service_zone, 'Boro', 'Green') AS service_zone)
FROM conform_zones
WHERE borough IS NOT NULL AND borough <> 'Unknown'
