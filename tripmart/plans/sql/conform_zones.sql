-- The distinct rows of the lookup.
SELECT DISTINCT
    try_cast(locationid AS INTEGER) AS id,
    nullif(borough, '') AS borough,
    nullif(zone_name, '') AS zone,
    nullif(service_zone, '') AS service_zone
FROM taxi_zones
