-- Each service's pickups per service area and month.
SELECT
    year, month, service_zone,
    count(*) FILTER (service_type = 'Yellow') AS yellow_trips,
    count(*) FILTER (service_type = 'Green') AS green_trips,
    count(*) FILTER (service_type = 'Green' AND trip_type = 'Street-hail') AS green_street_hails,
    count(*) FILTER (service_type = 'Green' AND trip_type = 'Dispatch') AS green_dispatches,
    avg((service_type = 'Green')::INTEGER) AS green_share
FROM fact_trips JOIN dim_zones ON dim_zones.id = pickup_locationid
GROUP BY ALL
