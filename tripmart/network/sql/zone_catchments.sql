-- The zones that are connected through their main destinations, per year.
WITH RECURSIVE zones AS (
    SELECT DISTINCT year, unnest([pickup_locationid, dropoff_locationid]) AS locationid FROM fact_trips
),
main AS (
    SELECT year, pickup_locationid AS locationid, dropoff_locationid AS main_destination
    FROM fact_trips
    WHERE pickup_locationid <> dropoff_locationid
    GROUP BY year, pickup_locationid, dropoff_locationid
    QUALIFY row_number() OVER (PARTITION BY year, pickup_locationid ORDER BY count(*) DESC, dropoff_locationid) = 1
),
links AS (
    SELECT year, unnest([locationid, main_destination]) AS fellow, unnest([main_destination, locationid]) AS further
    FROM main
),
connected AS (
    SELECT year, locationid, locationid AS fellow FROM zones
    UNION
    SELECT year, locationid, further FROM connected JOIN links USING (year, fellow)
)
SELECT year, locationid, main_destination, min(fellow) AS catchment_id, count(*) AS catchment_size
FROM connected LEFT JOIN main USING (year, locationid)
GROUP BY ALL
