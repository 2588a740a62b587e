-- The ends of staged trips whose location the lookup lacks.
SELECT service_type, ends.id, column_name, locationid, year, month
FROM (
    UNPIVOT (FROM staged_trips) ON pickup_locationid, dropoff_locationid INTO NAME column_name VALUE locationid
) AS ends
ANTI JOIN conform_zones AS z ON z.id = locationid
