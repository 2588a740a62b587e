-- The trip keys that several records share.
SELECT
    service_type, vendorid, pickup_datetime,
    count(*) AS records,
    count(DISTINCT (dropoff_datetime, pulocationid, dolocationid)) AS journeys,
    count(DISTINCT (year, month)) AS file_months
FROM regular_records
WHERE vendorid IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
