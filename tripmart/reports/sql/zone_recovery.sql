-- Each zone's 2021 against its 2019, and its first month back at half strength.
WITH months AS (
    SELECT pickup_locationid, year, month, make_date(year, month, 1) AS first_day, count(*) AS trips
    FROM fact_trips
    GROUP BY ALL
),
baseline AS (
    SELECT pickup_locationid, month, trips AS baseline_trips FROM months WHERE year = 2019
)
SELECT
    pickup_locationid,
    sum(trips) FILTER (year = 2019)::BIGINT AS trips_2019,
    coalesce(sum(trips) FILTER (year = 2021), 0)::BIGINT AS trips_2021,
    trips_2021 / trips_2019 AS recovery_ratio,
    min(first_day) FILTER (
        trips >= baseline_trips / 2 AND first_day > (SELECT make_date(year, month, 1) FROM trend_trough)
    ) AS half_recovered_on
FROM months LEFT JOIN baseline USING (pickup_locationid, month)
GROUP BY pickup_locationid
HAVING trips_2019 > 0
