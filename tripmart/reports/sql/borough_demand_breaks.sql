-- Of all ways to cut a borough's days in two, the one whose two means explain most of the variance.
WITH days AS (
    SELECT pickup_borough, pickup_datetime::DATE AS day, count(*) AS trips FROM fact_trips GROUP BY ALL
),
cuts AS (
    SELECT
        pickup_borough, min(day) AS first_day, max(day) AS last_day,
        unnest(generate_series(min(day) + 1, max(day), INTERVAL 1 DAY))::DATE AS break_date
    FROM days
    GROUP BY pickup_borough
),
sides AS (
    SELECT
        pickup_borough, break_date, break_date - first_day AS days_before, last_day - break_date + 1 AS days_after,
        sum(trips) FILTER (day < break_date) AS trips_before, sum(trips) FILTER (day >= break_date) AS trips_after
    FROM cuts JOIN days USING (pickup_borough)
    GROUP BY ALL
)
SELECT
    pickup_borough, break_date,
    trips_before / days_before AS daily_trips_before,
    trips_after / days_after AS daily_trips_after,
    daily_trips_after / daily_trips_before - 1 AS trips_change
FROM sides
QUALIFY 1 = row_number() OVER (
    PARTITION BY pickup_borough
    ORDER BY pow(trips_before * days_after - trips_after * days_before, 2) / (days_before * days_after) DESC, break_date
)
