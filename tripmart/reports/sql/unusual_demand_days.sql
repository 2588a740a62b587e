-- Each day against the median of the same weekday from three weeks before to three weeks after.
WITH compared AS (
    SELECT day.service_type, day.pickup_date, day.trips, median(peer.trips)::DOUBLE AS usual_trips
    FROM daily_trips_rolling AS day
    JOIN daily_trips_rolling AS peer
        ON peer.service_type = day.service_type AND peer.pickup_date - day.pickup_date IN (-21, -14, -7, 0, 7, 14, 21)
    GROUP BY ALL
)
SELECT
    *,
    trips / nullif(usual_trips, 0) - 1 AS trips_change,
    (trips - usual_trips) / sqrt(greatest(usual_trips, 1)) AS score
FROM compared
WHERE abs(trips - usual_trips) >= 0.25 * usual_trips AND abs(score) >= 4
