-- The zones and months whose trips or revenue differ between the two versions of the reissued months.
SELECT
    year, month, pickup_zone AS revenue_zone,
    count(*) FILTER (scope = 'superseded') AS trips_before,
    count(*) FILTER (scope = 'reissued') AS trips_after,
    coalesce(sum(total_amount) FILTER (scope = 'superseded' AND isfinite(total_amount)), 0) AS amount_before,
    coalesce(sum(total_amount) FILTER (scope = 'reissued' AND isfinite(total_amount)), 0) AS amount_after
FROM facts_by_scope
WHERE scope IN ('superseded', 'reissued')
GROUP BY ALL
HAVING trips_before <> trips_after OR abs(amount_after - amount_before) > 0.005
