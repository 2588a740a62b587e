-- Each year's zones by revenue.
WITH zones AS (
    SELECT
        year, revenue_zone,
        coalesce(sum(revenue_monthly_total_amount) FILTER (isfinite(revenue_monthly_total_amount)), 0) AS revenue
    FROM fact_trips_monthly
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER ranked::INTEGER AS revenue_rank,
    revenue / nullif(sum(revenue) OVER (PARTITION BY year), 0) AS share,
    sum(revenue) OVER ranked / nullif(sum(revenue) OVER (PARTITION BY year), 0) AS cumulative_share
FROM zones
WINDOW ranked AS (PARTITION BY year ORDER BY revenue DESC, revenue_zone NULLS LAST)
