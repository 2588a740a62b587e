-- The quietest month against the year before.
SELECT
    this.year, this.month, this.trips, this.fare_amount,
    this.trips / earlier.trips - 1 AS trips_change,
    this.fare_amount / nullif(earlier.fare_amount, 0) - 1 AS fare_change
FROM trend_monthly AS this
LEFT JOIN trend_monthly AS earlier ON earlier.year = this.year - 1 AND earlier.month = this.month
ORDER BY this.trips, this.year, this.month
LIMIT 1
