-- Each month after 2019 against the same month of 2019.
SELECT
    this.year, this.month, this.trips,
    baseline.trips AS baseline_trips,
    this.trips / baseline.trips AS trips_ratio,
    this.fare_amount / nullif(baseline.fare_amount, 0) AS fare_ratio,
    this.trips >= baseline.trips AS recovered
FROM trend_monthly AS this
LEFT JOIN trend_monthly AS baseline ON baseline.year = 2019 AND baseline.month = this.month
WHERE this.year > 2019
