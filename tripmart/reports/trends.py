"""Monthly and daily demand trends, including decline, recovery and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import or_zero, relative_change, sum_where
from tripmart.functions.times import date_of, first_day_of_month
from tripmart.models.marts import is_service
from tripmart.operators.ranking import first_per_group, previous_step_value
from tripmart.services import GREEN, YELLOW

# The last full year before the downturn, and the year in which recovery is measured.
BASELINE_YEAR, RECOVERY_YEAR = 2019, 2021


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Aggregate trips, fares and revenue per month, including trip counts for each service."""
    return facts.groupBy("year", "month").agg(
        F.count("*").alias("trips"),
        F.count_if(is_service(YELLOW)).alias("yellow_trips"),
        F.count_if(is_service(GREEN)).alias("green_trips"),
        F.sum("fare_amount").alias("fare_amount"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def year_on_year(totals: DataFrame, *keys: str) -> DataFrame:
    """Compare trips and fares per ``keys`` and month with the same month exactly one year earlier.

    Here and in the next two reports, ``totals`` holds ``trips`` and ``fare_amount`` at monthly or finer grain.
    """
    prior = {
        f"prior_{name}": previous_step_value(name, [*keys, "month"], "year")
        for name in ("trips", "fare_amount")
    }
    changes = {
        "trips_change": relative_change("trips", "prior_trips"),
        "fare_change": relative_change("fare_amount", "prior_fare_amount"),
    }
    return _sum_trips_and_fares(totals, *keys).withColumns(prior).withColumns(changes)


def trough(totals: DataFrame) -> DataFrame:
    """Return the month with the fewest trips (the earliest on ties) and its year-over-year change."""
    return _find_trough_month(year_on_year(totals)).drop(
        "prior_trips", "prior_fare_amount"
    )


def recovery_by_month(
    totals: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Compute trip and fare ratios for each month after the baseline year against the same month in that year."""
    baseline = {
        f"baseline_{name}": _value_in_year(name, baseline_year, "month")
        for name in ("trips", "fare_amount")
    }
    return (
        _sum_trips_and_fares(totals)
        .withColumns(baseline)
        .filter(F.col("year") > baseline_year)
        .select(
            "year",
            "month",
            "trips",
            "baseline_trips",
            F.try_divide("trips", "baseline_trips").alias("trips_ratio"),
            F.try_divide("fare_amount", "baseline_fare_amount").alias("fare_ratio"),
            (F.col("trips") >= F.col("baseline_trips")).alias("recovered"),
        )
    )


def recovery_by_zone(
    facts: DataFrame, baseline_year: int = BASELINE_YEAR, year: int = RECOVERY_YEAR
) -> DataFrame:
    """Compare each pickup zone's trips in ``year`` with the baseline year.

    ``half_recovered_on`` is the first month after the citywide trough in which the zone reached at
    least half of its trip count for the same month of the baseline year.
    """
    zone_months = facts.groupBy("pickup_locationid", "year", "month").agg(
        F.count("*").alias("trips")
    )
    city_months = zone_months.groupBy("year", "month").agg(
        F.sum("trips").alias("trips")
    )
    month_start = first_day_of_month()
    is_half_recovered = (month_start > F.col("trough")) & (
        2 * F.col("trips") >= F.col("baseline")
    )

    baseline_trips = or_zero(_sum_in_year("trips", baseline_year))
    recovery_trips = or_zero(_sum_in_year("trips", year))
    return (
        zone_months.withColumn(
            "baseline",
            _value_in_year("trips", baseline_year, "pickup_locationid", "month"),
        )
        .withColumn(
            "trough", _find_trough_month(city_months).select(month_start).scalar()
        )
        .groupBy("pickup_locationid")
        .agg(
            baseline_trips.alias(f"trips_{baseline_year}"),
            recovery_trips.alias(f"trips_{year}"),
            F.try_divide(recovery_trips, baseline_trips).alias("recovery_ratio"),
            F.min(F.when(is_half_recovered, month_start)).alias("half_recovered_on"),
        )
        .filter(F.col(f"trips_{baseline_year}") > 0)
    )


def daily_series(facts: DataFrame) -> DataFrame:
    """Return gap-filled daily totals per service, with a 7-day moving average of trips and month-to-date revenue."""
    rolling_7d = (
        Window.partitionBy("service_type")
        .orderBy("pickup_date")
        .rowsBetween(-6, Window.currentRow)
    )
    month_to_date = Window.partitionBy(
        "service_type", F.trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    return _gap_filled_daily_totals(
        facts, "service_type", total_amount=F.sum("total_amount")
    ).withColumns(
        {
            "avg_trips_7d": F.avg("trips").over(rolling_7d),
            "month_to_date_amount": F.sum("total_amount").over(month_to_date),
        }
    )


def detect_demand_anomalies(
    facts: DataFrame,
    weeks_around: int = 3,
    min_change: float = 0.25,
    min_score: float = 4,
) -> DataFrame:
    """Find days when a service's trip count deviates sharply from the same weekday in the surrounding weeks.

    Typical causes are holidays, storms and missing files. ``usual_trips`` is a rolling median, which tracks
    sustained shifts and is robust to a single outlier. A day is flagged when its ``trips_change`` is large
    and its ``score``, in standard deviations of a Poisson count, is statistically significant.
    """
    weekday_window = Window.partitionBy(
        "service_type", F.weekday("pickup_date")
    ).orderBy("pickup_date")
    trips = F.col("trips")
    expected = F.col("usual_trips")
    z_score = (trips - expected) / F.sqrt(F.greatest(expected, F.lit(1)))
    return (
        _gap_filled_daily_totals(facts, "service_type")
        .withColumn(
            "usual_trips",
            F.percentile(trips, 0.5).over(
                weekday_window.rowsBetween(-weeks_around, weeks_around)
            ),
        )
        .filter(
            (F.abs(trips - expected) >= min_change * expected)
            & (F.abs(z_score) >= min_score)
        )
        .withColumns(
            {"trips_change": relative_change(trips, expected), "score": z_score}
        )
    )


def detect_demand_change_points(
    facts: DataFrame, key: str = "pickup_borough"
) -> DataFrame:
    """Find the ``break_date`` and size of the level shift in daily trips for each ``key``.

    Selects the two-segment split that minimizes squared error around the segment means, choosing
    the earliest on ties. Keys with only one day of data are omitted.
    """
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("pickup_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = F.count("*").over(preceding_window)
    trips_before = F.sum("trips").over(preceding_window)
    days_after = F.count("*").over(key_window) - days_before
    trips_after = F.sum("trips").over(key_window) - trips_before
    contrast = trips_before * days_after - trips_after * days_before
    splits = _gap_filled_daily_totals(facts, key).select(
        key,
        F.col("pickup_date").alias("break_date"),
        F.try_divide(trips_before, days_before).alias("daily_trips_before"),
        (trips_after / days_after).alias("daily_trips_after"),
        F.try_divide(contrast**2, days_before * days_after).alias("explained"),
    )
    best_splits = first_per_group(
        splits.filter("explained IS NOT NULL"),
        [key],
        [F.desc("explained"), "break_date"],
    )
    return best_splits.drop("explained").withColumn(
        "trips_change", relative_change("daily_trips_after", "daily_trips_before")
    )


def _gap_filled_daily_totals(
    facts: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Compute daily ``trips`` and other aggregates per ``key``, filling gaps in each key's date range with 0."""
    aggregates = {"trips": F.count("*"), **aggregates}
    next_active_day = F.lead("busy_day").over(
        Window.partitionBy(key).orderBy("busy_day")
    )
    has_trips = F.col("pickup_date") == F.col("busy_day")
    return (
        facts.groupBy(key, date_of("pickup_datetime").alias("busy_day"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn(
            "quiet_until", F.coalesce(F.date_sub(next_active_day, 1), "busy_day")
        )
        .withColumn("pickup_date", F.explode(F.sequence("busy_day", "quiet_until")))
        .select(
            key,
            "pickup_date",
            *(
                or_zero(F.when(has_trips, F.col(name))).alias(name)
                for name in aggregates
            ),
        )
    )


def _sum_trips_and_fares(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys, "year", "month").agg(
        *(F.sum(name).alias(name) for name in ("trips", "fare_amount"))
    )


def _find_trough_month(monthly_trips: DataFrame) -> DataFrame:
    return monthly_trips.orderBy("trips", "year", "month").limit(1)


def _sum_in_year(column: str, year: int) -> Column:
    return sum_where(column, F.col("year") == year)


def _value_in_year(column: str, year: int, *keys: str) -> Column:
    """Return ``column`` from the row for ``year`` with the same ``keys``."""
    return _sum_in_year(column, year).over(Window.partitionBy(*keys))
