"""Demand forecasting: short-term daily forecasts and counterfactual estimates of demand lost in a downturn."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions.columns import explode_rows
from tripmart.functions.numbers import finite_sum, or_zero, sum_where
from tripmart.functions.times import date_of, first_day_of_month, month_index
from tripmart.models.marts import SERVICE_MONTH
from tripmart.operators.ranking import previous_step_value
from tripmart.runtime import materialize
from tripmart.sources.monthly import Month

SLUMP_START = Month(2020, 3)
SLUMP_END = Month(2020, 12)

_LEVEL_HALF_LIFE_WEEKS = 2
_PATTERN_HALF_LIFE_WEEKS = 12
# A borough's own weekday seasonality outweighs the citywide prior above this many trips per weekday.
_SEASONALITY_PRIOR_TRIPS = 200

_MEASURES = ("trips", "fares")
# Each service's trips and fares are forecast as separate time series.
_SERIES_KEY = ("service_type", "measure")
# For fitting, a zone's monthly mean fare is capped at these multiples of the zone and service medians.
_ZONE_FARE_FACTOR, _SERVICE_FARE_FACTOR = 2, 10


def backtest_daily_forecast(facts: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast each borough's last ``horizon_days`` from earlier data and return forecasts alongside actuals.

    The forecast is the borough's level times its weekday seasonality. Both are fitted on all earlier days,
    with weights decaying exponentially by week. Small boroughs shrink toward the citywide seasonality.
    """
    train_trips = F.col("seen")
    seasonality = F.col("pattern")
    city_window = Window.partitionBy("origin")
    city_weekday_window = Window.partitionBy("weekday")
    borough_window = Window.partitionBy("pickup_borough")
    borough_weekday_window = Window.partitionBy("pickup_borough", "weekday")
    weeks_ago = F.when(
        train_trips.isNotNull(), F.floor(F.datediff("origin", "pickup_date") / 7)
    )
    level_weight, seasonal_weight = (
        F.pow(0.5, weeks_ago / half_life)
        for half_life in (_LEVEL_HALF_LIFE_WEEKS, _PATTERN_HALF_LIFE_WEEKS)
    )

    def weighted_mean(window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum(seasonal_weight * train_trips).over(window),
            F.sum(seasonal_weight).over(window),
        )

    city_seasonality = F.coalesce(
        F.try_divide(weighted_mean(city_weekday_window), weighted_mean(city_window)),
        F.lit(1),
    )
    weekday_trips = or_zero(
        F.sum(seasonal_weight * train_trips).over(borough_weekday_window)
    )
    baseline_trips = or_zero(
        F.sum(seasonal_weight).over(borough_weekday_window)
    ) * weighted_mean(borough_window)
    borough_seasonality = (
        weekday_trips + _SEASONALITY_PRIOR_TRIPS * city_seasonality
    ) / (baseline_trips + _SEASONALITY_PRIOR_TRIPS)
    level = F.sum(level_weight * train_trips).over(borough_window) / F.sum(
        level_weight * seasonality
    ).over(borough_window)
    return (
        _build_backtest_series(facts, horizon_days)
        .withColumn("pattern", borough_seasonality)
        .withColumn("forecast_trips", level * seasonality)
        .filter("pickup_date > origin")
        .select("pickup_borough", "pickup_date", "actual_trips", "forecast_trips")
    )


def estimate_lost_demand(
    facts: DataFrame,
    file_months: DataFrame,
    start: Month = SLUMP_START,
    end: Month = SLUMP_END,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate lost trips and fares per pickup zone from ``start`` through ``end``, with prediction intervals.

    The loss is measured against a forecast fitted on earlier months: each service's seasonality and
    trend, allocated to zones by historical share. The interval covers both the zone's own variance
    and the service's forecast error. Zones without earlier trips are omitted.

    ``file_months`` lists the months with a source file per service. A listed month without facts is a total
    loss. A month without a file is excluded from both actuals and forecast; ``months_covered`` and
    ``months_missing`` are summed over the zone's services. ``actual_fares`` sums every finite fare;
    outliers are capped only for fitting.
    """
    in_range = month_index() <= end.number
    years_since_start = (month_index() - start.number) / 12
    monthly = materialize(
        _aggregate_by_zone_month(facts.filter(in_range)).withColumn(
            "years_in", years_since_start
        )
    )
    calendar = file_months.filter(in_range).select(
        *SERVICE_MONTH, years_since_start.alias("years_in")
    )
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    months_covered = F.col("months_covered")
    is_trips_measure = F.col("measure") == "trips"
    return (
        _forecast_by_zone(monthly, _forecast_by_service(monthly, calendar))
        .groupBy("pickup_locationid")
        .agg(
            *(
                estimate
                for measure in _MEASURES
                for estimate in _loss_estimate_columns(measure, z_critical)
            ),
            sum_where(months_covered, is_trips_measure).alias("months_covered"),
            sum_where(len(start.through(end)) - months_covered, is_trips_measure).alias(
                "months_missing"
            ),
        )
        .filter("expected_trips > 0")
        .withColumn("actual_trips", F.col("actual_trips").cast("bigint"))
    )


def _build_backtest_series(facts: DataFrame, horizon_days: int) -> DataFrame:
    """Build a zero-filled daily series of ``actual_trips`` per borough, covering training and holdout days.

    ``origin`` is the last training day. ``seen`` equals ``actual_trips`` through that day and is null after it.
    """
    daily = materialize(
        facts.groupBy(
            "pickup_borough", date_of("pickup_datetime").alias("pickup_date")
        ).count()
    )
    is_training = F.col("pickup_date") <= F.col("origin")
    return (
        daily.withColumn("first_day", daily.agg(F.min("pickup_date")).scalar())
        .withColumn(
            "origin", F.date_sub(daily.agg(F.max("pickup_date")).scalar(), horizon_days)
        )
        .filter(is_training)
        .select("pickup_borough", "first_day", "origin")
        .distinct()
        .withColumn(
            "pickup_date",
            F.explode(F.sequence("first_day", F.date_add("origin", horizon_days))),
        )
        .join(daily, ["pickup_borough", "pickup_date"], "left")
        .withColumn("actual_trips", or_zero("count"))
        .withColumns(
            {
                "seen": F.when(is_training, F.col("actual_trips")),
                "weekday": F.weekday("pickup_date"),
            }
        )
    )


def _aggregate_by_zone_month(facts: DataFrame) -> DataFrame:
    """Aggregate each ``measure`` by service, zone and month: ``observed`` is raw, ``amount`` is clipped for fitting."""
    trips, fares = F.col("trips"), F.col("fares")
    service_window = Window.partitionBy("service_type")
    zone_window = Window.partitionBy("service_type", "pickup_locationid")
    median_fare = F.median(F.when(fares > 0, fares / trips))
    fare_cap = trips * F.least(
        _ZONE_FARE_FACTOR * median_fare.over(zone_window),
        _SERVICE_FARE_FACTOR * median_fare.over(service_window),
    )
    measures = explode_rows(
        {"measure": F.lit("trips"), "observed": trips, "amount": trips},
        {"measure": F.lit("fares"), "observed": fares, "amount": "trimmed_fares"},
    )
    return (
        facts.groupBy(*SERVICE_MONTH, "pickup_locationid")
        .agg(
            F.count("*").cast("double").alias("trips"),
            finite_sum("fare_amount").alias("fares"),
        )
        .withColumn("trimmed_fares", F.greatest(F.least(fares, fare_cap), F.lit(0)))
        .select(*SERVICE_MONTH, "pickup_locationid", measures)
    )


def _forecast_by_service(monthly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per series and file month, with the series' baseline total and its forecast for the downturn."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    season_window = Window.partitionBy(*_SERIES_KEY, "month")
    years_since_start, trend, level = map(F.col, ("years_in", "trend", "level"))
    is_baseline = years_since_start < 0
    days_in_month = F.day(F.last_day(first_day_of_month()))
    log_rate = F.ln(F.col("service_amount") / days_in_month)
    seasonal_level = F.coalesce(
        F.avg(level).over(season_window), F.avg(level).over(series_window)
    )
    totals = monthly.groupBy(*_SERIES_KEY, "year", "month").agg(
        F.sum("amount").alias("service_amount")
    )
    return (
        calendar.withColumn("measure", F.explode(F.lit(list(_MEASURES))))
        .join(totals, [*_SERIES_KEY, "year", "month"], "left")
        .withColumn(
            "growth",
            F.when(
                is_baseline,
                log_rate
                - previous_step_value(log_rate, [*_SERIES_KEY, "month"], "year"),
            ),
        )
        .withColumn(
            "trend", or_zero(F.avg("growth").over(series_window)) * years_since_start
        )
        .withColumn("level", F.when(is_baseline, log_rate - trend))
        .withColumn("forecast", days_in_month * F.exp(seasonal_level + trend))
        .select(
            *_SERIES_KEY,
            "year",
            "month",
            "service_amount",
            sum_where("service_amount", is_baseline)
            .over(series_window)
            .alias("service_before"),
            or_zero(sum_where("forecast", ~is_baseline).over(series_window)).alias(
                "service_expected"
            ),
            F.count(level).over(series_window).alias("months_before"),
            F.count_if(~is_baseline).over(series_window).alias("months_covered"),
            # With one year of history, seasonality cannot be separated from noise, so both count as error.
            F.stddev_pop(level).over(series_window).alias("service_error"),
        )
    )


def _forecast_by_zone(monthly: DataFrame, service_forecasts: DataFrame) -> DataFrame:
    """Return the downturn's ``actual`` and ``expected`` amounts and the forecast ``variance`` per series and zone."""
    service_columns = (
        "service_before",
        "service_expected",
        "months_before",
        "service_error",
    )
    service_baseline, service_expected, baseline_months, service_error = map(
        F.col, service_columns
    )
    amount = F.col("amount")
    is_baseline = F.col("years_in") < 0

    zone_baseline = or_zero(sum_where(amount, is_baseline))
    expected = F.try_divide(service_expected * zone_baseline, service_baseline)
    # Pearson dispersion estimate under a constant zone share, including months with no trips.
    weighted_squares = sum_where(
        F.try_divide(amount * amount, "service_amount"), is_baseline
    )
    chi_squared = F.greatest(
        F.try_divide(weighted_squares * service_baseline, zone_baseline)
        - zone_baseline,
        F.lit(0),
    )
    dispersion = chi_squared / F.greatest(baseline_months - 1, F.lit(1))
    zone_variance = (
        dispersion * expected * (1 + F.try_divide(service_expected, service_baseline))
    )
    variance = zone_variance + (service_error * expected) ** 2
    return (
        monthly.join(service_forecasts, [*_SERIES_KEY, "year", "month"])
        .groupBy(*_SERIES_KEY, "pickup_locationid", "months_covered", *service_columns)
        .agg(
            sum_where("observed", ~is_baseline).alias("actual"),
            expected.alias("expected"),
            variance.alias("variance"),
        )
    )


def _loss_estimate_columns(measure: str, z_critical: float) -> list[Column]:
    """Build a measure's totals across services and its loss, with bounds at ``z_critical`` standard deviations."""
    is_measure = F.col("measure") == measure
    actual, expected, variance = (
        or_zero(sum_where(name, is_measure))
        for name in ("actual", "expected", "variance")
    )
    margin_of_error = z_critical * F.sqrt(variance)
    return [
        actual.alias(f"actual_{measure}"),
        expected.alias(f"expected_{measure}"),
        (expected - actual).alias(f"lost_{measure}"),
        (F.greatest(expected - margin_of_error, F.lit(0)) - actual).alias(
            f"lost_{measure}_low"
        ),
        (expected + margin_of_error - actual).alias(f"lost_{measure}_high"),
    ]
