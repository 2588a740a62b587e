"""Revenue reports by dashboard filter, zone, borough, payment method and service area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import finite_sum, is_finite, or_zero, sum_where
from tripmart.functions.times import date_of
from tripmart.models.marts import (
    BOROUGH_ROUTE,
    ROUTE,
    SERVICE_MONTH,
    is_service,
    paid_by_card,
)
from tripmart.operators.ranking import previous_step_value
from tripmart.services import GREEN, YELLOW

DASHBOARD_FILTERS = ("year", "service_type", "pickup_borough", "payment_type")

# Maps each output column to the payment type it counts.
_PAYMENT_COLUMNS = {
    "credit_card": "Credit Card",
    "cash": "Cash",
    "no_charge": "No Charge",
    "dispute": "Dispute",
    "voided_trip": "Voided Trip",
    "unknown_payment": "Unknown",
}


def build_dashboard_cube(facts: DataFrame) -> DataFrame:
    """Aggregate totals for every combination of dashboard filters. Null means a filter is not applied.

    The cube expands each input row 16 times, so trips are pre-aggregated by route.
    """
    route_totals = facts.groupBy(*DASHBOARD_FILTERS, *ROUTE).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("trip_distance").alias("miles"),
        F.count("trip_distance").alias("measured_trips"),
    )
    return route_totals.cube(*DASHBOARD_FILTERS).agg(
        F.sum("trips").alias("trips"),
        F.count_distinct(*ROUTE).alias("routes"),
        F.sum("total_amount").alias("total_amount"),
        F.try_divide(F.sum("miles"), F.sum("measured_trips")).alias("avg_distance"),
    )


def zone_concentration(monthly_revenue: DataFrame) -> DataFrame:
    """Rank zones by revenue within each year, with their share and cumulative share of the total."""
    year_window = Window.partitionBy("year")
    rank_window = year_window.orderBy(
        F.desc("revenue"), F.asc_nulls_last("revenue_zone")
    )
    year_revenue = F.sum("revenue").over(year_window)
    return (
        monthly_revenue.groupBy("year", "revenue_zone")
        .agg(finite_sum("revenue_monthly_total_amount").alias("revenue"))
        .withColumns(
            {
                "revenue_rank": F.row_number().over(rank_window),
                "share": F.try_divide("revenue", year_revenue),
                "cumulative_share": F.try_divide(
                    F.sum("revenue").over(rank_window), year_revenue
                ),
            }
        )
    )


def fare_bridge(facts: DataFrame) -> DataFrame:
    """Decompose the year-over-year fare change per service and month into price, volume and mix effects.

    ``volume_effect`` is the change in trips at the prior year's mean fare. ``price_effect`` comes from
    fare changes on the same borough routes. ``mix_effect`` is the residual, caused by trips shifting
    between cheap and expensive routes. Non-finite fares and months without prior-year data are excluded.
    """
    trips, fares, prior_trips, prior_fares = map(
        F.col, ("trips", "fare_amount", "prior_trips", "prior_fare_amount")
    )
    yoy_keys = ("service_type", "month")
    monthly_fares = (
        facts.filter(is_finite(fares))
        .groupBy(*SERVICE_MONTH, *BOROUGH_ROUTE)
        .agg(F.count("*").alias("trips"), F.sum(fares).alias("fare_amount"))
        .withColumn(
            "prior_mean_fare",
            previous_step_value(fares / trips, [*yoy_keys, *BOROUGH_ROUTE], "year"),
        )
        .groupBy(*SERVICE_MONTH)
        .agg(
            F.sum(trips).alias("trips"),
            F.sum(fares).alias("fare_amount"),
            or_zero(F.sum(fares - trips * F.col("prior_mean_fare"))).alias(
                "price_effect"
            ),
        )
        .withColumns(
            {
                f"prior_{name}": previous_step_value(name, yoy_keys, "year")
                for name in ("trips", "fare_amount")
            }
        )
    )
    volume_effect = (trips - prior_trips) * prior_fares / prior_trips
    return monthly_fares.filter(prior_trips.isNotNull()).select(
        *SERVICE_MONTH,
        prior_fares,
        volume_effect.alias("volume_effect"),
        (fares - prior_fares - volume_effect - F.col("price_effect")).alias(
            "mix_effect"
        ),
        "price_effect",
        fares,
    )


def revenue_by_historical_borough(
    facts: DataFrame, zone_history: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by the pickup zone's borough as of the pickup date (null if unmatched).

    ``moved_trips`` counts trips that the current lookup assigns to a different borough. Facts are
    pre-aggregated by zone and day to avoid skew in the point-in-time join.
    """
    day, valid_to = F.col("day"), F.col("valid_to")
    is_valid = (day >= F.col("valid_from")) & (valid_to.isNull() | (day < valid_to))
    return (
        facts.groupBy(
            "year",
            "month",
            "pickup_locationid",
            "pickup_borough",
            date_of("pickup_datetime").alias("day"),
        )
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))
        .join(
            zone_history, (F.col("pickup_locationid") == F.col("id")) & is_valid, "left"
        )
        .groupBy("year", "month", "borough")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("total_amount").alias("total_amount"),
            or_zero(
                sum_where("trips", F.col("borough") != F.col("pickup_borough"))
            ).alias("moved_trips"),
        )
    )


def payment_mix(facts: DataFrame) -> DataFrame:
    """Count trips by payment method per service and month, with card tips as a fraction of card fares."""
    payment_type = F.col("payment_type")
    is_valid_card_trip = (
        paid_by_card()
        & is_finite("tip_amount")
        & is_finite("fare_amount")
        & (F.col("fare_amount") > 0)
    )
    return facts.groupBy(*SERVICE_MONTH).agg(
        F.count("*").alias("trips"),
        *(
            F.count_if(payment_type == label).alias(name)
            for name, label in _PAYMENT_COLUMNS.items()
        ),
        (
            sum_where("tip_amount", is_valid_card_trip)
            / sum_where("fare_amount", is_valid_card_trip)
        ).alias("card_tip_rate"),
    )


def service_area_split(facts: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Count each service's trips per month and pickup service area, splitting green trips by trip type."""
    service_areas = zone_dim.select(
        F.col("id").alias("pickup_locationid"), "service_zone"
    )
    is_green = is_service(GREEN)
    trip_type = F.col("trip_type")
    return (
        facts.join(service_areas, "pickup_locationid")
        .groupBy("year", "month", "service_zone")
        .agg(
            F.count_if(is_service(YELLOW)).alias("yellow_trips"),
            F.count_if(is_green).alias("green_trips"),
            F.count_if(is_green & (trip_type == "Street-hail")).alias(
                "green_street_hails"
            ),
            F.count_if(is_green & (trip_type == "Dispatch")).alias("green_dispatches"),
            (F.count_if(is_green) / F.count("*")).alias("green_share"),
        )
    )
