"""Route reports covering trip volume, fares and travel times."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import added, avg_where, or_zero
from tripmart.functions.times import month_index
from tripmart.models.marts import (
    BOROUGH_ROUTE,
    ROUTE,
    SERVICE_MONTH,
    at_airport_rate,
    paid_by_card,
    trip_seconds,
)
from tripmart.operators.ranking import exact_quantiles, previous_step_value

# Maps each payment component's output column to the amount columns it includes.
_PAYMENT_COMPONENTS = {
    "fare_share": ("fare_amount",),
    "extra_share": ("extra",),
    "tax_share": ("mta_tax",),
    "tip_share": ("tip_amount",),
    "tolls_share": ("tolls_amount",),
    "surcharge_share": ("improvement_surcharge", "congestion_surcharge", "ehail_fee"),
}

_TRAVEL_TIME_QUANTILES = {
    "median_seconds": Fraction(1, 2),
    "p90_seconds": Fraction(9, 10),
    "p99_seconds": Fraction(99, 100),
}


def intra_borough_share(facts: DataFrame) -> DataFrame:
    """Compute intra-borough trips as a share of each borough's pickups and of all trips citywide."""
    is_intra_borough = F.col("dropoff_borough") == F.col("pickup_borough")
    intra_trips = F.col("intra_trips")
    return (
        facts.groupBy("pickup_borough")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_intra_borough).alias("intra_trips"),
        )
        .withColumn("intra_share", intra_trips / F.col("trips"))
        .withColumn(
            "share_of_all", intra_trips / F.sum("trips").over(Window.partitionBy())
        )  # One row per borough.
    )


def fare_ranking(facts: DataFrame) -> DataFrame:
    """Rank borough routes by descending mean fare. Means equal to four decimal places share a rank."""
    rank_window = Window.orderBy(
        F.desc(F.round("avg_fare", 4))
    )  # One row per pair of boroughs.
    return (
        facts.groupBy(*BOROUGH_ROUTE)
        .agg(F.count("*").alias("trips"), F.avg("fare_amount").alias("avg_fare"))
        .withColumn("fare_rank", F.rank().over(rank_window))
    )


def tips_by_borough_route(facts: DataFrame) -> DataFrame:
    """Compute mean tips per borough route, with mean distance and airport fare share for context.

    Cash tips are not recorded, so use ``avg_card_tip`` to compare routes.
    """
    return facts.groupBy(*BOROUGH_ROUTE).agg(
        F.count("*").alias("trips"),
        F.avg("tip_amount").alias("avg_tip"),
        avg_where("tip_amount", paid_by_card()).alias("avg_card_tip"),
        F.avg("trip_distance").alias("avg_distance"),
        (F.count_if(at_airport_rate()) / F.count("*")).alias("airport_share"),
    )


def payment_composition(facts: DataFrame) -> DataFrame:
    """Compute each component's share of total payments per borough route. Totals may include other charges."""
    total_paid = or_zero(F.sum("total_amount"))
    shares = [
        F.try_divide(
            added(or_zero(F.sum(column)) for column in amount_columns), total_paid
        ).alias(name)
        for name, amount_columns in _PAYMENT_COMPONENTS.items()
    ]
    return facts.groupBy(*BOROUGH_ROUTE).agg(
        F.count("*").alias("trips"), total_paid.alias("total_amount"), *shares
    )


def busiest_routes(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` zone routes by trip count per service and month, with their previous month's rank."""
    rank = F.row_number().over(
        Window.partitionBy(*SERVICE_MONTH).orderBy(F.desc("trips"), *ROUTE)
    )
    return (
        facts.groupBy(*SERVICE_MONTH, *ROUTE)
        .agg(F.count("*").alias("trips"))
        .select(*SERVICE_MONTH, rank.alias("route_rank"), *ROUTE, "trips")
        .withColumn(
            "previous_rank",
            previous_step_value("route_rank", [*ROUTE, "service_type"], month_index()),
        )
        .filter(F.col("route_rank") <= top_n)
    )


def travel_time_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of trip duration per zone route."""
    durations = facts.withColumn("seconds", trip_seconds())
    return exact_quantiles(
        durations, ROUTE, "seconds", _TRAVEL_TIME_QUANTILES
    ).withColumnRenamed("group_size", "trips")
