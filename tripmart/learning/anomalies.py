"""Explainable anomaly scores based on each trip's deviation from its peer group."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, as_struct, explode_rows
from tripmart.functions.numbers import added, is_finite, log_bucket, or_zero
from tripmart.models.marts import BOROUGH_ROUTE, ROUTE, TIMES, trip_seconds
from tripmart.runtime import materialize

# Fact columns required for scoring.
INPUT_COLUMNS = (
    "service_type",
    "id",
    "year",
    *ROUTE,
    *BOROUGH_ROUTE,
    *TIMES,
    "rate_code",
    "payment_type",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

_MIN_PEERS = 12
# Values are compared on a log scale, in buckets 2% wide.
_BUCKETS_PER_UNIT = 50
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# NaN or infinity indicates a meter fault, so it must score higher than any finite value.
_NON_FINITE_DEVIATION = 10_000.0
_HOURS_PER_TIME_OF_DAY = 4
_JOURNEY_KEY = ("pickup_locationid", "dropoff_borough", "time_of_day")
_PEER_GROUP_KEY = ("signal", "broad", "close")


class Signal(NamedTuple):
    """A trip metric and the grouping keys that define its peer group.

    Peers are grouped by ``broadly`` and ``closely``, falling back to ``broadly`` alone for small groups.
    ``least_spread`` is a floor on the spread, so that tiny differences from a flat fare are not outliers.
    """

    value: ColumnOrName
    broadly: Sequence[ColumnOrName]
    closely: Sequence[ColumnOrName]
    least_spread: float


def score_trips(facts: DataFrame) -> DataFrame:
    """Return each trip's ``anomaly_score``, its top contributor ``main_signal``, and per-signal deviations.

    A deviation is a signed robust z-score based on the peer group's median and IQR, so outliers do
    not inflate the spread. It is null if the value is missing, and 10,000 if the value is NaN or
    infinite. ``journey`` measures, on the same scale, how rare trips from the pickup zone to the
    dropoff borough are at that time of day.
    The score is the L2 norm of the deviations: about 3 is typical, above 8 is rare.
    """
    signals = _build_signals()
    signal_columns = {}
    for name, signal in signals.items():
        signal_columns[f"{name}_step"] = log_bucket(signal.value, _BUCKETS_PER_UNIT)
        signal_columns[f"{name}_broad"] = F.xxhash64(*signal.broadly)
        signal_columns[f"{name}_close"] = F.xxhash64(*signal.closely)
    time_of_day = F.floor(F.hour("pickup_datetime") / _HOURS_PER_TIME_OF_DAY)
    trips = facts.withColumns(
        {"seconds": trip_seconds(), "time_of_day": time_of_day}
    ).withColumns(signal_columns)

    peer_stats = materialize(_compute_peer_stats(trips, list(signals)))
    scored = trips.join(materialize(_compute_journey_rarity(trips)), list(_JOURNEY_KEY))
    for index, (name, signal) in enumerate(signals.items()):
        join_keys = [f"{name}_broad", f"{name}_close"]
        stats = (
            peer_stats.filter(F.col("signal") == index)
            .drop("signal")
            .toDF(*join_keys, "median", "spread")
        )
        spread = F.greatest("spread", F.lit(signal.least_spread * _BUCKETS_PER_UNIT))
        z_score = (F.col(f"{name}_step") - F.col("median")) / spread
        deviation = F.when(~is_finite(signal.value), _NON_FINITE_DEVIATION).otherwise(
            z_score
        )
        scored = (
            scored.join(stats, join_keys, "left")
            .withColumn(f"{name}_deviation", deviation)
            .drop("median", "spread")
        )

    magnitudes = {
        name: or_zero(F.abs(f"{name}_deviation")) for name in (*signals, "journey")
    }
    top_signal = F.greatest(
        *(
            as_struct({"size": value, "name": F.lit(name)})
            for name, value in magnitudes.items()
        )
    )
    return scored.select(
        "service_type",
        "id",
        F.sqrt(added(value * value for value in magnitudes.values())).alias(
            "anomaly_score"
        ),
        top_signal["name"].alias("main_signal"),
        *(f"{name}_deviation" for name in magnitudes),
    )


def _build_signals() -> dict[str, Signal]:
    distance_bucket = log_bucket("trip_distance", 4)
    # A non-finite fare or tip is already flagged by its own signal and leaves the surcharges unknown.
    total = F.col("total_amount")
    fare_and_tip = F.col("fare_amount") + F.col("tip_amount")
    surcharges = (
        F.when(~is_finite(fare_and_tip), None)
        .when(~is_finite(total), total)
        .otherwise(total - fare_and_tip)
    )
    return {
        "distance": Signal("trip_distance", BOROUGH_ROUTE, ROUTE, 0.1),
        "duration": Signal(
            "seconds", [distance_bucket], ["pickup_borough", "year", "time_of_day"], 0.1
        ),
        "fare": Signal(
            "fare_amount",
            ["rate_code", distance_bucket],
            [log_bucket("seconds", 3)],
            0.08,
        ),
        "tip": Signal(
            "tip_amount", ["payment_type"], [log_bucket("fare_amount", 2)], 0.6
        ),
        "surcharges": Signal(surcharges, ["service_type"], BOROUGH_ROUTE, 0.4),
    }


def _compute_peer_stats(trips: DataFrame, signal_names: Sequence[str]) -> DataFrame:
    """Compute the median and spread per signal index and peer group from a single histogram of all signals."""
    signal_rows = [
        {
            "signal": F.lit(index),
            "broad": f"{name}_broad",
            "close": f"{name}_close",
            "step": f"{name}_step",
        }
        for index, name in enumerate(signal_names)
    ]
    group_stats = (
        trips.select(explode_rows(*signal_rows))
        .filter("step IS NOT NULL")
        .groupBy(*_PEER_GROUP_KEY, "step")
        .count()
        .groupingSets(
            [_PEER_GROUP_KEY[:depth] for depth in (3, 2, 1)], *_PEER_GROUP_KEY
        )
        .agg(
            F.sum("count").alias("peers"),
            F.percentile("step", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles"),
        )
    )
    valid_quartiles = F.when(F.col("peers") >= _MIN_PEERS, F.col("quartiles"))
    broad_quartiles = F.max(F.when(F.isnull("close"), valid_quartiles)).over(
        Window.partitionBy("signal", "broad")
    )
    global_quartiles = F.max(F.when(F.isnull("broad"), F.col("quartiles"))).over(
        Window.partitionBy("signal")
    )
    q1, median, q3 = (F.get("quartiles", index) for index in range(3))
    return (
        group_stats.withColumn(
            "quartiles", F.coalesce(valid_quartiles, broad_quartiles, global_quartiles)
        )
        .filter("close IS NOT NULL")
        .select(
            *_PEER_GROUP_KEY,
            median.alias("median"),
            ((q3 - q1) / _NORMAL_IQR).alias("spread"),
        )
    )


def _compute_journey_rarity(trips: DataFrame) -> DataFrame:
    """Compute each journey's rarity as the z-score where normal density / peak equals its count / the zone's max."""
    max_count = F.max("count").over(Window.partitionBy("pickup_locationid"))
    deviation = F.sqrt(2 * F.ln(max_count / F.col("count")))
    return (
        trips.groupBy(*_JOURNEY_KEY)
        .count()
        .select(*_JOURNEY_KEY, deviation.alias("journey_deviation"))
    )
