"""Sketches, approximate aggregates and samples for queries that favor speed over exact results."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import is_finite
from tripmart.models.marts import SERVICE_MONTH
from tripmart.operators.ranking import sample_by_lowest_digest

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
_SKETCH_BITS = 14
# Bounds a quantile's rank error to 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
_FARE_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}


def trip_sketches(raw_keys: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of trip keys and count raw ``records`` per service and file month."""
    trip_key_hash = F.xxhash64("vendorid", "pickup_datetime")
    return (
        raw_keys.dropna(subset=["vendorid", "pickup_datetime"])
        .groupBy(*SERVICE_MONTH)
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(trip_key_hash, _SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_trip_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per month, year and service from :func:`trip_sketches`. Null marks a subtotal.

    Merging sketches does not double-count a trip that appears in two file months.
    """
    grouping_sets = [SERVICE_MONTH[:depth] for depth in (3, 2, 1)]
    return sketches.groupingSets(grouping_sets, *SERVICE_MONTH).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_trips"),
    )


def fare_quantile_estimates(facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 fares per service, month and borough, using map-side partial aggregation."""
    quantiles = F.percentile_approx(
        "fare_amount", list(_FARE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.filter(is_finite("fare_amount"))
        .groupBy(*SERVICE_MONTH, "pickup_borough")
        .agg(
            F.count("*").alias("trips"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_FARE_QUANTILES)
            ),
        )
    )


def heavy_hitter_routes(raw_keys: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the raw location ID pairs that account for at least ``min_share`` of a service's records.

    The counts are exact despite the column name. Each task pre-aggregates to one row per route, which
    is no larger than a frequency sketch of the same precision and is faster to build.
    """
    route_keys = ("pulocationid", "dolocationid")
    counts = (
        raw_keys.dropna(subset=route_keys)
        .groupBy("service_type", *route_keys)
        .agg(F.count("*").alias("approx_records"))
    )
    totals = counts.groupBy("service_type").agg(
        F.sum("approx_records").alias("all_records")
    )
    return (
        counts.join(
            F.broadcast(totals), "service_type"
        )  # Safe to broadcast: one row per service.
        .filter(F.col("approx_records") >= min_share * F.col("all_records"))
        .drop("all_records")
    )


def stratified_sample(
    facts: DataFrame, fraction: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Sample a ``fraction`` of trips (at least one) per service and month, and add the sampling ``weight``.

    IDs are hashes, so selecting the lowest ones is equivalent to random sampling but is deterministic
    across runs.
    """
    sample = sample_by_lowest_digest(facts, SERVICE_MONTH, "id", fraction)
    return sample.select(
        *facts.columns, (F.col("group_size") / F.col("taken")).alias("weight")
    )
