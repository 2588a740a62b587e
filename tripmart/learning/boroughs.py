"""Borough imputation for trips excluded from the fact table because one of their two zones is unknown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, explode_rows
from tripmart.functions.numbers import log_bucket
from tripmart.models.marts import ROUTE, with_zones
from tripmart.models.staging import TRIP_KEY, trip_id
from tripmart.runtime import materialize

# Staging columns required for imputation.
INPUTS = (*TRIP_KEY, *ROUTE, "trip_distance")

# Peer group keys in fallback order, from most to least specific.
_PEER_GROUP_LEVELS = (
    ("other_zone", "band"),
    ("other_borough", "band"),
    ("other_borough",),
    (),
)
_MIN_PEERS = 12
# Distances in the same bucket are within about 25% of each other.
_BUCKETS_PER_LOG_MILE = 4


def impute_boroughs(trips: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Return the ``likely_borough`` and its ``probability`` for each trip with one unknown ``trip_end``.

    Imputes the most common borough at that end among peers: trips with both zones known, a similar
    distance and the same zone at the other end. Small peer groups fall back to broader ones. Trips
    are scanned twice and never shuffled. The imputed value is null if no trip has both zones known.
    """
    distance_bucket = log_bucket("trip_distance", _BUCKETS_PER_LOG_MILE).alias("band")
    trip_ends = (
        with_zones(trips, zone_dim, "left")
        .select(
            *TRIP_KEY,
            distance_bucket,
            explode_rows(
                _trip_end_columns("pickup", "dropoff"),
                _trip_end_columns("dropoff", "pickup"),
            ),
        )
        .filter("other_borough IS NOT NULL")
    )
    known_ends = trip_ends.filter("borough IS NOT NULL")
    trip_counts = materialize(
        known_ends.groupBy(
            "trip_end", "other_zone", "other_borough", "band", "borough"
        ).count()
    )

    imputed = trip_ends.filter("borough IS NULL").withColumn("guess", F.lit(None))
    for level_keys in _PEER_GROUP_LEVELS:
        join_keys = ["trip_end", *level_keys]
        votes = _majority_vote(trip_counts, join_keys, _MIN_PEERS if level_keys else 1)
        imputed = (
            imputed.join(votes, join_keys, "left")
            .withColumn("guess", F.coalesce("guess", "vote"))
            .drop("vote")
        )
    return imputed.select("service_type", trip_id().alias("id"), "trip_end", "guess.*")


def _trip_end_columns(trip_end: str, other_end: str) -> dict[str, ColumnOrName]:
    return {
        "trip_end": F.lit(trip_end),
        "borough": f"{trip_end}_borough",
        "other_zone": f"{other_end}_locationid",
        "other_borough": f"{other_end}_borough",
    }


def _majority_vote(
    trip_counts: DataFrame, group_keys: Sequence[str], min_peers: int
) -> DataFrame:
    """Return each group's ``vote``, or null below ``min_peers``. Laplace smoothing keeps its probability under 1."""
    borough = F.max_by("borough", F.struct("trips", "borough")).alias("likely_borough")
    probability = ((F.max("trips") + 1) / (F.sum("trips") + 2)).alias("probability")
    return (
        trip_counts.groupBy(*group_keys, "borough")
        .agg(F.sum("count").alias("trips"))
        .groupBy(*group_keys)
        .agg(
            F.when(F.sum("trips") >= min_peers, F.struct(borough, probability)).alias(
                "vote"
            )
        )
    )
