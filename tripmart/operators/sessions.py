"""Sessionize events by key, starting a new session when the time between events exceeds a maximum gap.

Events are first aggregated into time *slots*, which Spark does map-side before the shuffle. The window that
merges slots into sessions then sees at most one row per gap interval, however many events a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import floor_to_multiple


def time_slot(max_gap: int) -> Column:
    """Return the slot containing ``instant``. A slot is ``max_gap`` long, so its events always share a session."""
    return floor_to_multiple("instant", max_gap)


def aggregate_slots(events: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Compute ``first_instant``, ``last_instant`` and the number of ``events`` per key and ``slot``."""
    return events.groupBy(*keys, time_slot(max_gap).alias("slot")).agg(
        F.min("instant").alias("first_instant"),
        F.max("instant").alias("last_instant"),
        F.count("*").alias("events"),
    )


def with_session_start(
    slots: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``session_start``, the first timestamp of each slot's session, to the output of :func:`aggregate_slots`."""
    first_instant = F.col("first_instant")
    window = Window.partitionBy(*keys).orderBy(first_instant)
    is_same_session = first_instant - F.lag("last_instant").over(window) <= max_gap
    return (
        slots.withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(first_instant)
        )
        .withColumn("session_start", F.max("opens_at").over(window))
        .drop("opens_at")
    )
