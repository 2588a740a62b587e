"""Partition a timeline into intervals that each fit in one task, even when event times are skewed.

Most of a timeline is divided into one-hour *slices*. A stuck clock or a replayed file can concentrate a
large fraction of all events in one slice, so skewed slices are subdivided into one-second *ticks*,
each of which holds at most a million distinct timestamps.

Timestamps are ``bigint`` microseconds (see :func:`tripmart.functions.times.to_micros`), and each slice
or tick is identified by its start timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import floor_to_multiple
from tripmart.functions.times import HOUR, SECOND

# A slice sized between ``min_crowd`` and ``max_calm`` is skewed if it holds more than this fraction of all events.
_SKEW_SHARE_THRESHOLD = 0.001


@dataclass(frozen=True)
class SliceConfig:
    """Slice duration (``length``), ``tick`` duration and skew thresholds.

    A slice with at most ``min_crowd`` events is never treated as skewed; one with more than ``max_calm`` always is.
    """

    length: int = HOUR
    tick: int = SECOND
    min_crowd: int = 10_000
    max_calm: int = 10_000_000

    def split(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split events by ``slice`` into (non-skewed, skewed), adding a ``tick`` based on ``instant`` to the latter.

        This scans the events once. If no slice is skewed, Spark prunes everything derived from the second DataFrame.
        """
        slice_counts = events.groupBy("slice").count()
        relative_threshold = (
            slice_counts.agg(F.sum("count")).scalar() * _SKEW_SHARE_THRESHOLD
        )
        skew_threshold = F.least(
            F.greatest(relative_threshold, F.lit(self.min_crowd)), F.lit(self.max_calm)
        )
        is_skewed = F.col("slice").isin(
            [
                row.slice
                for row in slice_counts.filter(
                    F.col("count") > skew_threshold
                ).collect()
            ]
        )
        return events.filter(~is_skewed), events.filter(is_skewed).withColumn(
            "tick", floor_to_multiple("instant", self.tick)
        )


HOURLY = SliceConfig()


def explode_slices(start: Column, end: Column, length: int) -> Column:
    """Generate one row per slice, from the slice containing ``start`` through the slice containing ``end``."""
    return F.explode(
        F.sequence(
            floor_to_multiple(start, length),
            floor_to_multiple(end, length),
            F.lit(length).cast("bigint"),
        )
    )
