"""Convert dated table snapshots into rows with validity periods (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_unchanged_periods(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Merge each key's adjacent periods with equal ``tracked_cols`` (null-safe), computing ``aggregates`` over them.

    Periods run from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open-ended).
    Periods for the same key must not overlap. Gaps between periods are preserved.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    is_adjacent = F.equal_null(F.lag("valid_to").over(window), "valid_from")
    is_unchanged = F.equal_null(F.lag(tracked_values).over(window), tracked_values)
    return (
        snapshots.withColumn(
            "changed_on", F.when(~(is_adjacent & is_unchanged), F.col("valid_from"))
        )
        .withColumn("unchanged_since", F.max("changed_on").over(window))
        .groupBy(*keys, *tracked_cols, "unchanged_since")
        .agg(F.max_by("valid_to", "valid_from").alias("valid_to"), *aggregates)
        .withColumnRenamed("unchanged_since", "valid_from")
    )
