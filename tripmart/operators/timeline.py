"""Skew-resistant time series operators that never sort all of a key's events in one task.

A window partitioned by vendor or by a busy zone would put a large share of all rows into one task.
These operators bucket each key's events by time (see :mod:`tripmart.operators.slicing`), process the
buckets in parallel, and merge them using a few rows per bucket. Results are exact for any bucket size.

Gaps and peaks, computed per service or vendor, always start at tick granularity. Wait times and
neighbour counts, computed per zone or route, use ticks only in skewed slices. They scan the events
more than once, so the input should be materialized. Instants and keys must not be null.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions.columns import explode_rows
from tripmart.functions.numbers import or_zero, floor_to_multiple, sum_where
from tripmart.functions.times import DAY
from tripmart.operators.combine import union_all
from tripmart.operators.ranking import top_per_group
from tripmart.operators.slicing import HOURLY, SliceConfig, explode_slices
from tripmart.runtime import (
    partitions_needed,
    ensure_min_shuffle_partitions,
    limit_shuffle_partition_size,
)

_SLICES_PER_BLOCK = 256


def longest_gaps(
    events: DataFrame, keys: Sequence[str], top_n: int, slicing: SliceConfig = HOURLY
) -> DataFrame:
    """Find each key's ``top_n`` longest gaps between consecutive, distinct values of ``instant``.

    Returns the keys, ``gap_start``, ``gap_end`` and the rank as ``place``. Ties rank the earlier gap first.
    """
    limit_shuffle_partition_size(events.sparkSession)
    longest_first = [F.desc(F.col("instant") - F.col("gap_start")), "instant"]

    def with_gap_start(df: DataFrame, *bucket_cols: str) -> DataFrame:
        previous_instant = F.lag("instant").over(
            Window.partitionBy(*bucket_cols, *keys).orderBy("instant")
        )
        return df.withColumn("gap_start", F.coalesce("gap_start", previous_instant))

    def select_candidates(df: DataFrame, bucket_col: str) -> DataFrame:
        """Keep each bucket's longest gaps, plus its first and last event to compute gaps across buckets."""
        bucket_window = Window.partitionBy(bucket_col, *keys)
        return (
            with_gap_start(df, bucket_col)
            .withColumn(
                "is_last",
                F.isnull(F.lead("instant").over(bucket_window.orderBy("instant"))),
            )
            .withColumn(
                "is_long",
                F.row_number().over(bucket_window.orderBy(*longest_first)) <= top_n,
            )
            .filter("is_long OR is_last OR gap_start IS NULL")
            .select(*keys, "slice", "gap_start", "instant")
        )

    null_gap_start = F.lit(None).cast("bigint").alias("gap_start")
    sliced_df = events.select(
        *keys,
        floor_to_multiple("instant", slicing.length).alias("slice"),
        null_gap_start,
        "instant",
    )
    candidates_df = select_candidates(
        select_candidates(
            sliced_df.withColumn("tick", floor_to_multiple("instant", slicing.tick)),
            "tick",
        ),
        "slice",
    )
    blocks_df = candidates_df.withColumn(
        "stretch", floor_to_multiple("slice", slicing.length * _SLICES_PER_BLOCK)
    )
    gaps_df = with_gap_start(select_candidates(blocks_df, "stretch"))
    return top_per_group(
        gaps_df.filter("gap_start IS NOT NULL"), keys, longest_first, top_n
    ).select(*keys, "gap_start", F.col("instant").alias("gap_end"), "place")


def with_neighbour_count(
    events: DataFrame, keys: Sequence[str], radius: int, slicing: SliceConfig = HOURLY
) -> DataFrame:
    """Add ``neighbours``: the number of other events with the same key and an ``instant`` at most ``radius`` away.

    Avoids a self-join. Events near a slice boundary are replicated into the adjacent slice, and the
    result is the difference of two running counts, which unlike a sliding frame takes linear time.
    """
    if radius <= 0:
        raise ValueError("The reach must be positive.")
    ensure_min_shuffle_partitions(events.sparkSession, partitions_needed(events))
    instant = F.col("instant")
    replicated_df = events.withColumn(
        "slice", explode_slices(instant - radius, instant + radius, slicing.length)
    )
    non_skewed_df, skewed_df = dataclasses.replace(
        slicing, tick=math.gcd(slicing.tick, radius)
    ).split(replicated_df)

    stripe_window = Window.partitionBy("slice", *keys, "stripe").orderBy(instant)
    count_through_range = F.count("*").over(
        stripe_window.rangeBetween(Window.unboundedPreceding, radius)
    )
    count_before_range = F.count("*").over(
        stripe_window.rangeBetween(Window.unboundedPreceding, -radius - 1)
    )
    return (
        union_all(
            [non_skewed_df, _assign_stripes(skewed_df, keys, radius)], fill_missing=True
        )
        .withColumn(
            "neighbours",
            count_through_range - count_before_range - 1 + or_zero("in_other_stripes"),
        )
        .filter(F.col("slice") == floor_to_multiple(instant, slicing.length))
        .select(*events.columns, "neighbours")
    )


def _assign_stripes(
    skewed_df: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Assign the same ``stripe`` to ticks that are an exact multiple of ``radius`` apart.

    Both bounds of an event's range fall in ticks of its own stripe. Every other tick is entirely inside
    or outside the range, so ``in_other_stripes`` can be computed from per-tick row counts.
    """
    tick_keys = ["slice", *keys, "tick"]
    inner_ticks_window = (
        Window.partitionBy("slice", *keys)
        .orderBy("tick")
        .rangeBetween(1 - radius, radius - 1)
    )
    in_other_stripes = F.sum("count").over(inner_ticks_window) - F.col("count")
    tick_counts_df = (
        skewed_df.groupBy(*tick_keys)
        .count()
        .select(*tick_keys, in_other_stripes.alias("in_other_stripes"))
    )
    return skewed_df.join(tick_counts_df, tick_keys).withColumn(
        "stripe", F.pmod("tick", F.lit(radius))
    )


def aggregate_wait_times(
    events: DataFrame, keys: Sequence[str], soon: int, slicing: SliceConfig = HOURLY
) -> DataFrame:
    """Aggregate, per slice, how long events wait for their key's next strictly later ``awaited`` event.

    Returns the keys, ``slice``, ``total_wait`` and three counts: ``waiting`` (non-awaited events),
    ``served`` (those with a later awaited event) and ``served_soon`` (those waiting at most ``soon``).
    """
    instant, awaited, wait, slice_start = map(
        F.col, ("instant", "awaited", "wait", "slice")
    )
    weight = F.coalesce("copies", F.lit(1))
    # Replicate awaited events into the slices up to `soon` before them. An event with no match in its
    # own slice must then wait longer than `soon`, so its wait can be derived from slice aggregates.
    replication_start = F.coalesce(_awaited_instant() - soon, instant)
    non_skewed_df, skewed_df = slicing.split(
        events.withColumn(
            "slice", explode_slices(replication_start, instant, slicing.length)
        )
    )

    later_events_window = _preceding_rows_window(
        Window.partitionBy("slice", *keys, "tick").orderBy(instant.desc(), awaited)
    )
    slice_totals_df = (
        union_all(
            [non_skewed_df, _build_ticks_with_lookahead(skewed_df, keys)],
            fill_missing=True,
        )
        .withColumn(
            "wait",
            F.when(
                ~awaited, F.min(_awaited_instant()).over(later_events_window) - instant
            ),
        )
        .groupBy("slice", *keys)
        .agg(
            F.min(_awaited_instant()).alias("first_awaited"),
            or_zero(sum_where(weight, ~awaited)).alias("waiting"),
            or_zero(sum_where(weight, wait.isNotNull())).alias("served_here"),
            or_zero(sum_where(weight, wait <= soon)).alias("served_soon"),
            F.sum(weight * wait.cast("double")).alias("wait_here"),
            sum_where(
                weight * (instant - slice_start).cast("double"),
                ~awaited & wait.isNull(),
            ).alias("head_starts"),
        )
    )

    later_slices_window = _preceding_rows_window(
        Window.partitionBy(*keys).orderBy(slice_start.desc())
    )
    next_awaited, waiting, served_in_slice = map(
        F.col, ("later", "waiting", "served_here")
    )
    cross_slice_wait = (waiting - served_in_slice) * (next_awaited - slice_start).cast(
        "double"
    ) - F.col("head_starts")
    return slice_totals_df.withColumn(
        "later", F.min("first_awaited").over(later_slices_window)
    ).select(
        *keys,
        "slice",
        "waiting",
        "served_soon",
        F.when(next_awaited.isNull(), served_in_slice)
        .otherwise(waiting)
        .alias("served"),
        (or_zero("wait_here") + or_zero(cross_slice_wait)).alias("total_wait"),
    )


def _build_ticks_with_lookahead(skewed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each tick's distinct events, counted in ``copies``, plus the first awaited event in its slice's later ticks."""
    tick_keys = ["slice", *keys, "tick"]
    later_ticks_window = _preceding_rows_window(
        Window.partitionBy("slice", *keys).orderBy(F.desc("tick"))
    )
    event_counts_df = skewed_df.groupBy(*tick_keys, "instant", "awaited").agg(
        F.count("*").alias("copies")
    )
    lookahead_df = (
        skewed_df.groupBy(*tick_keys)
        .agg(F.min(_awaited_instant()).alias("first_awaited"))
        .select(
            *tick_keys,
            F.min("first_awaited").over(later_ticks_window).alias("instant"),
            F.lit(True).alias("awaited"),
        )
    )
    return union_all([event_counts_df, lookahead_df], fill_missing=True)


def _awaited_instant() -> Column:
    return F.when(F.col("awaited"), F.col("instant"))


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def daily_peaks(
    spans: DataFrame, keys: Sequence[str], slicing: SliceConfig = HOURLY
) -> DataFrame:
    """Return the maximum number of concurrent spans (``peak``) and when it first occurs (``peak_at``) per key and day.

    Spans are half-open intervals ``[start, end)``, and ``day`` is the day's first instant. Days with
    no open span are omitted.
    """
    if DAY % slicing.length:
        raise ValueError("A slice must not reach into two days.")
    limit_shuffle_partition_size(spans.sparkSession)
    start_event = {"instant": "start", "change": F.lit(1)}
    end_event = {"instant": "end", "change": F.lit(-1)}
    changes_df = (
        spans.select(*keys, explode_rows(start_event, end_event))
        .groupBy("instant", *keys)
        .agg(
            F.sum("change").alias("change"),
            F.lit(0).alias("overshoot"),
            F.col("instant").alias("top_at"),
        )
        .withColumns(
            {
                "tick": floor_to_multiple("instant", slicing.tick),
                "slice": floor_to_multiple("instant", slicing.length),
            }
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("slice")
    slice_totals_df = (
        _aggregate_net_change(
            _aggregate_net_change(changes_df, ["tick", "slice", *keys]),
            ["slice", *keys],
        )
        .withColumn("left_open", F.sum("change").over(key_window))
        .withColumn("next_change", F.lead("instant").over(key_window))
    )

    # A daily peak is either the peak of one of the day's slices or the count carried over at midnight.
    day, open_at_slice_end, instant = map(F.col, ("day", "left_open", "instant"))
    last_open_instant = F.when(
        open_at_slice_end > 0, F.col("next_change") - 1
    ).otherwise(instant)
    is_same_day = day == floor_to_multiple(instant, DAY)
    return (
        slice_totals_df.withColumn(
            "day", explode_slices(instant, last_open_instant, DAY)
        )
        .withColumn(
            "level",
            open_at_slice_end + F.when(is_same_day, F.col("overshoot")).otherwise(0),
        )
        .withColumn("top_at", F.when(is_same_day, F.col("top_at")).otherwise(day))
        .filter("level > 0")
        .groupBy(*keys, "day")
        .agg(F.max("level").alias("peak"), _earliest_peak_time().alias("peak_at"))
    )


def _aggregate_net_change(
    changes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each group's changes, which may already be partial aggregates, into one net ``change``.

    ``instant`` is the time of the first change. The running total peaks at ``top_at``, where it
    exceeds its final value by ``overshoot``.
    """
    level = F.sum("change").over(
        Window.partitionBy(*group_cols).orderBy("instant")
    ) + F.col("overshoot")
    return (
        changes_df.withColumn("level", level)
        .groupBy(*group_cols)
        .agg(
            F.min("instant").alias("instant"),
            F.sum("change").alias("change"),
            (F.max("level") - F.sum("change")).alias("overshoot"),
            _earliest_peak_time().alias("top_at"),
        )
    )


def _earliest_peak_time() -> Column:
    return F.max_by("top_at", F.struct("level", F.negate("top_at")))
