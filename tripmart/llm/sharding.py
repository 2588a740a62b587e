"""Size-balanced sharding by histogram sort, using only DataFrame operations.

Each round sums the exact bytes between candidate key boundaries (probes) across all partitions, then adds
probes wherever a splitter is still too far from its target. The full rows are shuffled only once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.files import generate_unique_name
from tripmart.runtime import materialize

_PROBES_PER_ROUND = 2048
_MIN_PROBES_PER_CELL = 4
_COPY_BITS = 20
_MIN_KEY = -(1 << 63)


class _HistogramBin(NamedTuple):
    """The minimum key, maximum key, row count and total bytes of the rows between two adjacent probes."""

    low: int
    high: int
    rows: int
    size: int


def content_key() -> Column:
    """Return a sort key that orders documents pseudo-randomly but keeps identical texts adjacent.

    The low bits come from the id hash, so a large group of duplicates can still be split across shards.
    """
    text_bits = F.shiftleft(F.xxhash64("text"), _COPY_BITS)
    return text_bits.bitwiseOR(F.xxhash64("doc_id").bitwiseAND((1 << _COPY_BITS) - 1))


def shard_by_bytes(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    ties: Sequence[str] = (),
    tolerance: float = 0.002,
    task_bytes: int = 128 << 20,
    max_tasks: int = 1 << 16,
) -> DataFrame:
    """Range-partition by the integer ``key``, adding ``shard`` and ``slot`` (a contiguous 0-based index per shard).

    Each shard's total ``size`` is within ``tolerance`` of the mean unless key skew prevents it: rows with
    the same key stay together, ordered by the tie-breaker columns ``ties``. To avoid sorting a large shard
    in one task, it is split into ranges of about ``task_bytes``, or larger if limited by ``max_tasks``.

    All rows are preserved, and duplicates get separate slots. Existing ``shard`` and ``slot`` columns are
    overwritten. Null keys sort first, and null or negative sizes count as 0. Some shards may be empty if
    there are too few rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.coalesce(key.cast("bigint"), F.lit(_MIN_KEY))
    keys_df = materialize(
        df.select(
            key.alias("key"), F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
        )
    )
    bins = _build_histogram(keys_df, [])
    num_rows = sum(b.rows for b in bins)
    total_bytes = sum(b.size for b in bins)
    ranges_per_shard = max(
        1,
        min(
            math.ceil(total_bytes / num_shards / task_bytes),
            min(max_tasks, num_rows) // num_shards,
        ),
    )
    num_ranges = num_shards * ranges_per_shard

    # The tolerance applies only at shard boundaries; ranges within a shard need only be roughly balanced.
    max_errors = {
        True: tolerance * total_bytes / num_shards / 2,
        False: total_bytes / num_ranges / 4,
    }
    targets = [
        (total_bytes * i / num_ranges, max_errors[i % ranges_per_shard == 0])
        for i in range(1, num_ranges)
    ]
    bins, split_indices = (
        _refine_histogram(keys_df, bins, targets) if total_bytes else (bins, [])
    )
    cumulative_rows = [0, *accumulate(b.rows for b in bins)]
    row_offsets = [0, *(cumulative_rows[i] for i in split_indices)]
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    sort_key_col = generate_unique_name()
    range_id_col = generate_unique_name()
    splitters = [bins[i].low for i in split_indices if i < len(bins)]
    row_number = F.row_number().over(
        Window.partitionBy(range_id_col).orderBy(sort_key_col, *ties)
    )
    shard = F.floor(F.col(range_id_col) / ranges_per_shard).cast("int")
    return (
        df.withColumn(sort_key_col, key)
        .withColumn(range_id_col, find_range_index(F.col(sort_key_col), splitters))
        .repartitionById(num_ranges, range_id_col)
        .withColumns(
            {
                "shard": shard,
                "slot": F.get(long_array(slot_offsets), range_id_col) + row_number - 1,
            }
        )
        .drop(sort_key_col, range_id_col)
    )


def find_range_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ``boundaries`` that are <= ``key`` by binary search. They must be sorted in ascending order."""
    boundary_array = long_array(boundaries)
    steps = F.array(
        *(F.lit(1 << power) for power in range(len(boundaries).bit_length(), -1, -1))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _refine_histogram(
    keys_df: DataFrame, bins: list[_HistogramBin], targets: list[tuple[float, float]]
) -> tuple[list[_HistogramBin], list[int]]:
    """Split bins until each target byte offset is met within its allowed error, or its bin has a single key.

    Returns the refined bins and, for each target, the number of bins before its split point.
    """
    while True:
        cumulative_bytes = [0, *accumulate(current_bin.size for current_bin in bins)]
        split_indices = []
        probes = set()
        bins_to_split = set()
        for target, max_error in targets:
            index = bisect_right(cumulative_bytes, target) - 1
            current_bin = bins[index]
            split_indices.append(
                index + (target - cumulative_bytes[index] > current_bin.size / 2)
            )
            probes.update(neighbour.low for neighbour in bins[index : index + 2])
            if (
                abs(cumulative_bytes[split_indices[-1]] - target) > max_error
                and current_bin.low < current_bin.high
            ):
                bins_to_split.add(current_bin)
        if not bins_to_split:
            return bins, split_indices
        probes_per_bin = max(
            _MIN_PROBES_PER_CELL, _PROBES_PER_ROUND // len(bins_to_split)
        )
        for low, high, _, _ in bins_to_split:
            probes.update(
                low + 1 + (high - low) * step // probes_per_bin
                for step in range(1, probes_per_bin)
            )
        bins = _build_histogram(keys_df, sorted(probes))


def _build_histogram(keys_df: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    histogram_df = keys_df.groupBy(find_range_index(F.col("key"), probes)).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(_HistogramBin(*stats) for _, *stats in histogram_df.collect())


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal from a single string, to avoid one query plan node per element."""
    return F.split(F.lit(",".join(map(str, values)) or None), ",").cast("array<bigint>")
