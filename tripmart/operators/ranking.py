"""Select rows by their rank within a group, without sorting a whole group in one task.

A fixed top-N limit is applied before the shuffle. Ranks that depend on the group size take two scans
and no full shuffle: the first counts the rows per bucket of adjacent values (the ``band`` column),
and the second sorts only the buckets that contain a target rank, each independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName
from tripmart.functions.numbers import log_bucket, ceil_fraction
from tripmart.runtime import (
    materialize,
    partitions_needed,
    tune_shuffle_partitions,
    limit_scan_partition_size,
)

# Numeric buckets are about 3% wide, so a group has few of them regardless of its value range.
_BUCKETS_PER_LOG_UNIT = 32
# Digests are bucketed by their leading zeros plus three more digits, so the lowest buckets are the narrowest.
_DIGEST_BUCKET_PATTERN = "^0*.{0,3}"
# A hot key has about 20,000 rows or more. No key outside the 1,000 largest can hold 0.1% of all rows.
_PROBED_SHARE = 0.001
_CROWD_IN_PROBE = 20
_MAX_CROWDS = 1000


def previous_step_value(
    value_col: ColumnOrName, keys: Sequence[str], step: ColumnOrName
) -> Column:
    """Return ``value_col`` from the row whose ``step`` is exactly 1 lower. Unlike ``lag``, a gap yields null."""
    return F.first(value_col).over(
        Window.partitionBy(*keys).orderBy(step).rangeBetween(-1, -1)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies this limit within each input partition, so a hot key shuffles few rows. Doing so
    sorts each input partition, so partitions must be small.
    """
    limit_scan_partition_size(rows.sparkSession)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row of each group. Null keys are treated as equal."""
    return top_per_group(rows, keys, order_by, 1).drop("place")


def first_per_group_hash_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Apply :func:`first_per_group` with bounded task sizes, for file-backed input with mostly unique keys.

    A scan cannot be split below a row group, so rows are hash-partitioned by ``partition_cols`` into as many
    partitions as needed before sorting. Input small enough to sort in one task skips skew detection.
    """
    if partitions_needed(rows) > 1:
        rows = _repartition_for_dedup(
            rows, keys, order_by, partition_cols, in_ranges=False
        )
    return first_per_group(rows, keys, order_by)


def first_per_group_range_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Apply :func:`first_per_group` after range-partitioning by ``partition_cols``."""
    return first_per_group(
        _repartition_for_dedup(rows, keys, order_by, partition_cols, in_ranges=True),
        keys,
        order_by,
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``group_size`` n and, for each named quantile q, the value at rank ceil(q * n).

    Keys must not be null and values must be finite. Uses the nearest-rank method, without interpolation.
    """
    target_ranks = {
        name: ceil_fraction("group_size", quantile)
        for name, quantile in quantiles.items()
    }
    offset = F.col("preceding")
    contains_target_rank = F.exists(
        F.array(*target_ranks.values()),
        lambda rank: rank.between(offset + 1, offset + F.col("band_size")),
    )
    bucketed_df = rows.select(
        *keys, value_col, log_bucket(value_col, _BUCKETS_PER_LOG_UNIT).alias("band")
    )
    target_buckets = materialize(
        _compute_bucket_counts(bucketed_df, keys).filter(contains_target_rank)
    )

    # Identify buckets by ``preceding`` after the join. Grouping by the join key would prevent skew-join splitting.
    cumulative_count = offset + F.sum("copies").over(
        Window.partitionBy(*keys, "preceding").orderBy(value_col)
    )
    quantile_cols = [
        F.min(F.when(F.col("reached") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        bucketed_df.join(target_buckets, [*keys, "band"])
        .groupBy(*keys, "preceding", "group_size", value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("reached", cumulative_count)
        .groupBy(*keys, "group_size")
        .agg(*quantile_cols)
    )


def sample_by_lowest_digest(
    rows: DataFrame, keys: Sequence[str], digest_col: str, share: Fraction
) -> DataFrame:
    """Sample the ceil(share * n) rows with the lowest hexadecimal ``digest_col`` from each group of n rows.

    Adds n as ``group_size`` and the sample size as ``taken``. Keys must not be null.
    """
    bucketed_df = rows.withColumn(
        "band", F.regexp_extract(digest_col, _DIGEST_BUCKET_PATTERN, 0)
    )
    bucket_counts = _compute_bucket_counts(bucketed_df, keys).withColumn(
        "taken", ceil_fraction("group_size", share)
    )
    rank = F.col("preceding") + F.row_number().over(
        Window.partitionBy(*keys, "band").orderBy(digest_col)
    )
    return (
        bucketed_df.join(
            materialize(bucket_counts.filter("preceding < taken")), [*keys, "band"]
        )
        .withColumn("place", rank)
        .filter("place <= taken")
        .select(*rows.columns, "group_size", "taken")
    )


def _repartition_for_dedup(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    partition_cols: Sequence[str],
    *,
    in_ranges: bool,
) -> DataFrame:
    """Shuffle rows into small partitions, deduplicating hot keys first to avoid skew.

    The hot keys and the row count are estimated together from one scan of the keys. Every group
    keeps its first row regardless of the estimate's accuracy.
    """
    key_hash = F.xxhash64(*keys)
    row_count, max_task_rows, hot_key_hashes = _estimate_size_and_skew(rows, key_hash)
    num_partitions = tune_shuffle_partitions(rows, row_count, max_task_rows)
    if hot_key_hashes:
        is_hot_key = key_hash.isin(hot_key_hashes)
        rows = rows.filter(~is_hot_key).unionByName(
            first_per_group(rows.filter(is_hot_key), keys, order_by)
        )
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    return (
        repartition(num_partitions, *partition_cols)
        if num_partitions
        else repartition(*partition_cols)
    )


def _estimate_size_and_skew(
    rows: DataFrame, key_hash: Column
) -> tuple[int, int, list[int]]:
    """Estimate the row count, the maximum rows read by one task, and the ``key_hash`` values of hot keys."""
    limit_scan_partition_size(
        rows.sparkSession
    )  # The tasks counted here must match those that will feed the shuffle.
    sample_df = rows.select(
        key_hash.alias("group"), F.spark_partition_id().alias("task")
    ).sample(_PROBED_SHARE, seed=0)
    counts = sample_df.groupingSets([["group"], ["task"]], "group", "task").count()
    task_rows = F.when(F.isnotnull("task"), F.col("count") / _PROBED_SHARE)
    hot_key = F.when(
        F.isnull("task") & (F.col("count") >= _CROWD_IN_PROBE),
        F.struct("count", "group"),
    )
    top_hot_keys = F.slice(
        F.sort_array(F.collect_list(hot_key), asc=False), 1, _MAX_CROWDS
    )
    row_count, max_task_rows, hot_key_hashes = counts.agg(
        F.sum(task_rows), F.max(task_rows), top_hot_keys["group"]
    ).first()
    return round(row_count or 0), round(max_task_rows or 0), hot_key_hashes


def _compute_bucket_counts(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group and bucket, count the rows in the bucket, in the ``preceding`` buckets and in the whole group."""
    group_window = Window.partitionBy(*keys)
    return (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.count("*").alias("band_size"))
        .withColumn(
            "preceding",
            F.sum("band_size").over(group_window.orderBy("band")) - F.col("band_size"),
        )
        .withColumn("group_size", F.sum("band_size").over(group_window))
    )
