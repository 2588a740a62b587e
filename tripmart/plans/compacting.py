"""Compact month partitions fragmented by many small appends into a few large files.

The new files are written to a staging directory, then each month is swapped in with two moves. The old
directory is moved to ``_superseded``, which is ignored by readers and never cleaned up.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import files
from tripmart.functions.times import month_index
from tripmart.models.conform import align_to_schema_exprs, common_schema
from tripmart.operators.combine import union_all
from tripmart.plans.conforming import month_totals
from tripmart.plans.steps import BYTES_PER_STEP, batch_by_size
from tripmart.runtime import materialize
from tripmart.services import Service
from tripmart.sources.fingerprints import (
    copy_fingerprint_markers,
    summarize_monthly_files,
)
from tripmart.sources.monthly import (
    MONTH_COLUMNS,
    Month,
    MonthlyStore,
    MonthlyFileGroup,
)
from tripmart.sources.partitions import create_zstd_writer

TARGET_FILE_BYTES = 64 * 2**20

_COMPACTED = "_compacted"
_SUPERSEDED = "_superseded"


def compact_months(
    store: MonthlyStore,
    service: Service,
    file_bytes: int = TARGET_FILE_BYTES,
    bytes_per_step: int = BYTES_PER_STEP,
) -> DataFrame:
    """Compact each conformed month to at most one file per ``file_bytes``, and return row and file statistics.

    Months that are already compact are skipped. An interrupted run is completed by the next one.
    """
    if store.is_streamed():
        raise FileExistsError(
            f"{store.path} belongs to a stream, whose log would hide the compacted files."
        )
    _recover_interrupted_swaps(store)
    stats_before = materialize(
        store.listing().groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("files_before"))
    )

    # Small files are mostly overhead, so a month can shrink enough to need a second, smaller rewrite.
    while month_sizes := _find_fragmented_months(store, file_bytes):
        target_file_counts = {
            month: max(1, size // (2 * file_bytes))
            for month, size in month_sizes.items()
        }
        for batch in batch_by_size(month_sizes, bytes_per_step):
            for file_groups in _group_by_schema(store.parts(batch)):
                _rewrite_months(store, service, file_groups, target_file_counts)

    stats_after = store.listing().groupBy(*MONTH_COLUMNS)
    stats_after = stats_after.agg(
        F.count("*").alias("files_after"), F.sum("length").alias("bytes_after")
    )
    return (
        month_totals(store)
        .join(stats_before, list(MONTH_COLUMNS))
        .join(stats_after, list(MONTH_COLUMNS))
    )


def _find_fragmented_months(store: MonthlyStore, file_bytes: int) -> dict[Month, int]:
    listings = summarize_monthly_files(store).items()
    return {
        month: size
        for month, (_, size, file_count) in listings
        if file_count > math.ceil(size / file_bytes)
    }


def _group_by_schema(
    file_groups: Sequence[MonthlyFileGroup],
) -> list[list[MonthlyFileGroup]]:
    """Batch file groups by their month's set of schemas, so that no month gains another month's columns."""
    schemas_by_month = defaultdict(set)
    groups_by_schemas = defaultdict(list)
    for group in file_groups:
        schemas_by_month[group.month].add(group.schema)
    for group in file_groups:
        groups_by_schemas[frozenset(schemas_by_month[group.month])].append(group)
    return list(groups_by_schemas.values())


def _rewrite_months(
    store: MonthlyStore,
    service: Service,
    file_groups: Sequence[MonthlyFileGroup],
    target_file_counts: Mapping[Month, int],
) -> None:
    """Repartition each month evenly into its target number of files, one per task, and swap them in."""
    months = sorted({group.month for group in file_groups})
    file_counts = [target_file_counts[month] for month in months]
    month_indices = F.lit([month.number for month in months])
    month_file_count = F.map_from_arrays(month_indices, F.lit(file_counts))[
        month_index()
    ]
    cumulative_file_count = F.map_from_arrays(
        month_indices, F.lit([*accumulate(file_counts)])
    )[month_index()]
    partition_id = (
        cumulative_file_count
        - 1
        - F.pmod(F.hash("_metadata.file_path", "_metadata.row_index"), month_file_count)
    )

    merged_schema = common_schema([group.schema for group in file_groups], service)
    run_id = files.generate_unique_name()
    source_dfs = store.read_parts(file_groups)
    combined_df = union_all(
        df.select(
            *map(F.expr, align_to_schema_exprs(df.columns, merged_schema)),
            partition_id.alias(run_id),
        )
        for df in source_dfs
    )
    repartitioned_df = combined_df.repartitionById(sum(file_counts), run_id).drop(
        run_id
    )
    writer = create_zstd_writer(repartitioned_df).option("maxRecordsPerFile", 0)
    writer.partitionBy(*MONTH_COLUMNS).parquet(f"{store.path}/{_COMPACTED}/{run_id}")

    for month in months:
        live_path = store.folder_of(month)
        compacted_path = f"{store.path}/{_COMPACTED}/{run_id}/{month.folder}"
        if not files.exists(store.spark, compacted_path):
            repartitioned_df.drop(*MONTH_COLUMNS).limit(0).write.parquet(compacted_path)
        copy_fingerprint_markers(store.spark, live_path, compacted_path)
        files.move(
            store.spark,
            live_path,
            f"{store.path}/{_SUPERSEDED}/{run_id}/{month.folder}",
        )
        files.move(store.spark, compacted_path, live_path)


def _recover_interrupted_swaps(store: MonthlyStore) -> None:
    """Complete swaps that were interrupted between their two moves, unless the month has since been rewritten."""
    for relative_path in files.find(
        store.spark, f"{store.path}/{_COMPACTED}", "*/year=*/month=*"
    ):
        live_path = f"{store.path}/{relative_path.partition('/')[2]}"
        is_superseded = files.exists(
            store.spark, f"{store.path}/{_SUPERSEDED}/{relative_path}"
        )
        if is_superseded and not files.exists(store.spark, live_path):
            files.move(
                store.spark, f"{store.path}/{_COMPACTED}/{relative_path}", live_path
            )
