"""Shuffle small fixed-width records by packing them into one Spark row per batch and target partition.

Without packing, per-row overhead would dominate the runtime and shuffle size of operators that emit
a record for every few bytes of text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.arrays import mix64, run_starts
from tripmart.llm.blocks import to_binary_array, get_data_and_offsets
from tripmart.llm.resources import release_memory

PACKED_SCHEMA = "partition int, records binary"


def estimate_num_partitions(spark: SparkSession, total_bytes: float) -> int:
    """So many partitions that each holds at most twice ``spark.sql.files.maxPartitionBytes`` of records."""
    max_partition_bytes = (
        2 * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / max_partition_bytes),
    )


def pack_by_partition(
    records: np.ndarray, keys: np.ndarray, partitions: int
) -> pa.RecordBatch:
    """Hash-partition records by integer key and pack them into ``PACKED_SCHEMA`` rows."""
    partition_ids = ((mix64(keys) >> 32) * partitions >> 32).astype(
        np.min_scalar_type(partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    partition_starts = run_starts(partition_ids[order])
    packed = to_binary_array(
        records.take(order),
        np.append(partition_starts, len(records)) * records.itemsize,
    )
    return pa.record_batch(
        {
            "partition": partition_ids[order[partition_starts]].astype(np.int32),
            "records": packed,
        }
    )


def shuffle_packed_records(
    packed: DataFrame,
    partitions: int,
    dtype: np.dtype,
    reducer: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle ``packed`` and apply ``reducer`` to each partition, passing it at least one array of records."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        yield np.empty(0, dtype)
        for batch in batches:
            data, offsets = get_data_and_offsets(batch["records"])
            yield data[offsets[0] : offsets[-1]].view(dtype)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from reducer(unpack(batches))
        release_memory()

    return packed.repartitionById(partitions, "partition").mapInArrow(
        process_partition, schema
    )
