"""Spark session setup, partition tuning, checkpointing and concurrent job execution."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripmart import files

_MAX_CONCURRENT_JOBS = 8
# Concurrent jobs share a session, so one must not lower a setting that another has just raised.
_SETTINGS_LOCK = Lock()

# Trip records are about 12x larger in sort memory than in a Parquet file.
_MAX_SORTED_SCAN_BYTES = 32 * 2**20
# Narrow rows that pass through several sorts need 20-40x their shuffle size in memory.
_MAX_SORTED_SHUFFLE_BYTES = 8 * 2**20
# This much input holds under a million trip records, which one task can sort in about 250 MB.
_SCANNED_BYTES_PER_PARTITION = 16 * 2**20
# The equivalent row limit, for files that compress better than usual.
_ROWS_PER_PARTITION = 1_000_000
# Each open Parquet writer uses a few MB in addition to its unflushed compressed rows.
_MAX_OPEN_FILES = 32
# Adaptive query execution (AQE) uses the second setting instead of the first when it is set.
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every Column operation makes plans about 20x slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tripmart").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Cap scan partitions at 32 MiB, for stages in which each task sorts its entire input.

    The setting is session-scoped and read at execution time, so it is not restored. A lower existing value is kept.
    """
    _cap_size_setting(
        spark, "spark.sql.files.maxPartitionBytes", _MAX_SORTED_SCAN_BYTES
    )


def limit_shuffle_partition_size(spark: SparkSession) -> None:
    """Cap the target size of coalesced shuffle partitions at 8 MiB for the rest of the session."""
    _cap_size_setting(
        spark,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        _MAX_SORTED_SHUFFLE_BYTES,
    )


def partitions_needed(rows: DataFrame) -> int:
    """Estimate the number of partitions needed to sort ``rows``: one per 16 MiB of input files.

    Does not trigger a job. Joins, aggregates and in-memory data have unknown size and count as zero.
    """
    return math.ceil(
        _estimate_scan_bytes(rows.select()._jdf.queryExecution().sparkPlan())
        / _SCANNED_BYTES_PER_PARTITION
    )


def ensure_min_shuffle_partitions(spark: SparkSession, at_least: int) -> None:
    """Raise the shuffle partition count to ``at_least`` for the rest of the session. A higher value is kept."""
    with _SETTINGS_LOCK:
        for setting in _PARTITION_SETTINGS:
            if int(spark.conf.get(setting) or at_least) < at_least:
                spark.conf.set(setting, at_least)


def limit_sort_partition_size(spark: SparkSession, partitions: int) -> None:
    """Spread post-shuffle sorts over at least ``partitions`` partitions for the rest of the session.

    The partition count alone does not limit task size, because AQE coalesces partitions by compressed size.
    """
    if partitions > 1:
        ensure_min_shuffle_partitions(spark, partitions)
        limit_shuffle_partition_size(spark)


def tune_shuffle_partitions(
    rows: DataFrame, row_count: int, max_rows_per_task: int
) -> int | None:
    """Apply :func:`limit_sort_partition_size` for ``rows``. Return a partition count, or None to use the session's.

    Above ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a map task buffers all its shuffle output, which is
    at least one row group. The count is capped at that threshold if the buffer would need more memory than the sorts.
    """
    spark = rows.sparkSession
    limit_sort_partition_size(
        spark, max(partitions_needed(rows), math.ceil(row_count / _ROWS_PER_PARTITION))
    )
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    is_buffered = any(
        int(spark.conf.get(setting) or 0) > bypass_threshold
        for setting in _PARTITION_SETTINGS
    )
    typical_scan_rows = (
        _ROWS_PER_PARTITION * 2
    )  # A scan task reads 32 MiB, twice the 16 MiB per sort partition.
    buffer_exceeds_sort = (
        max_rows_per_task > typical_scan_rows
        and max_rows_per_task * bypass_threshold > row_count
    )
    return bypass_threshold if is_buffered and buffer_exceeds_sort else None


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers so tasks can write partitioned data without sorting it first.

    A task falls back to sorting its remaining rows once it reaches 32 output partitions, so scan size is
    capped too. Both settings persist for the session. An existing writer limit is kept.
    """
    limit_scan_partition_size(spark)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(setting)) <= 0:
        spark.conf.set(setting, _MAX_OPEN_FILES)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting, and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back. The files last until the application ends.

    The result survives executor loss. Spark also gets accurate size statistics, so a join broadcasts
    it if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    spark = rows.sparkSession
    path = files.create_session_temp_folder(spark, get_checkpoint_dir(spark))
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`materialize`, but delete the files when the context exits."""
    spark = rows.sparkSession
    with files.work_folder(spark, get_checkpoint_dir(spark)) as path:
        rows.write.mode("append").parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to truncate lineage in iterative jobs."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _estimate_scan_bytes(step: JavaObject) -> int:
    node_type = step.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        return step.selectedPartitions().totalFileSize()
    if node_type not in ("ProjectExec", "FilterExec", "UnionExec"):
        return 0
    children = step.children()
    return sum(
        _estimate_scan_bytes(children.apply(index)) for index in range(children.size())
    )


def _cap_size_setting(spark: SparkSession, setting: str, max_bytes: int) -> None:
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(setting)
        )
        > max_bytes
    ):
        spark.conf.set(setting, max_bytes)
