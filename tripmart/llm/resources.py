"""Helpers that limit the memory and disk usage of the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MiB, unless the session already sets a limit.

    Each task holds several off-heap copies of its batch, and the default allows up to 64 MiB per copy.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "2m")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job, so disk usage does not accumulate across jobs."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def release_memory() -> None:
    """Return unused pool memory to the OS. An idle worker would otherwise retain it between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
