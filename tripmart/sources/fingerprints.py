"""Fingerprints for detecting file changes in a directory, computed from file metadata rather than contents.

Jobs mark each completed output directory with the fingerprint of its input, so later runs can skip unchanged data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripmart import files
from tripmart.sources.monthly import MONTH_COLUMNS, Month, MonthlyStore

_FINGERPRINT_MARKER_PREFIX = "_MADE_FROM_"


class ListingSummary(NamedTuple):
    """The fingerprint, total size in bytes and file count of a file listing."""

    fingerprint: str
    size: int
    files: int


def compute_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Compute the fingerprint of a file or directory."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .agg(_fingerprint_expr())
        .first()
        .fingerprint
    )


def summarize_monthly_files(store: MonthlyStore) -> dict[Month, ListingSummary]:
    """Return a listing summary for each month that has files."""
    summaries = (
        store.listing()
        .groupBy(*MONTH_COLUMNS)
        .agg(_fingerprint_expr(), F.sum("length"), F.count("*"))
    )
    return {
        Month(year, month): ListingSummary(*summary)
        for year, month, *summary in summaries.collect()
    }


def write_fingerprint_marker(
    spark: SparkSession, output_dir: str, fingerprint: str
) -> None:
    """Mark a completed directory with its input fingerprint. Overwriting the directory removes the marker."""
    files.write_text(spark, f"{output_dir}/{_FINGERPRINT_MARKER_PREFIX}{fingerprint}")


def has_fingerprint_marker(
    spark: SparkSession, output_dir: str, fingerprint: str
) -> bool:
    """Return whether a directory was fully built from the input with this fingerprint."""
    return files.exists(
        spark, f"{output_dir}/{_FINGERPRINT_MARKER_PREFIX}{fingerprint}"
    )


def copy_fingerprint_markers(
    spark: SparkSession, source: str, destination: str
) -> None:
    """Copy fingerprint markers from ``source`` to a directory containing the same rows."""
    for name in files.find(spark, source, f"{_FINGERPRINT_MARKER_PREFIX}*"):
        files.write_text(spark, f"{destination}/{name}")


def _fingerprint_expr() -> Column:
    file_name = F.substring_index("path", "/", -1)
    return F.hex(F.bit_xor(F.xxhash64(file_name, "length", "modificationTime"))).alias(
        "fingerprint"
    )
