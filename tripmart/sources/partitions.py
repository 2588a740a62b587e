"""Dynamic partition overwrite for Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tripmart import files
from tripmart.runtime import enable_concurrent_writers

Partition = tuple[int | str, ...]

_OUTDATED = "_OUTDATED"


def create_zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Zstandard writer. Zstandard halves the size of the hex trip IDs, which Snappy does not compress."""
    return df.write.option("compression", "zstd")


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Collect the distinct partition values in ``df``. The result scales with the date range, not the row count."""
    return sorted(tuple(row) for row in df.select(*columns).distinct().collect())


def format_partition_path(columns: Sequence[str], partition: Partition) -> str:
    """Format a Hive-style partition path. Values must be numbers or strings that need no escaping."""
    return "/".join(
        f"{column}={value}" for column, value in zip(columns, partition, strict=True)
    )


def overwrite_partitions(
    df: DataFrame, path: str, columns: Sequence[str], expected: Iterable[Partition] = ()
) -> None:
    """Overwrite the partitions present in ``df`` and truncate the remaining ``expected`` partitions.

    Spark swaps partition directories only after all tasks succeed, but skips partitions that receive
    no rows. These are detected without an extra scan, by a marker file that survives the overwrite.
    Each gets an empty Parquet file, even if the partition is new, so that it stays readable and an
    empty delivery can be distinguished from a missing one.
    """
    spark = df.sparkSession
    enable_concurrent_writers(spark)
    expected_folders = [
        f"{path}/{format_partition_path(columns, partition)}" for partition in expected
    ]
    for folder in expected_folders:
        if files.exists(spark, folder):
            files.write_text(spark, f"{folder}/{_OUTDATED}")

    create_zstd_writer(df).partitionBy(*columns).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(path)

    for folder in expected_folders:
        if files.exists(spark, f"{folder}/{_OUTDATED}") or not files.exists(
            spark, folder
        ):
            df.drop(*columns).limit(0).write.mode("overwrite").parquet(folder)
