"""Schema detection for Parquet files with differing columns and types, which Spark cannot read in one scan."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripmart import files
from tripmart.runtime import run_concurrently

# The schema of Spark's binaryFile source. Files are opened only if the query uses ``content``.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_file_schemas(
    spark: SparkSession, paths: Collection[str]
) -> dict[str, StructType]:
    """Return each file's schema, reading only footers and running Spark's inference once per distinct schema."""
    footers = dict(
        zip(
            paths,
            run_concurrently(
                spark, lambda path: files.read_parquet_schema(spark, path), paths
            ),
            strict=True,
        )
    )
    sample_paths = {footer: path for path, footer in footers.items()}
    schemas = {
        footer: spark.read.parquet(escape_glob_path(path)).schema
        for footer, path in sample_paths.items()
    }
    return {path: schemas[footer] for path, footer in footers.items()}


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
