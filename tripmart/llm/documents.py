"""Column conventions shared by the text operators."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.files import generate_unique_name
from tripmart.functions.columns import ColumnOrName, as_column

# Composite document key. The version is a hash of the text that distinguishes rows sharing a doc_id.
DOCUMENT_KEY = ("doc_id", "version")


def key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY``."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ]


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(as_column(text), F.lit("")).cast("binary")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` (one row per ``DOCUMENT_KEY``) to ``docs``, overwriting columns with the same names."""
    key_aliases = {name: generate_unique_name() for name in DOCUMENT_KEY}
    condition = reduce(
        and_,
        (
            key.eqNullSafe(F.col(alias))
            for key, alias in zip(key_columns(), key_aliases.values())
        ),
    )
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    return (
        docs.drop(*result_columns)
        .join(results.withColumnsRenamed(key_aliases), condition, how)
        .drop(*key_aliases.values())
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, overwriting columns with the same names."""
    temp_name = generate_unique_name()
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
