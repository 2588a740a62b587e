"""Union, semi-join, anti-join and diff helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def with_tag(rows: DataFrame, tag_col: str, value: str) -> DataFrame:
    """Prepend a column named ``tag_col`` containing the literal ``value``."""
    return rows.select(F.lit(value).alias(tag_col), "*")


def union_tagged(tag_col: str, dfs_by_tag: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, tagging each with its mapping key using :func:`with_tag`."""
    return union_all(with_tag(df, tag_col, tag) for tag, df in dfs_by_tag.items())


def semi_join_null_safe(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key exists in ``others``, using a null-safe semi-join."""
    return _filter_by_key(rows, others, key, "left_semi")


def without_key_in(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key does not exist in ``others``, using a null-safe anti-join."""
    return _filter_by_key(rows, others, key, "left_anti")


def compare(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Diff two versions of a table with a full outer join on a unique, non-null ``key``.

    Each side's non-key columns become the struct ``old`` or ``new``, which is null if that side lacks the key.
    ``differing`` lists the columns whose values differ, alphabetically. The comparison is null-safe.
    """
    value_cols = sorted(set(old_df.columns) - {key})
    value_struct = F.struct(*value_cols)
    return (
        old_df.select(key, value_struct.alias("old"))
        .join(new_df.select(key, value_struct.alias("new")), key, "full")
        .withColumn("differing", differing_fields(value_cols))
    )


def differing_fields(names: Iterable[str]) -> Column:
    """Return an array of the field ``names`` whose values differ between structs ``old`` and ``new`` (null-safe)."""
    return F.array_compact(
        F.array(
            *(
                F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
                for name in names
            )
        )
    )


def _filter_by_key(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_key = [f"other_{name}" for name in key]
    join_condition = [
        F.equal_null(left_col, right_col)
        for left_col, right_col in zip(key, other_key, strict=True)
    ]
    return rows.join(others.select(*key).toDF(*other_key), join_condition, how)
