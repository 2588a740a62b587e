"""Tests for histogram-sort sharding: balanced byte sizes, contiguous slots and a single shuffle."""

from __future__ import annotations

import re
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, documents, add_edge_case_rows
from tripmart.llm.sharding import content_key, find_range_index, shard_by_bytes


def assert_in_order_without_gaps(sharded_df):
    rows = sharded_df.orderBy("shard", "slot").toPandas()
    assert rows.key.is_monotonic_increasing
    assert rows.slot.equals(rows.groupby("shard").cumcount())
    return rows


@pytest.mark.parametrize(
    "key",
    [
        lambda: F.col("id"),
        lambda: F.expr("if(id % 2 = 0, id, xxhash64(id))"),
        content_key,
    ],
    ids=["dense", "half of them in a narrow band", "a third of them copies"],
)
def test_shard_sizes_are_within_tolerance_with_multiple_tasks_per_shard(spark, key):
    df = spark.range(30_000).selectExpr(
        "id", "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    df = df.withColumns({"key": key(), "size": F.expr("1 + id * id % 97 + id div 300")})
    sharded_df = shard_by_bytes(
        df, 7, F.col("key"), F.col("size"), tolerance=0.001, task_bytes=100_000
    )
    actual = assert_in_order_without_gaps(
        sharded_df.withColumn("task", F.spark_partition_id())
    )
    shard_sizes = actual.groupby("shard")["size"].sum()
    assert sorted(actual.id) == list(range(30_000)) and list(shard_sizes.index) == list(
        range(7)
    )
    assert (shard_sizes / shard_sizes.mean()).between(0.999, 1.001).all()
    assert actual.groupby("task")["size"].sum().max() <= 150_000

    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_handles_oversized_row_and_fewer_rows_than_shards(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, 10**12), (3, None), (3, -4), (4, 5)], "key bigint, size bigint"
    )
    actual = assert_in_order_without_gaps(
        shard_by_bytes(df, 24, F.col("key"), F.col("size"))
    )
    assert len(actual) == 5 and actual.shard.between(0, 23).all()
    assert (actual.shard == actual.shard[1]).sum() == 1


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = add_edge_case_rows([(i, f"text {i}") for i in range(20)])
    docs_df = documents(spark, docs, "shard", "slot", "key", "size")
    sharded_df = shard_by_bytes(
        docs_df, 3, F.col("doc_id"), F.length("text"), ties=["text"]
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    assert_in_order_without_gaps(
        sharded_df.withColumn("key", F.coalesce("doc_id", F.lit(-(2**63))))
    )
    assert to_multiset(sharded_df) == to_multiset(
        shard_by_bytes(
            docs_df.repartition(5), 3, F.col("doc_id"), F.length("text"), ["text"]
        )
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_handles_empty_or_zero_byte_input(spark, docs):
    sharded_df = shard_by_bytes(
        documents(spark, docs), 4, content_key(), F.length("text")
    )
    assert to_multiset(sharded_df.select("shard", "slot")) == to_multiset(
        (0, slot) for slot in range(len(docs))
    )


@pytest.mark.parametrize("boundaries", [[], [3], [-2, 0, 0, 5], list(range(-4, 9, 2))])
def test_find_range_index_matches_bisect_right(spark, boundaries):
    actual_df = spark.range(-6, 12).select(
        "id", find_range_index(F.col("id"), boundaries)
    )
    assert to_multiset(actual_df) == to_multiset(
        (key, bisect_right(boundaries, key)) for key in range(-6, 12)
    )
