"""Tests for warehouse table consistency and failure recovery."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.storage import list_data_files, stopped_at
from tripmart.files import generate_unique_name
from tripmart.runtime import checkpoint, materialize, get_checkpoint_dir
from tripmart.sources import warehouse as warehouse_module
from tripmart.sources.warehouse import Warehouse


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "part int, key int, value string"
    )


def content(df):
    return sorted((row.part, row.key or 0, row.value) for row in df.collect())


def test_failed_write_leaves_previous_version_readable(lake, rows):
    warehouse = lake.warehouse
    warehouse.replace("t", rows((1, 1, "old")), ["part"])
    failing_df = rows((1, 1, "new"), (2, 2, "bad")).filter(
        "assert_true(value != 'bad') IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.replace("t", failing_df, ["part"])
    assert (
        content(warehouse.read("t")) == content(warehouse.table("t")) == [(1, 1, "old")]
    )

    warehouse.replace("t", rows((2, 2, "new")), ["part"])
    assert (
        content(warehouse.read("t")) == content(warehouse.table("t")) == [(2, 2, "new")]
    )


@pytest.mark.parametrize("step", ["_record", "register", "_create_external"])
def test_catalog_resyncs_with_storage_after_interruption_at_any_step(lake, rows, step):
    warehouse = lake.warehouse
    warehouse.replace("t", rows((1, 1, "old")), ["part"])
    with stopped_at(Warehouse, step):
        warehouse.replace("t", rows((1, 1, "new")), ["part"])
    warehouse.register_all()
    assert content(warehouse.read("t")) == content(warehouse.table("t"))

    with stopped_at(Warehouse, step):
        warehouse.replace("t", rows((1, 1, "newer")), ["part"])
    warehouse.replace_partitions("t", rows((1, 1, "updated")), ["part"])
    assert (
        content(warehouse.read("t"))
        == content(warehouse.table("t"))
        == [(1, 1, "updated")]
    )


def test_aggregating_merge_applies_batch_exactly_once_across_retries(spark, lake):
    def merge_batch(batch_id):
        updates = spark.createDataFrame([(1, 1, 5)], "part int, key int, value bigint")
        lake.warehouse.merge(
            "t",
            updates,
            ["part", "key"],
            ["part"],
            [F.sum("value").alias("value")],
            {"batch": batch_id},
        )

    merge_batch("first")
    with stopped_at(warehouse_module, "overwrite_partitions"):
        merge_batch("second")
    for _ in range(2):
        merge_batch("second")
        assert content(lake.warehouse.read("t")) == [(1, 1, 10)]


def test_tables_are_discovered_without_original_catalog(spark, lake, rows):
    lake.warehouse.replace("t", rows((1, 1, "kept")), ["part"])
    reopened = Warehouse(spark, lake.warehouse.root, generate_unique_name())
    assert reopened.names() == ["t"]
    assert reopened.read("t").columns == ["part", "key", "value"]
    reopened.refresh("t")
    assert content(reopened.table("t")) == [(1, 1, "kept")]


def test_copied_warehouse_is_independent_of_original(spark, lake, rows, tmp_path):
    lake.warehouse.replace("t", rows((1, 1, "original"), (2, 2, "shared")), ["part"])
    copy = Warehouse(
        spark,
        str(shutil.copytree(lake.warehouse.root, tmp_path / "copy")),
        generate_unique_name(),
    )
    copy.replace_partitions("t", rows((1, 1, "changed")), ["part"])
    assert content(copy.read("t")) == [(1, 1, "changed"), (2, 2, "shared")]
    assert content(lake.warehouse.read("t")) == [(1, 1, "original"), (2, 2, "shared")]


def test_replace_partitions_clears_expected_partitions_and_preserves_others(lake, rows):
    warehouse = lake.warehouse
    warehouse.replace("t", rows((1, 1, "a"), (2, 2, "b"), (3, 3, "c")), ["part"])
    assert len(content(warehouse.table("t"))) == 3
    warehouse.replace_partitions(
        "t", rows((2, 9, "B"), (4, 4, "d")), ["part"], expected=[(2,), (3,), (5,)]
    )
    assert (
        content(warehouse.read("t"))
        == content(warehouse.table("t"))
        == [(1, 1, "a"), (2, 9, "B"), (4, 4, "d")]
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(lake, rows):
    warehouse = lake.warehouse
    warehouse.merge(
        "t", rows((1, 1, "a"), (2, 2, "b"), (2, None, "c")), ["key"], ["part"]
    )
    unaffected_files = {
        path for path in list_data_files(warehouse.root) if "part=1" in path.parts
    }
    for _ in range(2):
        warehouse.merge("t", rows((2, None, "C"), (3, 3, "d")), ["key"], ["part"])
        assert content(warehouse.read("t")) == [
            (1, 1, "a"),
            (2, 0, "C"),
            (2, 2, "b"),
            (3, 3, "d"),
        ]
    assert unaffected_files <= list_data_files(warehouse.root)
    assert len(list_data_files(warehouse.root)) == 3


def test_merge_interrupted_during_partition_overwrite_loses_no_data(lake, rows):
    warehouse = lake.warehouse
    warehouse.merge("t", rows((1, 1, "a"), (1, 2, "b")), ["key"], ["part"])
    with stopped_at(warehouse_module, "overwrite_partitions"):
        warehouse.merge("t", rows((1, 2, "B")), ["key"], ["part"])
    # Simulate the worst case: the old files are deleted but the new ones are not yet in place.
    for path in Path(warehouse.location("t")).rglob("*.parquet"):
        path.unlink()

    warehouse.merge("t", rows((1, 2, "B")), ["key"], ["part"])
    assert content(warehouse.read("t")) == [(1, 1, "a"), (1, 2, "B")]


def test_register_does_not_drop_managed_table_with_same_name(lake, rows):
    warehouse = lake.warehouse
    warehouse.replace("ours", rows((1, 1, "a")))
    rows((1, 1, "theirs")).write.saveAsTable(warehouse.qualified("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register("theirs", warehouse.location("ours"), "key int")
    assert content(warehouse.table("theirs")) == [(1, 1, "theirs")]


@pytest.mark.parametrize("keep", [materialize, checkpoint])
def test_intermediate_results_depend_only_on_checkpoint_dir(spark, tmp_path, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    spark.range(100).write.parquet(str(tmp_path / "source"))
    materialized_df = keep(spark.read.parquet(str(tmp_path / "source")))
    for path in (tmp_path / "source").glob("*.parquet"):
        path.unlink()
    assert materialized_df.groupBy().sum("id").first()[0] == 4950
    assert set(checkpoint_dir.rglob("part-*")) - files_before


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"

    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
