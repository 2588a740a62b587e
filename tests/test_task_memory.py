"""Tests that task count, not task size, grows with the input, whatever the file layout. All trips are synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import make_trip, write_delivery
from tests.test_scale import (
    collect_operator_metric,
    max_shuffle_partition_rows,
    iter_plan_nodes,
)
from tripmart import runtime
from tripmart.catalog import discover_queries
from tripmart.models.inputs import ParquetDelivery
from tripmart.models.staging import stage_trips
from tripmart.operators import ranking
from tripmart.operators.timeline import with_neighbour_count
from tripmart.services import YELLOW


@pytest.fixture
def session(spark):
    """Return a session with one shuffle partition and AQE disabled, so each query has a fixed plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


@pytest.fixture
def small_partitions(monkeypatch):
    """Target 4 KiB of input per partition, so that a few thousand records count as a large delivery."""
    monkeypatch.setattr(runtime, "_SCANNED_BYTES_PER_PARTITION", 4096, raising=False)


def make_yellow_delivery(
    session: SparkSession, data_dir: Path, num_trips: int, copies_of_one: int = 0
) -> ParquetDelivery:
    """Write a delivery with one row group of distinct trips plus duplicates of a record with null timestamps."""
    records = [
        make_trip(YELLOW, f"2020-01-10 09:00:00.{i:06}") for i in range(num_trips)
    ]
    return ParquetDelivery(
        session,
        write_delivery(
            data_dir, yellow_trips=records + [make_trip(YELLOW, None)] * copies_of_one
        ),
    )


def get_execution_plans(session: SparkSession) -> dict[int, str]:
    """Return the physical plans of recent queries and writes, keyed by execution id."""
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    latest = (
        session._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(100)
    )
    executions = map(latest.apply, range(latest.size()))
    return {
        execution.executionId(): execution.physicalPlanDescription().partition("\n\n")[
            0
        ]
        for execution in executions
    }


def run_query(session: SparkSession, name: str, data_dir: str):
    """Run a query and return its result with the physical plans of every execution it triggered."""
    last_id = max(get_execution_plans(session), default=-1)
    result = discover_queries()[name](session, data_dir).toArrow()
    return result, [
        plan
        for execution_id, plan in get_execution_plans(session).items()
        if execution_id > last_id
    ]


def sorts_a_scan(tree: str) -> bool:
    """Return whether the plan sorts a Parquet scan with no shuffle in between."""
    return bool(
        re.search(
            r"Sort \(\d+\)(\n\W*(Project|Filter|ColumnarToRow) \(\d+\))*\n\W*Scan parquet",
            tree,
        )
    )


def test_landing_does_not_sort_raw_records(session, deliveries):
    result, plans = run_query(session, "land_raw_months", deliveries["odd"])
    assert any("WriteFiles" in plan for plan in plans) and not any(
        map(sorts_a_scan, plans)
    )
    assert_same_rows(result, run_reference_sql("land_raw_months", deliveries["odd"]))


@pytest.mark.parametrize("by_time", [False, True])
@pytest.mark.parametrize("trips", [1_000, 6_000])
def test_staging_task_count_scales_with_input_size(
    session, small_partitions, tmp_path, trips, by_time
):
    staged = stage_trips(
        make_yellow_delivery(session, tmp_path, trips).conformed("yellow_trips"),
        YELLOW,
        by_time=by_time,
    )
    assert collect_operator_metric(staged, "Exchange", "shuffleRecordsWritten") == [
        trips
    ]
    assert max_shuffle_partition_rows(staged) < 500


def test_duplicate_records_do_not_cause_partition_skew(
    session, small_partitions, tmp_path
):
    delivery = make_yellow_delivery(session, tmp_path, 1_000, copies_of_one=60_000)
    staged = stage_trips(delivery.conformed("yellow_trips"), YELLOW)
    assert max_shuffle_partition_rows(staged) < 500 and staged.count() == 1_001


def test_higher_shuffle_partition_setting_is_preserved(
    session, small_partitions, tmp_path
):
    session.conf.set("spark.sql.shuffle.partitions", 999)
    make_yellow_delivery(session, tmp_path, 1_000).staged()
    assert session.conf.get("spark.sql.shuffle.partitions") == "999"


STAGING_QUERIES = [
    "staging_yellow_trips",
    "staged_trips",
    "total_amount_mismatches",
    "rejected_trips",
    "resent_trip_groups",
    "run_data_tests",
    "airport_tip_effect",
]


@pytest.mark.parametrize("name", STAGING_QUERIES)
def test_large_files_are_repartitioned_before_sorting(
    session, small_partitions, deliveries, name
):
    result, plans = run_query(session, name, deliveries["odd"])
    assert any("Window" in plan for plan in plans) and not any(map(sorts_a_scan, plans))
    assert_same_rows(result, run_reference_sql(name, deliveries["odd"]))


def test_publishing_repartitions_by_day_and_plans_no_sort_before_write(
    session, small_partitions, deliveries
):
    result, plans = run_query(session, "publish_trip_tables", deliveries["odd"])
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and "_trips_external" in plan
    ]
    assert (
        len(write_plans) == 2
        and not any("Sort" in plan for plan in write_plans)
        and not any(map(sorts_a_scan, plans))
    )
    assert int(session.conf.get("spark.sql.shuffle.partitions")) > 1
    assert_same_rows(
        result, run_reference_sql("publish_trip_tables", deliveries["odd"])
    )


def test_neighbour_count_on_materialized_events_uses_multiple_partitions(
    session, small_partitions
):
    events = runtime.materialize(
        session.range(6_000).selectExpr("id % 3000 AS key", "id DIV 3000 AS instant")
    )
    neighbour_counts = with_neighbour_count(events, ["key"], 1)
    assert max_shuffle_partition_rows(neighbour_counts) < 3_000
    assert neighbour_counts.filter("neighbours = 1").count() == 6_000


MODELS = [
    "tip_propensity_model",
    "trip_duration_model",
]


@pytest.mark.parametrize("name", MODELS)
def test_model_results_are_unchanged_by_repartitioning(
    session, deliveries, request, name
):
    baseline, _ = run_query(session, name, deliveries["odd"])
    request.getfixturevalue("small_partitions")
    repartitioned, plans = run_query(session, name, deliveries["odd"])
    assert baseline.num_rows and not any(map(sorts_a_scan, plans))
    assert_same_rows(repartitioned, baseline)


ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def merging(spark, monkeypatch):
    """Return a session where AQE would coalesce a shuffle into one task, with the library's small-read limit at 2 KiB."""
    monkeypatch.setattr(runtime, "_MAX_SORTED_SHUFFLE_BYTES", 2048)
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1g")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return session


@pytest.mark.parametrize("by_time", [False, True])
@pytest.mark.parametrize("initial_partitions", [None, 2])
def test_adaptive_execution_keeps_staging_tasks_small(
    merging, small_partitions, tmp_path, initial_partitions, by_time
):
    if initial_partitions:
        merging.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            initial_partitions,
        )
    staged = stage_trips(
        make_yellow_delivery(merging, tmp_path, 3_000).conformed("yellow_trips"),
        YELLOW,
        by_time=by_time,
    )
    rows_per_task = [
        row["count"] for row in staged.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 3_000 and max(rows_per_task) < 500


@pytest.mark.parametrize("by_time", [False, True])
def test_staging_small_files_preserves_advisory_partition_size(
    merging, tmp_path, by_time
):
    stage_trips(
        make_yellow_delivery(merging, tmp_path, 1_000).conformed("yellow_trips"),
        YELLOW,
        by_time=by_time,
    )
    assert merging.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1g"


UNCOALESCED_QUERIES = [
    "staged_trips",
    "total_amount_mismatches",
    "rejected_trips",
    "run_data_tests",
    "tip_propensity_model",
    "trip_duration_model",
    "airport_tip_effect",
]


@pytest.mark.parametrize("name", UNCOALESCED_QUERIES)
def test_query_runs_enough_tasks_for_its_input_size(
    merging, small_partitions, tmp_path, name
):
    delivery = make_yellow_delivery(merging, tmp_path, 3_000)
    sc = merging.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", delivery.folder)
    try:
        discover_queries()[name](merging, delivery.folder).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(delivery.folder))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    required_partitions = runtime.partitions_needed(delivery.table("yellow_trips"))
    assert max(stage.numTasks for stage in stages if stage) >= required_partitions > 5


@pytest.fixture
def few_rows_per_task(monkeypatch):
    """Target 200 rows per partition, and raise the sample fraction enough to estimate such small row counts."""
    monkeypatch.setattr(runtime, "_ROWS_PER_PARTITION", 200, raising=False)
    monkeypatch.setattr(ranking, "_PROBED_SHARE", 0.5)


def buffers_shuffle_writes(df: DataFrame) -> bool:
    """Return whether repartitioning the yellow records buffers them in memory instead of using the bypass shuffle writer."""
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    shuffles = (node for node in nodes if node.nodeName() == "Exchange")
    repartition_node = next(
        node
        for node in shuffles
        if node.shuffleOrigin().toString().startswith("REPARTITION")
    )
    return (
        "Bypass"
        not in repartition_node.shuffleDependency()
        .shuffleHandle()
        .getClass()
        .getSimpleName()
    )


@pytest.mark.parametrize("by_time", [False, True])
def test_large_row_group_is_not_buffered(
    session, small_partitions, few_rows_per_task, tmp_path, by_time
):
    session.conf.set("spark.sql.shuffle.partitions", 300)
    staged = stage_trips(
        make_yellow_delivery(session, tmp_path, 3_000).conformed("yellow_trips"),
        YELLOW,
        by_time=by_time,
    )
    assert not buffers_shuffle_writes(staged) and staged.count() == 3_000


def test_airport_tip_effect_does_not_buffer_row_groups(
    session, small_partitions, few_rows_per_task, deliveries, monkeypatch
):
    monkeypatch.setattr(runtime, "_ROWS_PER_PARTITION", 5, raising=False)
    session.conf.set("spark.sql.shuffle.partitions", 300)
    result = discover_queries()["airport_tip_effect"](session, deliveries["odd"])
    assert not buffers_shuffle_writes(result)
    assert_same_rows(
        result.toArrow(), run_reference_sql("airport_tip_effect", deliveries["odd"])
    )


@pytest.mark.parametrize(
    ("row_count", "most_in_a_task", "partitions"),
    [
        (240_000_000, 12_000_000, 200),
        (24_000_000, 1_800_000, None),
        (24_000_000_000, 12_000_000, None),
    ],
)
def test_partition_count_is_capped_only_when_it_saves_memory(
    session, row_count, most_in_a_task, partitions
):
    session.conf.set("spark.sql.shuffle.partitions", 300)
    assert (
        runtime.tune_shuffle_partitions(session.range(1), row_count, most_in_a_task)
        == partitions
    )


@pytest.mark.parametrize("by_time", [False, True])
def test_highly_compressed_files_are_split_by_row_count(
    session, few_rows_per_task, monkeypatch, tmp_path, by_time
):
    delivery = make_yellow_delivery(session, tmp_path, 3_000)
    half_file_size = Path(delivery.path("yellow_trips")).stat().st_size // 2
    monkeypatch.setattr(runtime, "_SCANNED_BYTES_PER_PARTITION", half_file_size)
    staged = stage_trips(delivery.conformed("yellow_trips"), YELLOW, by_time=by_time)
    assert max_shuffle_partition_rows(staged) < 500 and staged.count() == 3_000
