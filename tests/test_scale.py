"""Test job scalability: shuffle counts, scan pruning and the distribution of hot keys across tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_reference_sql
from tests.storage import get_pushed_filters
from tripmart.functions.columns import is_any_of
from tripmart.functions.times import HOUR, MINUTE
from tripmart.models import data_tests
from tripmart.models.inputs import ParquetDelivery
from tripmart.models.marts import SERVICE_MONTH, facts_by_month, trip_facts
from tripmart.models.staging import stage_trips
from tripmart.operators.slicing import SliceConfig
from tripmart.operators.timeline import (
    daily_peaks,
    longest_gaps,
    aggregate_wait_times,
    with_neighbour_count,
)
from tripmart.plans.publishing import read_conformed
from tripmart.plans.queries import reissue_changes, reissue_restatements
from tripmart.runtime import materialize
from tripmart.services import YELLOW
from tripmart.sources.monthly import MonthlyStore

NUM_TASKS = 8


@pytest.fixture
def delivery(spark, deliveries):
    return ParquetDelivery(spark, deliveries["small"])


@pytest.fixture
def fixed_plans(spark):
    """Return a session with AQE disabled, so each query has a single plan tree with metrics and fixed partitioning."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(node) -> Iterator:
    yield node
    children = node.children()
    for index in range(children.size()):
        yield from iter_plan_nodes(children.apply(index))


def collect_operator_metric(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Run a query and return the given metric for each matching operator, from the plan root down to the scans."""
    df.collect()
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(operator)
    ]


def max_shuffle_partition_rows(df: DataFrame) -> int:
    """Run each shuffle in a query and return the row count of the largest shuffle partition."""
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    shuffle_rdds = (
        node.execute().toJavaRDD() for node in nodes if node.nodeName() == "Exchange"
    )
    return max(
        partition.size() for rdd in shuffle_rdds for partition in rdd.glom().collect()
    )


def test_conforming_uses_no_shuffle_or_python_udf(delivery):
    assert not re.search(
        "Exchange|Python", get_physical_plan(delivery.conformed("yellow_trips_text"))
    )


def test_facts_shuffle_each_service_once_and_broadcast_zones(delivery):
    plan = get_physical_plan(delivery.facts())
    assert plan.count("Exchange hashpartitioning(pickup_datetime") == 2
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_facts_are_unchanged_when_zones_are_too_large_to_broadcast(spark, deliveries):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = ParquetDelivery(session, deliveries["odd"]).facts()
    assert "Broadcast" not in get_physical_plan(facts_df)
    assert_same_rows(facts_df, run_reference_sql("fact_trips", deliveries["odd"]))


@pytest.mark.parametrize("facts_of", [trip_facts, facts_by_month])
def test_month_filter_on_facts_prunes_partitions(
    fixed_plans, deliveries, lake, facts_of
):
    delivery = ParquetDelivery(fixed_plans, deliveries["odd"])
    store = lake.conformed(YELLOW)
    store.write(delivery.conformed("yellow_trips"))
    conformed_df = read_conformed(MonthlyStore(fixed_plans, store.path), YELLOW)
    facts_df = facts_of({YELLOW: conformed_df}, delivery.dimension()).filter(
        is_any_of(SERVICE_MONTH, [("Yellow", 2020, 3)])
    )
    march_files = list(Path(store.path, "year=2020", "month=3").glob("*.parquet"))
    assert collect_operator_metric(facts_df, "Scan parquet", "numFiles")[0] == len(
        march_files
    )


def test_data_tests_stage_each_service_once_and_reshuffle_only_ids(delivery):
    with mock.patch.object(
        data_tests, "materialize", wraps=materialize
    ) as materialize_spy:
        report_df = data_tests.data_test_report(
            delivery.conformed_services(), delivery.zones()
        )
    (staged_df,) = materialize_spy.call_args.args
    assert get_physical_plan(staged_df).count("Exchange") == 2
    assert not any("_trips" in path for path in report_df.inputFiles())
    assert "Exchange hashpartitioning(pickup_datetime" not in get_physical_plan(
        report_df
    )


@pytest.mark.parametrize("query", [reissue_changes, reissue_restatements])
def test_reissue_comparison_pushes_down_file_date_filter(spark, delivery, query):
    assert "GreaterThanOrEqual(file_date" in get_pushed_filters(
        query(spark, delivery.folder)
    )


def test_reissue_comparison_reuses_staging_partitioning(spark, delivery):
    assert (
        get_physical_plan(reissue_changes(spark, delivery.folder)).count("Exchange")
        == 2
    )


def test_duplicates_are_reduced_before_shuffle(fixed_plans, deliveries):
    conformed_df = ParquetDelivery(fixed_plans, deliveries["small"]).conformed(
        "yellow_trips"
    )
    record = F.lit(
        list(
            conformed_df.filter("vendorid IS NOT NULL")
            .select("vendorid", "year", "month")
            .first()
        )
    )
    duplicates_df = fixed_plans.range(50_000, numPartitions=NUM_TASKS).select(
        *(
            record[index].alias(name)
            for index, name in enumerate(["vendorid", "year", "month"])
        )
    )
    staged_df = stage_trips(
        conformed_df.unionByName(duplicates_df, allowMissingColumns=True), YELLOW
    )
    (shuffled_count,) = collect_operator_metric(
        staged_df, "Exchange", "shuffleRecordsWritten"
    )
    assert shuffled_count <= conformed_df.count() + NUM_TASKS


def test_hot_key_events_are_distributed_across_tasks(fixed_plans):
    instant = F.col("id") * (HOUR // 500)
    events_df = materialize(
        fixed_plans.range(100_000).select(
            F.lit(1).alias("key"), instant.alias("instant")
        )
    )

    per_task = (
        with_neighbour_count(events_df, ["key"], HOUR // 60)
        .filter("neighbours > 0")
        .groupBy(F.spark_partition_id())
    )
    assert (
        max(row["count"] for row in per_task.count().collect())
        < 2 * 100_000 / NUM_TASKS
    )

    shuffled_by_key, shuffled_by_range, shuffled_by_slice, _ = collect_operator_metric(
        longest_gaps(events_df, ["key"], 10), "Exchange", "shuffleRecordsWritten"
    )
    assert shuffled_by_range < shuffled_by_slice / 25
    assert shuffled_by_key < shuffled_by_range / 25


TIMELINE_OPERATORS = {
    "gaps": lambda df: longest_gaps(df, ["key"], 10),
    "neighbours": lambda df: with_neighbour_count(df, ["key"], 5 * MINUTE),
    "waits": lambda df: aggregate_wait_times(df, ["key"], 10 * MINUTE),
    "waits from one instant": lambda df: aggregate_wait_times(
        df.withColumn("instant", F.expr("if(awaited, instant, 0)")),
        ["key"],
        10 * MINUTE,
    ),
    "peaks": lambda df: daily_peaks(
        df.withColumns({"start": F.lit(-1), "end": F.col("instant")}), ["key"]
    ),
}


@pytest.mark.parametrize(
    "operator", TIMELINE_OPERATORS.values(), ids=TIMELINE_OPERATORS
)
def test_two_minute_hot_key_burst_is_distributed_across_tasks(fixed_plans, operator):
    burst_df = fixed_plans.range(120_000).selectExpr(
        "1 AS key", "id * 1000 AS instant", "id % 2 = 0 AS awaited"
    )
    assert max_shuffle_partition_rows(operator(materialize(burst_df))) < 120_000 / 2.5


def test_no_window_partition_holds_full_hour_under_uniform_load(fixed_plans):
    hours = 1200
    events_per_hour = 200
    slicing = SliceConfig(tick=30 * MINUTE)
    events_df = fixed_plans.range(hours * events_per_hour).selectExpr(
        "id % 1 AS key", f"id * {HOUR // events_per_hour} AS instant"
    )
    intervals_df = events_df.selectExpr("key", "instant AS start", "instant + 1 AS end")
    for result_df in (
        longest_gaps(events_df, ["key"], 3, slicing),
        daily_peaks(intervals_df, ["key"], slicing),
    ):
        result_df.collect()
        nodes = iter_plan_nodes(result_df._jdf.queryExecution().executedPlan())
        (hourly_exchange,) = (
            node
            for node in nodes
            if node.simpleString(9).startswith("Exchange hashpartitioning(slice")
        )
        assert (
            hourly_exchange.metrics().apply("shuffleRecordsWritten").value()
            <= hours * events_per_hour / 20
        )
