"""Tests for shuffle volume, write volume and data size per task. All trips are synthetic."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import SCHEMAS, ZONES, make_trip, write_delivery, write_parquet_file
from tests.storage import list_data_files
from tests.test_scale import collect_operator_metric, get_physical_plan
from tripmart.catalog import discover_queries
from tripmart.models.inputs import ParquetDelivery
from tripmart.models.marts import facts_by_month
from tripmart.models.staging import stage_trips, build_staging_models
from tripmart.operators.checks import Check, failing_rows
from tripmart.operators.ranking import first_per_group_range_partitioned
from tripmart.operators.timeline import daily_peaks, longest_gaps
from tripmart.plans import queries, updating
from tripmart.services import YELLOW
from tripmart.sources import warehouse


@pytest.fixture
def fixed_plans(spark):
    """Return a session with AQE disabled, so each query has a single physical plan with operator metrics."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def get_shuffle_types(df: DataFrame) -> list[str]:
    return re.findall(r"Exchange (\w+)partitioning", get_physical_plan(df))


def test_facts_are_partitioned_by_month_with_one_shuffle_per_service(spark, deliveries):
    delivery = ParquetDelivery(spark, deliveries["odd"])
    facts_df = facts_by_month(delivery.conformed_services(), delivery.dimension())
    assert get_shuffle_types(facts_df).count("range") == 2
    assert not re.search(
        r"REBALANCE|hashpartitioning\(pickup", get_physical_plan(facts_df)
    )
    assert_same_rows(facts_df, delivery.facts())


def test_skewed_key_is_deduplicated_before_range_shuffle(fixed_plans):
    skewed_df = fixed_plans.range(100_000, numPartitions=4).select(
        "id", F.expr("if(id < 100, id, NULL) AS key")
    )
    deduplicated_df = first_per_group_range_partitioned(
        skewed_df, ["key"], [F.desc("id")], ["key"]
    )
    assert (
        max(
            collect_operator_metric(
                deduplicated_df, "Exchange", "shuffleRecordsWritten"
            )
        )
        == 101
    )
    assert sorted(row.id for row in deduplicated_df.collect()) == [*range(100), 99_999]


def test_dev_staging_shuffles_only_records_of_ten_sampled_trips(fixed_plans, tmp_path):
    pickups = [None, *(f"2020-01-10 09:{minute:02}" for minute in range(40))]
    late_records = [
        make_trip(YELLOW, pickup, 60, file_date=date(2020, 5, 2)) for pickup in pickups
    ]
    records = late_records + [make_trip(YELLOW, pickup) for pickup in pickups]
    delivery = ParquetDelivery(
        fixed_plans, write_delivery(tmp_path, yellow_trips=records)
    )
    sample_df = build_staging_models(
        delivery.conformed_services(), delivery.zones(), "dev"
    )["staging_yellow_trips"]
    assert (
        collect_operator_metric(sample_df, "Exchange", "shuffleRecordsWritten")[0] == 10
    )
    full_df = stage_trips(delivery.conformed("yellow_trips"), YELLOW)
    assert_same_rows(sample_df, full_df.orderBy("pickup_datetime").limit(10))


def test_staging_ids_reads_only_key_columns(spark, deliveries):
    conformed_df = ParquetDelivery(spark, deliveries["odd"]).conformed("yellow_trips")
    ids_df = stage_trips(conformed_df, YELLOW, ["id"])
    assert "dropoff" not in get_physical_plan(ids_df)
    assert_same_rows(ids_df, stage_trips(conformed_df, YELLOW).select("id"))


def test_lookup_update_renames_drops_and_adds_facts_without_full_rebuild(
    spark, tmp_path
):
    routes = [
        [(1, 2)],
        [(1, 3)],
        [(7, 1)],
        [(7, 7)],
        [(1, 7), (1, 2)],
        [(1, 2), (1, 7)],
        [(8, 1), (7, 1)],
    ]
    records = [
        make_trip(
            YELLOW,
            f"2020-01-10 09:0{minute}",
            600 + rank,
            pulocationid=pickup_zone,
            dolocationid=dropoff_zone,
        )
        for minute, candidates in enumerate(routes)
        for rank, (pickup_zone, dropoff_zone) in enumerate(candidates)
    ]
    csv_lines = [
        "header",
        "1,North,Quay,Yellow Zone",
        "3,Unknown,Mill,N/A",
        "7,West,Somewhere,Boro Zone",
    ]
    lookup_rows = [
        dict(edition_date=date(2021, 1, 1), line_no=line_no, line_text=text)
        for line_no, text in enumerate(csv_lines, 1)
    ]
    folder = write_delivery(tmp_path, yellow_trips=records, zone_csv_lines=lookup_rows)
    with mock.patch.object(
        updating, "write_facts", wraps=updating.write_facts
    ) as write_facts_spy:
        facts_df = queries.apply_lookup_to_marts(spark, folder)
    assert write_facts_spy.call_count == 1 and facts_df.count() == 5
    assert_same_rows(facts_df, run_reference_sql("apply_lookup_to_marts", folder))


def test_merge_skips_partition_when_upserted_rows_are_unchanged(
    spark, lake, monkeypatch
):
    def merge(rows):
        lake.warehouse.merge(
            "t",
            spark.createDataFrame(rows, "part int, key int, value double"),
            ["key"],
            ["part"],
        )

    monkeypatch.setattr(warehouse, "_MAX_BROADCAST_KEYS", 5)
    untouched_rows = [(part, part * 10 + 9, 1.0) for part in range(1, 6)]
    merge(
        [
            *untouched_rows,
            (1, 10, 1.0),
            (2, 20, 0.0),
            (3, 30, 1.0),
            (3, 30, 1.0),
            (4, 40, 1.0),
            (5, 50, 1.0),
        ]
    )
    files_before = list_data_files(lake.warehouse.location("t"))
    upserts = [
        (1, 10, 1.0),
        (2, 20, -0.0),
        (3, 30, 1.0),
        (4, 40, None),
        (5, 50, 2.0),
        (5, 51, 2.0),
        (6, 60, 2.0),
    ]
    merge(upserts)
    assert sorted(
        str(tuple(row)) for row in lake.warehouse.read("t").collect()
    ) == sorted(map(str, untouched_rows + upserts))
    assert {
        path.parent.name
        for path in files_before & list_data_files(lake.warehouse.location("t"))
    } == {"part=1"}


NUM_FILES = 12


@pytest.fixture
def large_files(spark, tmp_path):
    """Return a delivery whose yellow files each have a 32 MiB open cost, in a session that would scan them in one task."""
    for file_index in range(NUM_FILES):
        records = [
            make_trip(YELLOW, f"2020-01-{day} 09:{file_index:02}") for day in (10, 28)
        ]
        write_parquet_file(
            tmp_path / "yellow_trips.parquet" / f"{file_index}.parquet",
            SCHEMAS["yellow_trips"],
            records,
        )
    for table, rows in {
        "green_trips": [],
        "yellow_trips_reissued": [],
        "taxi_zones": ZONES,
    }.items():
        write_parquet_file(tmp_path / f"{table}.parquet", SCHEMAS[table], rows)
    session = spark.newSession()
    for name, value in {
        "openCostInBytes": "32m",
        "maxPartitionBytes": "1g",
        "minPartitionNum": "1",
    }.items():
        session.conf.set(f"spark.sql.files.{name}", value)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return ParquetDelivery(session, str(tmp_path))


SORTING_QUERIES = [
    "replace_reissued_months",
    "land_raw_months",
    "dev_staging_sample",
    "staging_yellow_trips",
    "vendor_silences",
    "publish_trip_tables",
    "staged_trips",
    "total_amount_mismatches",
    "rejected_trips",
    "resent_trip_groups",
    "run_data_tests",
    "tip_propensity_model",
    "trip_duration_model",
    "airport_tip_effect",
]


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_query_sorts_at_most_one_large_file_per_task(large_files, name):
    sc = large_files.spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        discover_queries()[name](large_files.spark, large_files.folder).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= NUM_FILES


def test_conform_stream_sorts_at_most_one_large_file_per_task(large_files):
    output_df = discover_queries()["stream_conform_trips"](
        large_files.spark, large_files.folder
    )
    assert (len(output_df.inputFiles()), output_df.count()) == (
        NUM_FILES,
        2 * NUM_FILES,
    )


def test_monthly_and_warehouse_writes_compress_md5_ids_to_near_16_bytes(spark, lake):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS id", "2020 AS year", "1 AS month"
    )
    lake.conformed(YELLOW).write(df)
    lake.warehouse.replace("t", df, ["year", "month"])
    bytes_per_row = [
        path.stat().st_size / pq.read_metadata(path).num_rows
        for path in Path(lake.root).rglob("*.parquet")
    ]
    assert len(bytes_per_row) == 2 and max(bytes_per_row) < 22


def test_uniqueness_check_shuffles_only_candidate_duplicates(fixed_plans):
    ids_df = fixed_plans.range(5_003, numPartitions=4).selectExpr(
        "md5(string(id % 5000)) AS id"
    )
    duplicates_df = failing_rows(
        Check("trips", "unique", "id", "warn"), {"trips": ids_df}
    )
    assert collect_operator_metric(
        duplicates_df, "Exchange", "shuffleRecordsWritten"
    ) == [6]
    assert [row.copies for row in duplicates_df.collect()] == [2, 2, 2]


@pytest.mark.parametrize(("given", "expected"), [("64m", str(8 * 2**20)), ("1m", "1m")])
@pytest.mark.parametrize(
    "operator", [lambda df, keys: longest_gaps(df, keys, 3), daily_peaks]
)
def test_gaps_and_peaks_cap_advisory_partition_size(
    fixed_plans, operator, given, expected
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    fixed_plans.conf.set(conf_key, given)
    operator(
        fixed_plans.range(9).selectExpr(
            "1 AS key", "id AS instant", "id AS start", "id + 1 AS end"
        ),
        ["key"],
    )
    assert fixed_plans.conf.get(conf_key) == expected
