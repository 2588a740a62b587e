"""Tests for the batch jobs: idempotency, failure recovery, incremental loads and the CLI."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import raw_schema, make_trip, write_delivery, write_parquet_file
from tests.storage import list_data_files, get_rewritten_partitions, stopped_at
from tripmart import files
from tripmart.catalog import discover_queries
from tripmart.cli import main
from tripmart.models.data_tests import data_test_report
from tripmart.models.inputs import ParquetDelivery, StoredLake, main_table
from tripmart.models.marts import DIMENSION, FACTS, MONTHLY
from tripmart.operators.checks import DataTestError
from tripmart.plans import (
    building,
    compacting,
    conforming,
    landing,
    publishing,
    queries,
    redelivery,
    testing,
    updating,
)
from tripmart.plans.steps import batch_by_size
from tripmart.services import GREEN, SERVICES, YELLOW
from tripmart.sources.monthly import Month, MonthlyStore
from tripmart.sources.warehouse import Warehouse

YELLOW_TRIPS = [
    make_trip(YELLOW, f"2020-0{month}-1{day} 09:00")
    for month in (1, 2, 3)
    for day in range(month)
]
GREEN_TRIPS = [
    make_trip(GREEN, "2020-01-10 09:00"),
    make_trip(GREEN, "2020-03-10 09:00"),
]
# February is redelivered with no valid trips, and April is new.
REISSUED = [
    make_trip(YELLOW, "2020-02-10 09:00", pulocationid=7),
    make_trip(YELLOW, "2020-04-10 09:00"),
]
TEST_TABLES = (testing.TEST_RESULTS, testing.TEST_COUNTS, testing.MISFILED)


@pytest.fixture
def delivery(spark, tmp_path):
    tables = {
        "yellow_trips": YELLOW_TRIPS,
        "green_trips": GREEN_TRIPS,
        "yellow_trips_reissued": REISSUED,
    }
    return ParquetDelivery(spark, write_delivery(tmp_path / "delivery", **tables))


@pytest.fixture
def landed(lake, delivery):
    landing.land_zones(lake, delivery.table("taxi_zones"))
    for service in SERVICES:
        landing.land_trips(lake, service, delivery.table(main_table(service)))
    return lake


def test_landing_is_idempotent_and_preserves_values_and_types(spark, lake, deliveries):
    source_df = ParquetDelivery(spark, deliveries["odd"]).table("green_trips_retyped")
    for _ in range(2):
        landing.land_trips(lake, GREEN, source_df)
    (raw_df,) = lake.raw(GREEN).read_layouts()
    assert_same_rows(raw_df.drop("year", "month"), source_df)


def test_lands_monthly_files_by_name_despite_type_drift(spark, lake, tmp_path):
    def write_source_file(name, vendor_id, data_type):
        schema = raw_schema(YELLOW, file_date=None, vendorid=data_type)
        write_parquet_file(
            tmp_path / "downloads" / name,
            schema,
            [make_trip(YELLOW, "2020-01-10 09:00", vendorid=vendor_id)],
        )

    write_source_file("yellow_tripdata_2020-01.parquet", 1, pa.int64())
    write_source_file("yellow_tripdata_2020-02.parquet", "2.0", pa.string())
    write_source_file("yellow_tripdata_2020-03.parquet.part", 3, pa.int64())
    write_source_file("green_tripdata_2020-04.parquet", 4, pa.int64())
    assert landing.land_monthly_files(lake, YELLOW, str(tmp_path / "downloads")) == [
        Month(2020, 1),
        Month(2020, 2),
    ]
    assert landing.land_monthly_files(lake, YELLOW, str(tmp_path / "downloads")) == []

    conforming.conform_pending_trips(lake, YELLOW)
    conformed_df = publishing.read_conformed(lake.conformed(YELLOW), YELLOW)
    assert sorted((row.month, row.vendorid) for row in conformed_df.collect()) == [
        (1, 1),
        (2, 2),
    ]


def test_lands_only_new_changed_or_partially_loaded_files(lake, tmp_path):
    def write_source_file(month, num_trips):
        path = tmp_path / "downloads" / f"yellow_tripdata_2020-0{month}.parquet"
        write_parquet_file(
            path,
            raw_schema(YELLOW),
            [make_trip(YELLOW, f"2020-0{month}-10 09:0{i}") for i in range(num_trips)],
        )

    def land_files():
        return [
            month
            for _, month in landing.land_monthly_files(
                lake, YELLOW, str(tmp_path / "downloads")
            )
        ]

    for month in (1, 2, 3):
        write_source_file(month, num_trips=1)
    with stopped_at(
        MonthlyStore,
        "write",
        when=lambda store, df, expected: Month(2020, 3) in expected,
    ):
        land_files()
    write_source_file(2, num_trips=5)
    write_source_file(4, num_trips=1)
    assert land_files() == [2, 3, 4]
    assert [
        row.row_count
        for row in lake.raw(YELLOW).row_counts().orderBy("month").collect()
    ] == [1, 5, 1, 1]
    landing.require_landed(lake, YELLOW.dataset)


def test_conform_month_overwrites_only_target_partition(spark, tmp_path):
    store = MonthlyStore(spark, str(tmp_path / "conformed"))

    def conform(month, records, **type_overrides):
        source = write_parquet_file(
            tmp_path / "raw.parquet",
            raw_schema(YELLOW, file_date=None, **type_overrides),
            records,
        )
        conforming.conform_month(
            spark, YELLOW, source, store.path, date(2020, month, 2)
        )

    def read_rows(*columns):
        return sorted(
            tuple(row)
            for row in publishing.read_conformed(store, YELLOW)
            .select(*columns)
            .collect()
        )

    conform(1, [make_trip(YELLOW, "2019-12-31 23:00", badge=7)], badge=pa.int32())
    conform(2, [make_trip(YELLOW, "2020-02-10 09:00")] * 2)
    files_before = list_data_files(store.path)
    string_types = dict.fromkeys(["vendorid", "note", "badge"], pa.string())
    conform(
        2,
        [make_trip(YELLOW, "2020-02-11 09:00", vendorid="2.0", note="new", badge="B7")],
        **string_types,
    )
    assert get_rewritten_partitions(files_before, list_data_files(store.path)) == {
        "year=2020/month=2"
    }
    assert read_rows("month", "vendorid", "note", "badge") == [
        (1, 1, None, "7"),
        (2, 2, "new", "B7"),
    ]

    files_before = list_data_files(store.path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        conforming.conform_month(
            spark,
            YELLOW,
            str(tmp_path / "absent.parquet"),
            store.path,
            date(2020, 1, 2),
        )
    assert list_data_files(store.path) == files_before

    conform(2, [])
    assert read_rows("month") == [(1,)]


def test_conform_zone_file_maps_columns_by_position_and_writes_one_sorted_file(
    spark, tmp_path
):
    source = tmp_path / "lookup.csv"
    destination = tmp_path / "zones"
    initial_csv = "a,b,c,d\n9,Gone,Gone,Gone\n"
    updated_csv = (
        'zone,id,x,y\n2,B,"Bay, Lower",\n1,A, Hill ,S\n1,A, Hill ,S\nx17,C,,\n'
    )
    for text in (initial_csv, updated_csv):
        source.write_text(text)
        conforming.conform_zone_file(spark, str(source), str(destination))
    (file,) = list_data_files(destination)
    rows = [
        tuple(row.values()) for row in pq.read_table(destination / file).to_pylist()
    ]
    assert rows == [
        (None, "C", None, None),
        (1, "A", " Hill ", "S"),
        (2, "B", "Bay, Lower", None),
    ]


def test_conform_zone_file_rejects_destination_with_unrelated_data(spark, tmp_path):
    source = tmp_path / "lookup.csv"
    source.write_text("a,b,c,d\n1,A,Hill,S\n")
    for destination in (tmp_path, source):
        with pytest.raises(FileExistsError):
            conforming.conform_zone_file(spark, str(source), str(destination))
    assert source.is_file()


def test_batch_by_size_groups_small_months_and_isolates_large_ones():
    assert list(batch_by_size({5: 1, 1: 4, 2: 6, 3: 25, 4: 9}, max_bytes=10)) == [
        [1, 2],
        [3],
        [4, 5],
    ]


def test_resumed_backfill_skips_completed_months_and_reports_missing_ones(landed):
    month_range = Month(2020, 1), Month(2020, 3)
    with stopped_at(
        MonthlyStore,
        "write",
        when=lambda store, df, expected: Month(2020, 3) in expected,
    ):
        conforming.backfill(landed, *month_range, bytes_per_step=1)
    files_before = list_data_files(landed.root)

    report = (
        conforming.backfill(landed, *month_range)
        .orderBy("service_type", "month")
        .collect()
    )
    assert get_rewritten_partitions(files_before, list_data_files(landed.root)) == {
        "year=2020/month=3"
    }
    assert [row.row_count for row in report] == [1, 0, 1, 1, 2, 3]
    assert [
        (row.service_type, row.month) for row in report if row.status == "missing"
    ] == [("Green", 2)]


def test_pipeline_builds_no_tables_after_incomplete_landing(landed, delivery):
    with stopped_at(MonthlyStore, "write"):
        landing.land_trips(landed, YELLOW, delivery.table("yellow_trips_reissued"))
    with pytest.raises(landing.IncompleteInputError):
        updating.run_end_to_end(landed)
    assert landed.warehouse.names() == []


def test_pipeline_resumes_after_failure_and_updates_incrementally(landed, delivery):
    warehouse = landed.warehouse

    def list_output_files():
        return {
            path
            for path in list_data_files(landed.root)
            if not {"raw", *TEST_TABLES} & set(path.parts)
        }

    with stopped_at(
        Warehouse, "replace", when=lambda _, name, *args, **kwargs: name == MONTHLY
    ):
        updating.run_end_to_end(landed)
    files_before = list_output_files()
    assert updating.run_end_to_end(landed).count() == 13
    assert {path.parts[1] for path in files_before ^ list_output_files()} == {MONTHLY}
    for name in (DIMENSION, FACTS, MONTHLY):
        assert_same_rows(warehouse.read(name), run_reference_sql(name, delivery.folder))

    files_before = list_data_files(landed.root)
    updating.run_end_to_end(landed)
    assert list_data_files(landed.root) == files_before

    files_before = list_output_files()
    landing.land_trips(landed, YELLOW, delivery.table("yellow_trips_reissued"))
    updating.run_end_to_end(landed)
    assert get_rewritten_partitions(files_before, list_output_files()) == {
        "year=2020/month=2",
        "year=2020/month=4",
    }
    assert_same_rows(
        warehouse.read(MONTHLY),
        run_reference_sql("refresh_marts_incrementally", delivery.folder),
    )

    landing.land_zones(landed, delivery.table("taxi_zones").replace("Harbour", "Quay"))
    updating.run_end_to_end(landed)
    assert {row.revenue_zone for row in warehouse.read(MONTHLY).collect()} == {"Quay"}


def test_batched_build_reprocesses_only_the_failed_month(landed, delivery):
    def is_yellow_march(_, name, df, partition_by, months, *args, **kwargs):
        return (name, months) == (FACTS, [("Yellow", 2020, 3)])

    with stopped_at(Warehouse, "replace_partitions", when=is_yellow_march):
        updating.run_end_to_end(landed, bytes_per_step=1)
    warehouse = landed.warehouse
    assert MONTHLY not in warehouse.names()
    files_before = list_data_files(warehouse.location(FACTS))

    updating.run_end_to_end(landed, bytes_per_step=1)
    assert get_rewritten_partitions(
        files_before, list_data_files(warehouse.location(FACTS))
    ) == {"year=2020/month=3"}
    for name in (FACTS, MONTHLY):
        assert_same_rows(warehouse.read(name), run_reference_sql(name, delivery.folder))


def test_incremental_data_tests_match_full_run(spark, landed, tmp_path):
    def load_and_count_failures(month, *records, **options):
        source = write_parquet_file(
            tmp_path / f"{month}.parquet", raw_schema(YELLOW, file_date=None), records
        )
        landing.land_trips(
            landed, YELLOW, spark.read.parquet(source), date(2020, month, 2)
        )
        report_df = updating.run_end_to_end(landed, **options)
        stored_lake = StoredLake(spark, landed.root)
        assert_same_rows(
            report_df,
            data_test_report(stored_lake.conformed_services(), stored_lake.zones()),
        )
        return sum(row.failures for row in report_df.collect())

    orphan_trip = make_trip(YELLOW, "2020-04-10 09:00", pulocationid=99)
    assert (
        load_and_count_failures(
            5,
            orphan_trip,
            make_trip(YELLOW, None, dolocationid=99),
            bytes_per_step=20_000,
        )
        == 2
    )
    # Load a duplicate in another file, then a valid version in the trip's own month, then an empty May file.
    assert load_and_count_failures(6, orphan_trip) == 2
    assert load_and_count_failures(4, orphan_trip | {"pulocationid": 1}) == 1
    assert load_and_count_failures(5) == 0


def test_incremental_run_does_not_scan_unaffected_partitions(spark, landed, tmp_path):
    updating.run_end_to_end(landed)
    # Deliberately corrupt the data pages of the earlier Parquet files, leaving only their footers intact.
    for path in Path(landed.root).glob("*/*_tripdata/year=2020/month=[12]/*.parquet"):
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        timestamps = path.stat().st_atime_ns, path.stat().st_mtime_ns
        path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()
        os.utime(path, ns=timestamps)

    late_trip = make_trip(
        YELLOW, "2020-03-20 09:00", pulocationid=99, file_date=date(2020, 4, 2)
    )
    source = write_parquet_file(
        tmp_path / "april.parquet",
        raw_schema(YELLOW),
        [late_trip, make_trip(YELLOW, "2020-04-10")],
    )
    landing.land_trips(landed, YELLOW, spark.read.parquet(source))
    assert sum(row.failures for row in updating.run_end_to_end(landed).collect()) == 1


@pytest.mark.parametrize(
    "bytes_per_step", [1, 2**40], ids=["a step per month, with a stop", "one step"]
)
def test_column_with_conflicting_types_is_preserved_for_any_batch_size(
    spark, lake, delivery, tmp_path, bytes_per_step
):
    for month, badge, data_type in [
        (1, 7, pa.int32()),
        (2, "B7", pa.string()),
        (3, None, None),
    ]:
        record = make_trip(YELLOW, f"2020-0{month}-10", badge=badge)
        write_parquet_file(
            tmp_path / "in" / f"yellow_tripdata_2020-0{month}.parquet",
            raw_schema(YELLOW, badge=data_type),
            [record],
        )
    landing.land_monthly_files(lake, YELLOW, str(tmp_path / "in"))
    conforming.write_zones(delivery.zones(), lake.conformed_zones)
    if bytes_per_step == 1:
        with stopped_at(
            MonthlyStore,
            "write",
            when=lambda store, df, expected: Month(2020, 2) in expected,
        ):
            conforming.conform_pending_trips(lake, YELLOW, bytes_per_step=1)
        publishing.register_sources(lake)
    conforming.conform_pending_trips(lake, YELLOW, bytes_per_step=bytes_per_step)

    stored_types = [
        dict(df.dtypes).get("badge") for df in lake.conformed(YELLOW).read_layouts()
    ]
    assert stored_types == ["int", "string", None]
    publishing.publish_by_pickup_date(lake)
    for name in ("yellow_trips_external", "yellow_trips"):
        assert [
            row.badge for row in lake.warehouse.table(name).orderBy("month").collect()
        ] == ["7", "B7", None]


def test_jobs_and_audits_handle_empty_monthly_file(spark, landed, tmp_path):
    write_parquet_file(
        tmp_path / "in" / "green_tripdata_2020-02.parquet", raw_schema(GREEN), []
    )
    assert landing.land_monthly_files(landed, GREEN, str(tmp_path / "in")) == [
        Month(2020, 2)
    ]
    updating.run_end_to_end(landed)
    assert StoredLake(spark, landed.root).file_months().count() == 6
    audits = [
        "column_profile",
        "late_record_lags",
        "schema_drift_report",
        "cast_failure_report",
        "unknown_code_report",
    ]
    for name in (*audits, "approx_distinct_trips", "approx_heavy_routes"):
        discover_queries()[name](spark, landed.root).collect()


def test_rerun_and_dev_build_do_not_rewrite_prod_tables(spark, landed):
    updating.run_end_to_end(landed)
    building.build_and_test(landed)
    files_before = list_data_files(landed.warehouse.root)
    updating.run_end_to_end(landed)
    assert (
        main(["--database", landed.database, "build", landed.root, "--target", "dev"])
        == 0
    )
    assert list_data_files(landed.warehouse.root) == files_before
    assert spark.table(f"{landed.database}_dev.staging_yellow_trips").count() == len(
        YELLOW_TRIPS
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_dev_marts_are_built_from_ten_row_staging_views(spark, deliveries, data):
    summary = {
        row.model: row
        for row in queries.build_dev_and_prod(spark, deliveries[data]).collect()
    }
    for model, row in summary.items():
        assert (
            row.prod_rows
            == run_reference_sql(
                model.replace("staging_zones", "conform_zones"), deliveries[data]
            ).num_rows
        )

    views = {
        name: spark.table(name).collect()
        for name in summary
        if name.startswith("staging")
    }
    zones = [
        zone
        for zone in views.pop("staging_zones")
        if zone.borough not in (None, "Unknown")
    ]
    facts = [
        row
        for rows in views.values()
        for row in rows
        if {row.pickup_locationid, row.dropoff_locationid}
        <= {zone.id for zone in zones} - {None}
        and None not in (row.pickup_datetime, row.dropoff_datetime)
        and row.start_of_month
        <= row.pickup_datetime
        < row.dropoff_datetime
        <= row.end_of_month
    ]
    assert len(summary) == 6 and all(
        len(rows) == min(10, summary[name].prod_rows) for name, rows in views.items()
    )
    for model, rows in (views | {DIMENSION: zones, FACTS: facts}).items():
        expected_ids = ",".join(
            sorted(str(row.id) for row in rows if row.id is not None)
        )
        assert (summary[model].dev_rows, summary[model].dev_ids) == (
            len(rows),
            expected_ids or None,
        )


def test_zone_upsert_propagates_to_marts_and_persists_until_lookup_reload(
    spark, landed, delivery, tmp_path
):
    def get_zone_names():
        return {row.revenue_zone for row in landed.warehouse.table(MONTHLY).collect()}

    updating.run_end_to_end(landed)
    (tmp_path / "edition.csv").write_text("header\n1,North,Quay,Yellow Zone\n")
    main(["land-edition", landed.root, str(tmp_path / "edition.csv"), "2021-01-01"])
    apply_args = ["--database", landed.database, "apply-edition", landed.root]
    with stopped_at(updating, "write_monthly"):
        main(apply_args)
    main(apply_args)
    assert get_zone_names() == {"Quay"}

    files_before = list_data_files(f"{landed.warehouse.root}/{FACTS}")
    main(apply_args)
    updating.run_end_to_end(landed)
    assert list_data_files(
        f"{landed.warehouse.root}/{FACTS}"
    ) == files_before and get_zone_names() == {"Quay"}
    landing.land_zones(landed, delivery.table("taxi_zones"))
    updating.run_end_to_end(landed)
    assert get_zone_names() == {"Harbour"}


def test_compaction_preserves_data_after_failure_and_is_idempotent(lake, delivery):
    store = lake.conformed(YELLOW)
    trips_df = delivery.conformed("yellow_trips").coalesce(1)
    store.write(trips_df)
    for badge in ("7", "'B7'"):
        appended_df = trips_df.filter("month > 1").selectExpr("*", f"{badge} AS badge")
        appended_df.write.partitionBy("year", "month").mode("append").parquet(
            store.path
        )
    expected = publishing.read_conformed(store, YELLOW).toArrow()
    files_before = list_data_files(store.path)
    publishing.register_trip_source(lake, YELLOW)
    assert_same_rows(lake.warehouse.table("yellow_trips_external"), expected)

    with stopped_at(
        files,
        "move",
        when=lambda spark, source, _: "_compacted" in source and "month=3" in source,
    ):
        compacting.compact_months(store, YELLOW)
    report = compacting.compact_months(store, YELLOW).orderBy("month").collect()
    assert [(row.row_count, row.files_after) for row in report] == [
        (1, 1),
        (6, 1),
        (9, 1),
    ]
    assert_same_rows(publishing.read_conformed(store, YELLOW), expected)
    assert get_rewritten_partitions(files_before, list_data_files(store.path)) == {
        "year=2020/month=2",
        "year=2020/month=3",
    }

    files_before = list_data_files(store.path)
    assert main(["compact", "yellow", store.path]) == 0
    assert list_data_files(store.path) == files_before


def test_compaction_splits_large_partition_by_target_file_size(spark, lake, deliveries):
    store = lake.conformed(YELLOW)
    trips_df = (
        ParquetDelivery(spark, deliveries["medium"])
        .conformed("yellow_trips")
        .filter("year = 2019 AND month < 3")
    )
    store.write(trips_df.repartition(30))
    for row in compacting.compact_months(store, YELLOW, file_bytes=25_000).collect():
        assert row.files_before == 30 and row.files_after <= -(
            -row.bytes_after // 25_000
        )
    assert_same_rows(publishing.read_conformed(store, YELLOW), trips_df)


def test_retried_refresh_rewrites_only_redelivered_partitions(lake, delivery):
    warehouse = lake.warehouse
    dimension_df = delivery.dimension()
    building.store_facts(warehouse, delivery.conformed_services(), dimension_df)
    files_before = list_data_files(warehouse.root)
    refresh_args = (
        warehouse,
        YELLOW,
        delivery.conformed("yellow_trips_reissued"),
        dimension_df,
    )
    with stopped_at(
        Warehouse,
        "replace_partitions",
        when=lambda _, name, *args, **kwargs: name == MONTHLY,
    ):
        building.refresh_facts(*refresh_args)
    building.refresh_facts(*refresh_args)
    assert get_rewritten_partitions(files_before, list_data_files(warehouse.root)) == {
        "year=2020/month=2",
        "year=2020/month=4",
    }
    assert_same_rows(
        warehouse.read(MONTHLY),
        run_reference_sql("refresh_marts_incrementally", delivery.folder),
    )


def test_redelivery_load_is_idempotent(lake, delivery):
    store = lake.conformed(YELLOW)
    store.write(delivery.conformed("yellow_trips"))
    files_before = list_data_files(store.path)
    for _ in range(2):
        report_df = redelivery.replace_months(
            store, delivery.conformed("yellow_trips_reissued")
        )
        assert [row.rows_after for row in report_df.orderBy("month").collect()] == [
            1,
            1,
            3,
            1,
        ]
    assert get_rewritten_partitions(files_before, list_data_files(store.path)) == {
        "year=2020/month=2",
        "year=2020/month=4",
    }


def test_build_writes_tables_before_raising_data_test_error(lake, spark, tmp_path):
    invalid_delivery = ParquetDelivery(
        spark,
        write_delivery(
            tmp_path, yellow_trips=[make_trip(YELLOW, "2020-01-10", total_amount=None)]
        ),
    )
    lake.conformed(YELLOW).write(invalid_delivery.conformed("yellow_trips"))
    conforming.write_zones(invalid_delivery.zones(), lake.conformed_zones)
    publishing.register_sources(lake)
    with pytest.raises(DataTestError, match="revenue_monthly_total_amount"):
        building.build_and_test(lake)
    assert lake.warehouse.table(MONTHLY).count() == 1
    assert main(["--database", lake.database, "test", lake.root]) == 1

    def get_failing_months(output_path):
        test_name = f"not_null_{MONTHLY}_revenue_monthly_total_amount"
        assert (
            main(
                [
                    "--database",
                    lake.database,
                    "failures",
                    lake.root,
                    test_name,
                    "--output",
                    output_path,
                ]
            )
            == 0
        )
        return [
            (row.revenue_zone, row.month)
            for row in spark.read.parquet(output_path).collect()
        ]

    assert get_failing_months(str(tmp_path / "before")) == [("Harbour", 1)]
    lake.conformed(YELLOW).write(
        invalid_delivery.conformed("yellow_trips").fillna(5, "total_amount")
    )
    assert main(["--database", lake.database, "build", lake.root]) == 0
    assert get_failing_months(str(tmp_path / "after")) == []


def test_cli_runs_end_to_end_despite_warnings(spark, lake, tmp_path, capsys):
    def run_cli(*args):
        assert main(["--database", lake.database, *map(str, args)]) == 0

    records = [
        make_trip(YELLOW, "2020-01-10 09:00"),
        make_trip(YELLOW, "2020-01-11 09:00", pulocationid=99),
    ]
    source = write_parquet_file(
        tmp_path / "january.parquet", raw_schema(YELLOW, file_date=None), records
    )
    lookup_csv = (
        "LocationID,Borough,Zone,service_zone\n1,North,Hill,Boro Zone\n2,South,Bay,\n"
    )
    Path(tmp_path, "lookup.csv").write_text(lookup_csv)
    run_cli("land", lake.root, "yellow", source, "--file-date", "2020-01-02")
    run_cli("land-zones", lake.root, tmp_path / "lookup.csv")
    run_cli("run", lake.root)
    assert "|warn    |1       |warn  |" in capsys.readouterr().out

    run_cli("query", "trend_monthly", lake.root, "--output", tmp_path / "trend")
    assert spark.read.parquet(str(tmp_path / "trend")).first().trips == 1
    statement = "SELECT count(*) AS lost FROM staging_yellow_trips ANTI JOIN fact_trips USING (id)"
    run_cli("sql", lake.root, statement, "--output", tmp_path / "lost")
    spark.catalog.setCurrentDatabase("default")
    assert spark.read.parquet(str(tmp_path / "lost")).first().lost == 1


def test_cli_compares_and_upserts_redelivered_file(spark, landed, delivery, tmp_path):
    conforming.conform_pending_trips(landed, YELLOW)
    cli_args = [landed.root, "yellow", delivery.path("yellow_trips_reissued")]

    assert main(["compare", *cli_args, "--output", str(tmp_path / "changes")]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "changes")),
        run_reference_sql("reissue_changes", delivery.folder),
    )

    assert main(["--database", landed.database, "upsert", *cli_args]) == 0
    merged_df = redelivery.read_merged_trips(landed.warehouse, YELLOW)
    assert_same_rows(
        merged_df, run_reference_sql("upsert_reissued_trips", delivery.folder)
    )
