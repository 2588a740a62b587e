"""Test how often a build scans its sources and that skipping a scan changes no counts. All trips are synthetic."""

from __future__ import annotations

import re
from datetime import date
from unittest import mock

import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import ZONES, make_trip, write_delivery
from tests.test_scale import get_physical_plan
from tests.test_task_memory import get_execution_plans, run_query
from tripmart import runtime
from tripmart.models.inputs import ParquetDelivery
from tripmart.models.marts import FACTS, ROUTE, exclude_fact_trips
from tripmart.models.staging import is_filed_in_pickup_month, staging_name
from tripmart.plans import building, conforming, publishing, testing, updating
from tripmart.plans.progress import current_sources
from tripmart.services import GREEN, SERVICES, YELLOW
from tripmart.sources.lake import DataLake

TRIP_MODELS = [staging_name(service) for service in SERVICES]


def register(lake: DataLake, delivery: ParquetDelivery) -> None:
    conforming.write_zones(delivery.zones(), lake.conformed_zones)
    for service, records_df in delivery.conformed_services().items():
        lake.conformed(service).write(records_df)
    publishing.register_sources(lake)


def find_conformed_scans(plans: list[str]) -> list[str]:
    """Return the execution plans that scan the conformed yellow trip records."""
    return [
        plan
        for plan in plans
        if re.search(r"Scan parquet \S*yellow_trips_external", plan)
    ]


def collect_failure_counts(report_df) -> dict[tuple[str, str], int]:
    return {
        (row.model, row.column_name): row.failures
        for row in report_df.collect()
        if row.failures
    }


def test_full_pipeline_stages_records_once(spark, deliveries):
    monthly, plans = run_query(spark, "raw_files_to_marts", deliveries["odd"])
    scans = find_conformed_scans(plans)
    assert sum("Window" in plan for plan in scans) == 1 and len(scans) == 3
    assert_same_rows(
        monthly, run_reference_sql("fact_trips_monthly", deliveries["odd"])
    )


def test_build_lists_files_and_stages_records_once(spark, deliveries):
    with mock.patch.object(
        building, "current_sources", wraps=current_sources
    ) as sources_spy:
        summary, plans = run_query(spark, "build_marts", deliveries["odd"])
    assert sources_spy.call_count == 1
    assert sum("Window" in plan for plan in find_conformed_scans(plans)) == 1
    assert_same_rows(summary, run_reference_sql("build_marts", deliveries["odd"]))


@pytest.mark.parametrize(("data", "rows"), [("odd", 10), ("empty", 0)])
def test_dev_target_is_tested_and_counted_without_scanning_sources(
    spark, lake, deliveries, monkeypatch, data, rows
):
    session = spark.newSession()
    lake = DataLake(session, lake.root, lake.database)
    register(lake, ParquetDelivery(session, deliveries[data]))
    build_report_df = building.build_and_test(lake, strict=False, target="dev")

    # Treat every file as large, so that just planning its staging query would trigger a key scan.
    monkeypatch.setattr(runtime, "_SCANNED_BYTES_PER_PARTITION", 4096)
    last_execution_id = max(get_execution_plans(session))
    assert_same_rows(
        building.check_marts(lake, strict=False, target="dev"), build_report_df
    )
    models = building.load_models(lake, "dev")
    assert len(models) == 6 and [models[name].count() for name in TRIP_MODELS] == [
        rows,
        rows,
    ]
    assert not find_conformed_scans(
        [
            plan
            for execution_id, plan in get_execution_plans(session).items()
            if execution_id > last_execution_id
        ]
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_data_tests_cover_all_staged_trips_when_reading_fact_table(
    spark, lake, deliveries, data
):
    columns = ["id", "year", "month", *ROUTE]
    captured_models = {}
    count_failures = testing.count_failures

    def count_failures_spy(checks, models, by=()):
        captured_models.update(
            {
                name: models[name].select(*columns).toArrow()
                for name in TRIP_MODELS
                if name in models
            }
        )
        return count_failures(checks, models, by)

    delivery = ParquetDelivery(spark, deliveries[data])
    register(lake, delivery)
    with mock.patch.object(testing, "count_failures", count_failures_spy):
        report_df = building.build_and_test(lake, strict=False)
    assert_same_rows(report_df, run_reference_sql("run_data_tests", delivery.folder))
    for name in TRIP_MODELS:
        assert_same_rows(
            captured_models[name],
            run_reference_sql(name, delivery.folder).select(columns),
        )

    records_df = delivery.records().filter("vendorid IS NOT NULL")
    misfiled_df = records_df.filter(~is_filed_in_pickup_month().eqNullSafe(True))
    assert_same_rows(
        lake.warehouse.read(testing.MISFILED).drop("pickup_month"), misfiled_df
    )


@pytest.mark.parametrize(
    "zones",
    [ZONES, [*ZONES, ZONES[0] | {"zone_name": "Quay"}]],
    ids=["plain", "an id twice"],
)
def test_orphan_record_counts_only_if_retained_by_deduplication(
    spark, lake, tmp_path, zones
):
    with_dropped_orphans = [
        make_trip(YELLOW, "2020-01-10"),
        make_trip(YELLOW, "2020-01-10", 900, pulocationid=99),
    ]
    with_dropped_orphans.append(
        make_trip(YELLOW, "2020-01-10", 60, pulocationid=99, file_date=date(2020, 2, 2))
    )
    with_retained_orphan = [
        make_trip(YELLOW, "2020-01-11"),
        make_trip(YELLOW, "2020-01-11", 60, dolocationid=99),
    ]
    with_null_pickup = [make_trip(YELLOW, None, dolocationid=99)] * 2
    green_trips = [make_trip(GREEN, "2020-01-10", pulocationid=99)]
    folder = write_delivery(
        tmp_path,
        yellow_trips=with_dropped_orphans + with_retained_orphan + with_null_pickup,
        green_trips=green_trips,
        taxi_zones=zones,
    )
    register(lake, ParquetDelivery(spark, folder))
    assert collect_failure_counts(building.build_and_test(lake)) == {
        ("staging_yellow_trips", "dropoff_locationid"): 2,
        ("staging_green_trips", "pickup_locationid"): 1,
    }


def test_data_tests_read_source_records_when_fact_table_is_stale(spark, lake, tmp_path):
    delivery = ParquetDelivery(
        spark, write_delivery(tmp_path, yellow_trips=[make_trip(YELLOW, "2020-01-10")])
    )
    register(lake, delivery)
    updating.update_marts(lake.warehouse, current_sources(lake))
    lake.conformed(YELLOW).write(
        delivery.conformed("yellow_trips").replace(1, 99, "pulocationid")
    )
    publishing.register_sources(lake)
    assert collect_failure_counts(building.check_marts(lake)) == {
        ("staging_yellow_trips", "pickup_locationid"): 1
    }
    assert lake.warehouse.read(FACTS).count() == 1


def test_fact_table_keys_are_never_broadcast(spark):
    trips_df = spark.range(9).selectExpr(
        "id AS pickup_datetime", "id AS vendorid", "string(id) AS service_type"
    )
    unmatched_df = exclude_fact_trips(trips_df, trips_df.filter("vendorid > 1"))
    assert (
        "Broadcast" not in get_physical_plan(unmatched_df) and unmatched_df.count() == 2
    )
