"""Tests that named queries on a built lake read its stored tables and match the results for the source delivery."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from tripmart.catalog import discover_queries
from tripmart.cli import main
from tripmart.files import generate_unique_name
from tripmart.models.inputs import ParquetDelivery, main_table
from tripmart.plans import landing, updating
from tripmart.services import SERVICES
from tripmart.sources.lake import DataLake


@pytest.fixture(scope="module")
def built(spark, deliveries, tmp_path_factory):
    lake = DataLake(spark, str(tmp_path_factory.mktemp("lake")), generate_unique_name())
    delivery = ParquetDelivery(spark, deliveries["odd"])
    landing.land_zones(lake, delivery.table("taxi_zones"))
    for service in SERVICES:
        landing.land_trips(lake, service, delivery.table(main_table(service)))
    for edition_date, lines in (
        pq.read_table(delivery.path("zone_csv_lines"))
        .to_pandas()
        .groupby("edition_date")
    ):
        edition_path = tmp_path_factory.mktemp("edition") / "zones.csv"
        edition_path.write_text("".join(lines.line_text + "\r\n"), "utf-8")
        main(["land-edition", lake.root, str(edition_path), str(edition_date)])
    updating.run_end_to_end(lake, strict=False)
    return lake


@pytest.mark.parametrize(
    "name",
    [
        "column_profile",
        "month_reconciliation",
        "parse_zone_csv",
        "borough_revenue_as_of",
        "run_data_tests",
        "route_travel_times",
        "service_zone_shares",
        "trend_yoy",
        "zone_revenue_concentration",
    ],
)
def test_lake_query_matches_reference_sql(spark, built, deliveries, name):
    assert_same_rows(
        discover_queries()[name](spark, built.root),
        run_reference_sql(name, deliveries["odd"]),
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("trend_monthly", "fact_trips"), ("trend_yoy", "fact_trips_monthly")],
)
def test_report_reads_only_the_smallest_sufficient_mart(spark, built, name, table):
    paths = discover_queries()[name](spark, built.root).inputFiles()
    assert paths and all(f"/tables/{table}/" in path for path in paths)


def test_quarantine_table_is_stored_with_all_staged_columns(spark, built):
    rejected_df = discover_queries()["rejected_trips"](spark, built.root)
    stored_df = built.warehouse.read("rejected_trips")
    assert stored_df.count() == rejected_df.count() > 0
    assert {"fare_amount", "end_of_month", "reason"} <= set(stored_df.columns)


@pytest.mark.parametrize("name", ["approx_distinct_trips", "approx_heavy_routes"])
def test_approximate_results_match_between_lake_and_delivery(
    spark, built, deliveries, name
):
    assert_same_rows(
        *(
            discover_queries()[name](spark, folder)
            for folder in (built.root, deliveries["odd"])
        )
    )


def test_zone_lookup_upsert_is_idempotent(spark, built, deliveries):
    first_df, second_df = (
        discover_queries()["upsert_zone_lookup"](spark, built.root) for _ in range(2)
    )
    assert_same_rows(
        first_df, run_reference_sql("upsert_zone_lookup", deliveries["odd"])
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert {row.action for row in second_df.collect()} == {"kept", "unchanged"}
