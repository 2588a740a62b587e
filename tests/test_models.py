"""Tests for staging, the fact table and data quality checks, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from hashlib import md5
from math import isnan, nan

import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import make_trip, write_delivery
from tripmart.models import queries
from tripmart.models.inputs import ParquetDelivery
from tripmart.models.marts import with_rejection_reason
from tripmart.models.staging import STAGED_COLUMNS, register_staging_views
from tripmart.operators.checks import (
    Check,
    DataTestError,
    failing_rows,
    raise_on_error,
    run_checks,
    worst_status,
)
from tripmart.services import YELLOW


@pytest.fixture
def deliver(spark, tmp_path):
    return lambda *records: ParquetDelivery(
        spark, write_delivery(tmp_path, yellow_trips=records)
    )


def test_surrogate_key_is_md5_of_vendor_and_local_pickup_time(deliver):
    pickup_times = ["2020-03-08 02:30:00", "2020-03-08 02:30:00.25"]
    delivery = deliver(
        *(make_trip(YELLOW, time) for time in [*pickup_times, None]),
        make_trip(YELLOW, pickup_times[0], vendorid=None),
    )
    expected_ids = {
        md5(f"1-{text}".encode()).hexdigest()
        for text in [*pickup_times, "_dbt_utils_surrogate_key_null_"]
    }
    assert sorted(row.id for row in delivery.staged("id").collect()) == sorted(
        expected_ids
    )


def test_deduplication_prefers_matching_month_then_earliest_dropoff_then_greatest_values(
    deliver,
):
    pickup_time = "2020-02-10 08:00"
    staged_df = deliver(
        make_trip(YELLOW, pickup_time, 60, file_date=date(2020, 3, 2)),
        make_trip(YELLOW, pickup_time, None),
        make_trip(YELLOW, pickup_time, 900, airport_fee=9),
        make_trip(YELLOW, pickup_time, 600, extra=None, fare_amount=99),
        make_trip(YELLOW, pickup_time, 600, extra=5, fare_amount=50),
        make_trip(YELLOW, pickup_time, 600, extra=nan, fare_amount=7),
    ).staged()
    (row,) = staged_df.collect()
    assert (row.month, row.fare_amount) == (2, 7) and isnan(row.extra)


def test_month_ends_at_last_whole_second(deliver):
    delivery = deliver(
        make_trip(YELLOW, "2020-02-01 00:00:00", vendorid=1),
        make_trip(YELLOW, "2020-02-29 23:50:00", 599, vendorid=2),
        make_trip(YELLOW, "2020-02-29 23:50:00", 599.5, vendorid=3),
        make_trip(
            YELLOW, "2020-01-31 23:59:59.5", file_date=date(2020, 2, 2), vendorid=4
        ),
        make_trip(YELLOW, "2020-02-10 12:00:00", 0, vendorid=5),
    )
    validated_df = with_rejection_reason(
        delivery.staged(), delivery.dimension()
    ).orderBy("vendorid")
    expected_reasons = [
        None,
        None,
        "dropoff_outside_month",
        "pickup_outside_month",
        "non_positive_duration",
    ]
    assert [row.reason for row in validated_df.collect()] == expected_reasons
    assert sorted(row.vendorid for row in delivery.facts().collect()) == [1, 2]


def test_dropped_duplicate_does_not_replace_rejected_trip(deliver):
    delivery = deliver(
        make_trip(YELLOW, "2020-02-10 08:00", 60, dolocationid=7),
        make_trip(YELLOW, "2020-02-10 08:00", 600),
    )
    assert delivery.facts().isEmpty()


@pytest.mark.parametrize(
    "column",
    ["pickup_borough", "rate_code", "tip_amount", "total_amount", "trip_distance"],
)
def test_fact_column_pruning_preserves_rows(spark, deliveries, column):
    columns = ["service_type", "id", column]
    pruned_df = ParquetDelivery(spark, deliveries["odd"]).facts(*columns)
    assert_same_rows(
        pruned_df, run_reference_sql("fact_trips", deliveries["odd"]).select(columns)
    )


@pytest.mark.parametrize("column", ["airport_fee", "end_of_month", "fare_amount"])
def test_staging_column_pruning_preserves_rows(spark, deliveries, column):
    pruned_df = ParquetDelivery(spark, deliveries["odd"]).staged("id", column)
    assert_same_rows(
        pruned_df,
        run_reference_sql("staged_trips", deliveries["odd"]).select(pruned_df.columns),
    )


def test_staging_views_return_ten_rows_in_dev_and_all_rows_in_prod(spark, deliveries):
    folder = deliveries["small"]
    reference_tables = {
        name: run_reference_sql(name, folder)
        for name in ("staging_yellow_trips", "staging_green_trips")
    }
    reference_tables["staging_zones"] = run_reference_sql("conform_zones", folder)

    sample = queries.dev_staging_sample(spark, folder).collect()
    assert spark.table("staging_green_trips").columns == list(STAGED_COLUMNS)
    for name, table in reference_tables.items():
        row_numbers_by_id = {row.id: row.row_no for row in sample if row.model == name}
        assert sorted(row_numbers_by_id.values()) == list(range(1, 11))
        assert row_numbers_by_id.keys() <= set(map(str, table["id"].to_pylist()))

    delivery = ParquetDelivery(spark, folder)
    register_staging_views(
        delivery.conformed_services(), delivery.zones(), target="prod"
    )
    assert {name: spark.table(name).count() for name in reference_tables} == {
        name: len(table) for name, table in reference_tables.items()
    }


def test_checks_count_failures_and_raise_only_on_error_severity(spark):
    models = {
        "child": spark.createDataFrame(
            [(1, 5), (1, 5), (1, 9), (2, 9), (None, None), (None, 5)],
            "id int, zone int",
        ),
        "parent": spark.createDataFrame([(5,), (5,), (None,)], "id int"),
    }
    warn_checks = [
        Check("child", "unique", "id", "warn"),
        Check("child", "not_null", "id", "warn"),
        Check("child", "relationships", "zone", "warn", parent=("parent", "id")),
        Check("child", "unique", "zone", "warn"),
    ]
    passing_check = Check(
        "parent", "relationships", "id", "error", parent=("child", "zone")
    )
    report_df = run_checks([*warn_checks, passing_check], models)
    expected = [(1, "warn"), (2, "warn"), (2, "warn"), (2, "warn"), (0, "pass")]
    assert [(row.failures, row.status) for row in report_df.collect()] == expected
    assert [failing_rows(check, models).count() for check in warn_checks] == [
        1,
        2,
        2,
        2,
    ]
    assert worst_status(report_df) == "warn"
    raise_on_error(report_df)

    with pytest.raises(DataTestError, match="not_null on parent.id: 1 failures"):
        raise_on_error(
            run_checks(
                [*warn_checks, Check("parent", "not_null", "id", "error")], models
            )
        )
