"""Value-level tests for conforming raw records to the target schema."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows
from tripmart.models.conform import conform_layouts, conform_trips, conformed_types
from tripmart.models.inputs import TRIP_TABLES, ParquetDelivery
from tripmart.services import GREEN, YELLOW
from tripmart.sources.monthly import with_file_month
from tripmart.sources.zone_csv import parse_zone_lines


def raw(spark, *column_exprs):
    return with_file_month(spark.range(1).selectExpr(*column_exprs), date(2020, 4, 2))


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("1.9D", 1),
        ("-1.9D", -1),
        ("double('NaN')", None),
        ("2147483647.5D", 2147483647),
        ("2147483648L", None),
        ("4294967297L", None),
        ("-2147483648.9", -2147483648),
        ("' +2.0 '", 2),
        ("'0.99999999999999999999'", 0),
        ("'1e3'", None),
        ("'1,5'", None),
        ("''", None),
        ("true", 1),
    ],
)
def test_int_cast_truncates_towards_zero_or_returns_null(spark, value, expected):
    assert (
        conform_trips(raw(spark, f"{value} AS passenger_count"), YELLOW)
        .first()
        .passenger_count
        == expected
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("'2020-03-08T02:30:00.25'", datetime(2020, 3, 8, 2, 30, 0, 250_000)),
        ("TIMESTAMP_LTZ '2020-03-08 02:30:00Z'", datetime(2020, 3, 8, 2, 30)),
        ("'2018-02-30 10:15:00'", None),
        ("'2018-02-03 10:15:60'", None),
        ("'2018-02-03 10:15:00.1234567'", None),
        ("'2018-02-03 10:15:00Z'", None),
        ("'0000-01-01 00:00:00'", None),
        ("int(NULL)", None),
    ],
)
def test_timestamp_cast_preserves_wall_clock_time_or_returns_null(
    spark, value, expected
):
    conformed_df = conform_trips(raw(spark, f"{value} AS {GREEN.pickup}"), GREEN)
    assert conformed_df.first()[GREEN.pickup] == expected


def test_maps_codes_to_labels_and_fills_nulls_only_in_selected_columns(spark):
    raw_df = raw(
        spark,
        "2.7D AS RatecodeID",
        "7 AS payment_type",
        "double('NaN') AS improvement_surcharge",
    )
    row = conform_trips(raw_df, YELLOW).first()
    assert (row.rate_code, row.payment_type, row.store_and_fwd_flag) == (
        "JFK",
        "Unknown",
        "Unknown",
    )
    assert (
        row.improvement_surcharge,
        row.congestion_surcharge,
        row.airport_fee,
        row.extra,
    ) == (0, 0, None, None)
    assert (row.year, row.month) == (2020, 4)


def test_unknown_columns_are_appended_after_target_schema(spark):
    conformed_df = conform_trips(
        raw(spark, "'kept' AS `meter.Note`", "2 AS VendorID"), GREEN
    )
    assert conformed_df.dtypes == [
        *conformed_types(GREEN).items(),
        ("meter.Note", "string"),
    ]
    assert (conformed_df.first().vendorid, conformed_df.first()["meter.Note"]) == (
        2,
        "kept",
    )


def test_unknown_column_with_conflicting_types_is_cast_to_string(spark):
    raw_dfs = [
        raw(spark, "5 AS badge"),
        raw(spark, "'A5' AS badge"),
        raw(spark, "1 AS vendorid"),
    ]
    assert [row.badge for row in conform_layouts(raw_dfs, YELLOW).collect()] == [
        "5",
        "A5",
        None,
    ]


@pytest.mark.parametrize("table", TRIP_TABLES)
def test_output_is_independent_of_ansi_mode_and_session_time_zone(
    spark, deliveries, table
):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", False)
    non_ansi_spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_same_rows(
        *(
            ParquetDelivery(session, deliveries["odd"]).conformed(table)
            for session in (non_ansi_spark, spark)
        )
    )


def test_zone_parser_tolerates_malformed_csv_lines(spark):
    # These lines are synthetic and deliberately malformed.
    csv_lines = [
        '1,"open',
        '2,a"b,"c""d"',
        "3" + "," * 30_000,
        "#4,A",
        "5,A\\,B",
        "6," + "x" * 100_000,
    ]
    lookup_rows = [
        (date(2020, 1, 1), line_no, text)
        for line_no, text in enumerate(csv_lines, start=2)
    ]
    parsed_df = parse_zone_lines(
        spark.createDataFrame(
            lookup_rows, "edition_date date, line_no bigint, line_text string"
        )
    )
    rows = parsed_df.orderBy("line_no").collect()
    assert [row.id for row in rows] == [1, 2, 3, None, 5, 6]
    assert [row.borough for row in rows[2:]] == [None, "A", "A\\", "x" * 100_000]
