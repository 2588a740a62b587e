"""Tests for audits and reports on synthetic data, with expected results that do not rely on reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.made_up import make_trip, write_delivery
from tripmart.audits import queries as audits
from tripmart.plans import queries as plans
from tripmart.reports import queries as reports
from tripmart.services import YELLOW


@pytest.fixture
def deliver(tmp_path):
    return lambda *records, **tables: write_delivery(
        tmp_path, yellow_trips=records, **tables
    )


def test_schema_drift_reports_missing_added_and_retyped_columns(spark, deliver):
    base_row = {"file_date": date(2022, 1, 2)}
    folder = deliver(
        make_trip(YELLOW, "2020-01-10 09:00"),
        yellow_trips_text=[base_row | {"vendorid": "1"}, base_row],
        green_trips_retyped=[base_row | {"meter_note": "made up"}],
    )
    report = audits.schema_drift_report(spark, folder).collect()
    drift_by_column = {(row.source_table, row.column_name): row[4:] for row in report}
    assert {table for table, _ in drift_by_column} == {
        "yellow_trips_text",
        "green_trips_retyped",
    }
    assert drift_by_column["yellow_trips_text", "vendorid"] == (
        "bigint",
        "string",
        1,
        "retyped",
    )
    assert drift_by_column["yellow_trips_text", "airport_fee"] == (
        "double",
        None,
        0,
        "missing",
    )
    assert drift_by_column["green_trips_retyped", "meter_note"] == (
        None,
        "string",
        1,
        "added",
    )
    assert ("yellow_trips_text", "store_and_fwd_flag") not in drift_by_column


def test_file_completeness_detects_truncated_and_missing_files(spark, deliver):
    february = [make_trip(YELLOW, f"2020-02-{day:02} 09:00") for day in range(1, 30)]
    march = [make_trip(YELLOW, f"2020-03-{day:02} 09:00") for day in range(1, 21)]
    late_trip = make_trip(YELLOW, "2020-03-25 09:00", file_date=date(2020, 5, 2))
    months = (
        audits.file_completeness(spark, deliver(*february, *march, late_trip))
        .orderBy("month")
        .collect()
    )
    assert [(row.status, row.empty_days, row.first_empty_day) for row in months] == [
        ("complete", 0, None),
        ("gaps", 11, date(2020, 3, 21)),
        ("missing", 30, date(2020, 4, 1)),
        ("gaps", 31, date(2020, 5, 1)),
    ]
    assert [row.volume_change for row in months] == [
        None,
        pytest.approx(20 / 31 - 1),
        -1,
        None,
    ]


def test_collapsed_journeys_reports_only_distinct_valid_trips(spark, deliver):
    pickup = "2020-02-10 08:00"
    retained = make_trip(YELLOW, pickup, 300)
    duplicate = make_trip(YELLOW, pickup, 300, total_amount=-17)
    distinct = make_trip(YELLOW, pickup, 900, dolocationid=3)
    invalid = make_trip(YELLOW, pickup, 900, dolocationid=7)
    (dropped,) = audits.collapsed_journeys(
        spark, deliver(retained, duplicate, distinct, distinct, invalid)
    ).collect()
    assert (dropped.dropoff_locationid, dropped.total_amount) == (3, 17)


def test_net_revenue_applies_only_matching_reversals_once(spark, deliver):
    charges = [make_trip(YELLOW, f"2020-02-1{day} 08:00") for day in range(3)]
    late_reversal = charges[0] | {"total_amount": -17, "file_date": date(2020, 3, 2)}
    unmatched_reversal = charges[1] | {"total_amount": -5}
    folder = deliver(*charges, late_reversal, late_reversal, unmatched_reversal)
    (month,) = audits.net_revenue_monthly(spark, folder).collect()
    assert (
        month.trips,
        month.reversed_trips,
        month.gross_amount,
        month.net_amount,
    ) == (3, 1, 51, 34)


def test_fare_bridge_separates_volume_mix_and_price_effects(spark, deliver):
    def make_february_trips(year, local_fares, long_fares):
        routes = [(2, fare) for fare in local_fares] + [
            (3, fare) for fare in long_fares
        ]
        return [
            make_trip(
                YELLOW,
                f"{year}-02-10 08:0{minute}",
                dolocationid=zone,
                fare_amount=fare,
            )
            for minute, (zone, fare) in enumerate(routes)
        ]

    folder = deliver(
        *make_february_trips(2019, [10], [30]),
        *make_february_trips(2020, [11], [30, 30, 30]),
    )
    (bridge,) = reports.fare_change_bridge(spark, folder).collect()
    assert bridge[3:] == (40, 40, 20, 1, 101)


def test_unusual_demand_flags_holiday_but_not_weekends_or_level_shift(spark, deliver):
    holiday, records = date(2020, 1, 20), []
    for day in (date(2019, 12, 16) + timedelta(offset) for offset in range(140)):
        num_trips = (40 if day.weekday() < 5 else 20) // (
            4 if day >= date(2020, 3, 9) else 1
        )
        start = datetime.fromordinal(day.toordinal())
        records += [
            make_trip(YELLOW, str(start + timedelta(minutes=minute)))
            for minute in range(num_trips * (day != holiday))
        ]
    (anomaly,) = reports.unusual_demand_days(spark, deliver(*records)).collect()
    assert (
        anomaly.pickup_date,
        anomaly.trips,
        anomaly.usual_trips,
        anomaly.trips_change,
    ) == (holiday, 0, 40, -1)


def test_lookup_change_impact_counts_dropped_added_and_renamed_facts(spark, deliver):
    csv_lines = [
        "header",
        "2,Unknown,Harbour,",
        "3,South,New Mill,",
        "7,East,Somewhere,",
    ]
    lookup_rows = [
        {"edition_date": date(2021, 1, 1), "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, start=1)
    ]
    records = [
        make_trip(
            YELLOW,
            f"2020-02-10 08:0{zone}",
            pulocationid=zone,
            dolocationid=1,
            total_amount=zone,
        )
        for zone in (1, 2, 3, 7)
    ]
    (impact,) = plans.lookup_change_impact(
        spark, deliver(*records, zone_csv_lines=lookup_rows)
    ).collect()
    assert impact.asDict() == {
        "service_type": "Yellow",
        "year": 2020,
        "month": 2,
        "fact_trips": 3,
        "dropped_trips": 1,
        "admitted_trips": 1,
        "renamed_trips": 1,
        "moved_trips": 0,
        "amount_change": 5,
    }


def test_vendorless_journeys_excludes_invalid_and_vendor_matched_trips(spark, deliver):
    unmatched, matched = (
        make_trip(YELLOW, f"2020-02-1{day} 08:00", vendorid=None) for day in range(2)
    )
    invalid = make_trip(YELLOW, "2020-02-12 08:00", vendorid=None, pulocationid=7)
    late_match = matched | {"vendorid": 2, "file_date": date(2020, 3, 2)}
    (row,) = audits.vendorless_journeys(
        spark, deliver(unmatched, unmatched, matched, late_match, invalid)
    ).collect()
    assert (row.pickup_datetime.day, row.records, row.total_amount) == (10, 2, 17)


def test_total_mismatch_is_attributed_to_charge_matching_the_difference(spark, deliver):
    # With these tolls, the charges add up to 22.
    totals = enumerate([22, 16, 16, 28, 22.5])
    records = [
        make_trip(
            YELLOW, f"2020-02-10 08:0{minute}", tolls_amount=6, total_amount=total
        )
        for minute, total in totals
    ]
    causes = audits.total_mismatch_causes(spark, deliver(*records)).collect()
    assert {
        row.cause: (row.charge, row.trips, row.excess_amount) for row in causes
    } == {
        "left_out": ("tolls_amount", 2, -12),
        "doubled": ("tolls_amount", 1, 6),
        "unexplained": (None, 1, 0.5),
    }


def test_late_records_are_expected_only_from_undelivered_files(spark, deliver):
    january = make_trip(YELLOW, "2020-01-10 08:00")
    february = make_trip(YELLOW, "2020-02-10 08:00")
    folder = deliver(
        *[january] * 8,
        *[january | {"file_date": date(2020, 2, 2)}] * 2,
        *[february] * 20,
    )
    months = audits.outstanding_late_records(spark, folder).orderBy("month").collect()
    assert [row[3:] for row in months] == [
        (8, 2, 0, "delivered"),
        (20, 0, 5, "delivered"),
    ]


def test_late_records_audit_covers_any_lag_and_missing_months(spark, deliver):
    on_time = [
        make_trip(YELLOW, f"2020-0{month}-10")
        for month in (1, 2, 2, 4, 4, 4, 4, 5, 6, 7, 8)
    ]
    late = [
        make_trip(YELLOW, pickup, file_date=date(2020, 8, 2))
        for pickup in ("2020-01-10", "2020-03-10", "2001-01-01")
    ]
    months = (
        audits.outstanding_late_records(spark, deliver(*on_time, *late))
        .orderBy("month")
        .collect()
    )
    assert [(row.year, row.late_records) for row in months] == [
        (2020, count) for count in (1, 0, 1, 0, 0, 0, 0, 0)
    ]
    # Expect 3 records for March (the mean of the adjacent months), plus 3 at a seven-month lag based on January's rate.
    assert months[2][3:] == (0, 1, 6, "missing")


def test_surcharge_period_spans_outliers_and_missing_file(spark, deliver):
    fees = {
        1: [None],
        2: [0, 0, 1.25],
        4: [1.25, 1.25, 9],
        5: [1.75],
        6: [0],
        7: [1.75],
    }
    records = [
        make_trip(YELLOW, f"2020-0{month}-10", airport_fee=fee)
        for month in fees
        for fee in fees[month]
    ]
    periods_df = reports.surcharge_periods(spark, deliver(*records)).filter(
        "charge = 'airport_fee'"
    )
    assert [row[2:] for row in periods_df.orderBy("valid_from").collect()] == [
        (1.25, date(2020, 2, 1), date(2020, 5, 1), 0.5),
        (1.75, date(2020, 5, 1), date(2020, 6, 1), 1),
        (1.75, date(2020, 7, 1), None, 1),
    ]


def test_surcharge_periods_ignore_single_outlier_but_detect_infrequent_fee(
    spark, deliver, deliveries
):
    folder = deliver(
        *(make_trip(YELLOW, "2020-01-10", airport_fee=fee) for fee in [0] * 560 + [99])
    )
    outlier_df, infrequent_fee_df = (
        reports.surcharge_periods(spark, path)
        for path in (folder, deliveries["medium"])
    )
    assert outlier_df.filter("charge = 'airport_fee'").isEmpty()
    (period,) = infrequent_fee_df.filter("charge = 'airport_fee'").collect()
    assert period.valid_to is None and period.share < 0.2


def test_demand_breaks_detect_level_shift_and_ignore_single_day_outlier(spark, deliver):
    daily_counts = enumerate([8, 8, 0, 8, 8, 10, 1, 0, 2, 1], start=1)
    records = [
        make_trip(YELLOW, f"2020-03-{day:02} 08:{minute:02}")
        for day, num_trips in daily_counts
        for minute in range(num_trips)
    ]
    (change_point,) = reports.borough_demand_breaks(spark, deliver(*records)).collect()
    assert change_point[:4] == ("North", date(2020, 3, 7), 7, 1)
