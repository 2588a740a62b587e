"""Test the dashboard reports and selected audits on synthetic trips against hand-computed results."""

from __future__ import annotations

from datetime import date
from math import log

import pytest

from tests.made_up import make_trip, write_delivery
from tripmart.catalog import discover_queries
from tripmart.services import GREEN, YELLOW

# Zone IDs in the synthetic lookup table.
HARBOUR, NEXT_DOOR, MILL, AIRPORT = 1, 2, 3, 6


def make_month_trips(month, *fares, service=YELLOW, day=10, **overrides):
    return [
        make_trip(
            service, f"{month}-{day} 08:{minute:02}", fare_amount=fare, **overrides
        )
        for minute, fare in enumerate(fares)
    ]


# May 2019 has no trips, May 2020 and June 2020 tie for the fewest trips, and the only June 2020 fare is null.
DOWNTURN_TABLES = {
    "yellow_trips": [
        *make_month_trips("2019-04", 10, 10, 20),
        *make_month_trips("2019-06", 5, 5),
        *make_month_trips("2020-04", 8, 12),
        *make_month_trips("2020-05", 7),
        *make_month_trips("2020-06", None),
        *make_month_trips("2021-04", 10, 10, 10, 30),
    ],
    "green_trips": make_month_trips("2019-04", 40, service=GREEN, pulocationid=MILL),
}
ROUTE_TABLES = {
    "yellow_trips": [
        *make_month_trips("2020-01", 10, tip_amount=3, total_amount=20),
        *make_month_trips(
            "2020-01",
            30,
            day=11,
            tip_amount=0,
            total_amount=30,
            payment_type=2,
            trip_distance=4,
        ),
        *make_month_trips(
            "2020-01", 20, day=12, dolocationid=AIRPORT, ratecodeid=2, total_amount=25
        ),
        *make_month_trips(
            "2020-02", 5, pulocationid=MILL, tip_amount=None, total_amount=None
        ),
        *make_month_trips("2020-02", 20, day=11, dolocationid=AIRPORT, total_amount=25),
    ]
}


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns selected columns, sorted and rounded."""

    def collect_query_rows(query_name, columns, tables):
        df = discover_queries()[query_name](
            spark, write_delivery(tmp_path, **tables)
        ).select(columns.split())
        sorted_rows = df.orderBy(df.columns).collect()
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in sorted_rows
        ]

    return collect_query_rows


def test_monthly_totals(answer):
    assert answer(
        "trend_monthly",
        "year month trips yellow_trips green_trips fare_amount avg_fare",
        DOWNTURN_TABLES,
    ) == [
        (2019, 4, 4, 3, 1, 80, 20),
        (2019, 6, 2, 2, 0, 10, 5),
        (2020, 4, 2, 2, 0, 20, 10),
        (2020, 5, 1, 1, 0, 7, 7),
        (2020, 6, 1, 1, 0, None, None),
        (2021, 4, 4, 4, 0, 60, 15),
    ]


def test_yoy_change_requires_same_month_and_service_in_prior_year(answer):
    assert answer(
        "trend_yoy", "year month service_type trips_change fare_change", DOWNTURN_TABLES
    )[3:] == [
        (2020, 4, "Yellow", -0.333333, -0.5),
        (2020, 5, "Yellow", None, None),
        (2020, 6, "Yellow", -0.5, None),
        (2021, 4, "Yellow", 1, 2),
    ]


def test_trough_breaks_ties_by_earliest_month(answer):
    assert answer(
        "trend_trough", "year month trips fare_amount trips_change", DOWNTURN_TABLES
    ) == [(2020, 5, 1, 7, None)]


def test_recovery_is_measured_against_baseline_year(answer):
    assert answer(
        "trend_recovery", "year month trips_ratio fare_ratio recovered", DOWNTURN_TABLES
    ) == [
        (2020, 4, 0.5, 0.25, False),
        (2020, 5, None, None, None),
        (2020, 6, 0.5, None, False),
        (2021, 4, 1, 0.75, True),
    ]


def test_zone_can_only_recover_after_trough(answer):
    assert answer("zone_recovery", "*", DOWNTURN_TABLES) == [
        (HARBOUR, 5, 4, 0.8, date(2020, 6, 1)),
        (MILL, 1, 0, 0, None),
    ]


def test_intra_borough_trip_share(answer):
    assert answer("route_intra_share", "*", ROUTE_TABLES) == [
        ("North", 4, 2, 0.5, 0.4),
        ("South", 1, 0, 0, 0),
    ]


def test_routes_with_equal_fares_have_same_rank(answer):
    expected = [
        ("North", "East", 2, 20, 1),
        ("North", "North", 2, 20, 1),
        ("South", "North", 1, 5, 3),
    ]
    assert answer("route_avg_fare", "*", ROUTE_TABLES) == expected


def test_tips_by_route(answer):
    assert answer("route_avg_tip", "*", ROUTE_TABLES) == [
        ("North", "East", 2, 1, 1, 1, 0.5),
        ("North", "North", 2, 1.5, 3, 2.5, 0),
        ("South", "North", 1, None, None, 1, 0),
    ]


def test_fare_composition_is_null_for_route_without_total_amount(answer):
    assert answer(
        "route_fare_composition",
        "total_amount fare_share tip_share tax_share surcharge_share",
        ROUTE_TABLES,
    ) == [
        (0, None, None, None, None),
        (50, 0.8, 0.04, 0.04, 0.08),
        (50, 0.8, 0.06, 0.04, 0.08),
    ]


def test_top_routes_break_ties_by_zone_and_include_previous_month_rank(answer):
    columns = (
        "month route_rank pickup_locationid dropoff_locationid trips previous_rank"
    )
    assert answer("top_routes_monthly", columns, ROUTE_TABLES) == [
        (1, 1, HARBOUR, NEXT_DOOR, 2, None),
        (1, 2, HARBOUR, AIRPORT, 1, None),
        (2, 1, HARBOUR, AIRPORT, 1, 2),
        (2, 2, MILL, NEXT_DOOR, 1, None),
    ]


def test_cube_counts_distinct_routes_per_grouping_set(answer):
    cube = answer("dashboard_cube", "*", ROUTE_TABLES)
    assert len(cube) == 4 * 8
    assert [row[2:] for row in cube[:8]] == [
        (None, None, 5, 3, 100, 1.6),
        (None, "Cash", 1, 1, 30, 4),
        (None, "Credit Card", 4, 3, 70, 1),
        ("North", None, 4, 2, 100, 1.75),
        ("North", "Cash", 1, 1, 30, 4),
        ("North", "Credit Card", 3, 2, 70, 1),
        ("South", None, 1, 1, None, 1),
        ("South", "Credit Card", 1, 1, None, 1),
    ]


def test_zone_starts_new_validity_period_after_missing_from_snapshot(answer):
    snapshots = {
        2019: ["1,A,Old,S", "2,B,Bay,S"],
        2020: ["1,A,New,S", "1,A,Old,S"],
        2021: ["1,A,New,S", "2,B,Bay,S"],
    }
    rows = [
        {"edition_date": date(year, 1, 1), "line_no": line_no, "line_text": line}
        for year, lines in snapshots.items()
        for line_no, line in enumerate(["header", *lines], start=1)
    ]
    assert answer(
        "zone_history", "id valid_from valid_to zone", {"zone_csv_lines": rows}
    ) == [
        (1, date(2019, 1, 1), date(2021, 1, 1), "Old"),
        (1, date(2021, 1, 1), None, "New"),
        (2, date(2019, 1, 1), date(2020, 1, 1), "Bay"),
        (2, date(2021, 1, 1), None, "Bay"),
    ]


def test_reversals_match_charges_one_to_one_by_amount(answer):
    records = [
        make_trip(YELLOW, "2020-01-10", total_amount=total)
        for total in (17, -17, -17, 9, 9, -9, -4, 3)
    ]
    actual = answer(
        "match_reversals",
        "amount reversals charges unmatched",
        {"yellow_trips": records},
    )
    assert actual == [(4, 1, 0, 1), (9, 1, 2, 0), (17, 2, 1, 1)]


def test_drift_compares_with_previous_calendar_month(answer):
    records = [
        *make_month_trips("2020-01", 10),
        *make_month_trips("2020-02", 10, trip_distance=7),
        *make_month_trips("2020-04", 10),
    ]
    # Between January and February, two bins swap the proportions 2/8 and 1/8.
    expected = [(1, None), (2, round(2 / 8 * log(2), 6)), (4, None)]
    assert (
        answer("distance_drift", "month drift", {"yellow_trips": records}) == expected
    )


def test_airport_rate_misuse_is_flagged_only_between_non_airport_zones(answer):
    tables = {
        "yellow_trips": [
            *ROUTE_TABLES["yellow_trips"],
            *make_month_trips("2020-03", 52, ratecodeid=3),
        ]
    }
    assert answer("airport_rate_misuse", "*", tables) == [
        ("Yellow", 2020, 1, 2, 1, 0.5, 52)
    ]


def test_restatements_include_only_changed_totals_in_reissued_months(answer):
    unchanged = make_month_trips("2020-02", 10, day=11, pulocationid=MILL)
    tables = {
        "yellow_trips": [
            *make_month_trips("2020-01", 10),
            *make_month_trips("2020-02", 10, 10),
            *unchanged,
        ],
        "yellow_trips_reissued": [
            *make_month_trips("2020-02", 10, total_amount=20),
            *unchanged,
        ],
    }
    assert answer("reissue_restatements", "*", tables) == [
        (2020, 2, "Harbour", 2, 1, 34, 20)
    ]
