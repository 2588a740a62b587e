"""Tests comparing approximate aggregations with exact results."""

from __future__ import annotations

from math import ceil, floor

import numpy as np
import pytest

from tests.comparing import run_reference_sql
from tripmart.reports import queries


@pytest.fixture(params=["odd", "medium"])
def folder(request, deliveries):
    return deliveries[request.param]


def test_approx_distinct_trips_are_within_five_percent_at_every_rollup_level(
    spark, folder
):
    records = (
        run_reference_sql("raw_records", folder)
        .to_pandas()
        .dropna(subset=["vendorid", "pickup"])
    )
    expected = {
        (*key, None, None)[:3]: (
            len(group),
            len(group.drop_duplicates(["vendorid", "pickup"])),
        )
        for depth in (1, 2, 3)
        for key, group in records.groupby(["service_type", "year", "month"][:depth])
    }
    actual = queries.approx_distinct_trips(spark, folder).collect()
    assert len(actual) == len(expected)
    for row in actual:
        record_count, trip_count = expected[row[:3]]
        assert (row.records, row.approx_trips) == (
            record_count,
            pytest.approx(trip_count, rel=0.05, abs=3),
        )


def test_approx_fare_quantiles_are_within_half_a_percentile(spark, folder):
    facts = run_reference_sql("fact_trips", folder).to_pandas()
    groups = facts[np.isfinite(facts.fare_amount)].groupby(
        ["service_type", "year", "month", "pickup_borough"]
    )
    actual = queries.approx_fare_quantiles(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        fares = sorted(groups.get_group(row[:4]).fare_amount)
        assert row.trips == len(fares)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            min_rank = floor((quantile - 0.005) * len(fares))
            max_rank = ceil((quantile + 0.005) * len(fares))
            assert (
                fares[max(min_rank, 1) - 1]
                <= estimate
                <= fares[min(max_rank, len(fares)) - 1]
            )


def test_approx_heavy_routes_include_frequent_routes_and_exclude_rare_ones(
    spark, folder
):
    records = run_reference_sql("raw_records", folder).to_pandas()
    counts = records.groupby(["service_type", "pulocationid", "dolocationid"]).size()
    totals = counts.groupby("service_type").transform("sum")
    actual = {
        row[:3]: row.approx_records
        for row in queries.approx_heavy_routes(spark, folder).collect()
    }
    assert (
        set(counts[counts >= 0.002 * totals].index)
        <= actual.keys()
        <= set(counts[counts >= 0.001 * totals].index)
    )
    assert all(
        abs(estimate - counts[route]) <= 0.0005 * totals[route]
        for route, estimate in actual.items()
    )
