"""Test the time-sliced and bucketed operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.functions.times import DAY, HOUR
from tripmart.operators.iteration import NotConvergedError, iterate_until_converged
from tripmart.operators.ranking import exact_quantiles, sample_by_lowest_digest
from tripmart.operators.regression import fit_linear_regression
from tripmart.operators.sessions import aggregate_slots, with_session_start
from tripmart.operators.slicing import HOURLY, SliceConfig
from tripmart.operators.timeline import (
    daily_peaks,
    longest_gaps,
    aggregate_wait_times,
    with_neighbour_count,
)

SLICINGS = {
    "short slices": SliceConfig(3),
    "long slices": SliceConfig(50),
    "two slices": SliceConfig(10_000),
    "some crowded": SliceConfig(50, tick=4, min_crowd=35),
    "all crowded": SliceConfig(10_000, tick=6, min_crowd=0),
}
parametrize_slicing = pytest.mark.parametrize(
    "slicing", SLICINGS.values(), ids=SLICINGS
)


def generate_skewed_events(count, span):
    """Generate (key, instant) pairs with instants in [-span, span). Key 0 is a hot key and key 3 occurs once."""
    rng = random.Random(count)
    return [
        (3, 0),
        *(
            (rng.choice([0, 0, 0, 1, 2]), rng.randrange(-span, span))
            for _ in range(count)
        ),
    ]


@parametrize_slicing
def test_longest_gaps(spark, slicing):
    events = sorted(set(generate_skewed_events(500, 400)))
    expected = set()
    for key in range(4):
        gaps = sorted(
            pairwise(instant for row_key, instant in events if row_key == key),
            key=lambda gap: gap[0] - gap[1],
        )
        expected |= {(key, *gap, rank) for rank, gap in enumerate(gaps[:6], start=1)}
    result_df = longest_gaps(
        spark.createDataFrame(events, "key int, instant bigint"), ["key"], 6, slicing
    )
    assert set(map(tuple, result_df.collect())) == expected


@parametrize_slicing
@pytest.mark.parametrize("reach", [7, 12])
def test_neighbour_counts(spark, slicing, reach):
    events = generate_skewed_events(400, 300)
    expected = [
        (
            key,
            instant,
            sum(
                row_key == key and abs(other - instant) <= reach
                for row_key, other in events
            )
            - 1,
        )
        for key, instant in events
    ]
    result_df = with_neighbour_count(
        spark.createDataFrame(events, "key int, instant bigint"),
        ["key"],
        reach,
        slicing,
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


@parametrize_slicing
def test_aggregate_wait_times(spark, slicing):
    events = [
        (key, instant, index % 4 == 1)
        for index, (key, instant) in enumerate(generate_skewed_events(400, 300))
    ]
    expected = {key: np.zeros(4) for key in range(4)}
    for key, instant, awaited in events:
        if not awaited:
            waits = [
                other - instant
                for row_key, other, row_awaited in events
                if row_key == key and row_awaited and other > instant
            ]
            expected[key] += (
                [1, 1, min(waits) <= 7, min(waits)] if waits else [1, 0, 0, 0]
            )
    events_df = spark.createDataFrame(
        events, "key int, instant bigint, awaited boolean"
    )
    slices_df = aggregate_wait_times(events_df, ["key"], 7, slicing)
    result_df = slices_df.groupBy("key").sum(
        "waiting", "served", "served_soon", "total_wait"
    )
    assert {key: sums for key, *sums in result_df.collect()} == {
        key: list(sums) for key, sums in expected.items()
    }


@pytest.mark.parametrize(
    "slicing",
    [HOURLY, SliceConfig(DAY, tick=5 * HOUR, min_crowd=5)],
    ids=["calm", "crowded"],
)
def test_daily_peaks(spark, slicing):
    rng, step = random.Random(5), HOUR // 2
    starts = [
        (key, offset * 6 * step) for key, offset in generate_skewed_events(120, 150)
    ]
    intervals = [
        (key, start, start + rng.choice([1, 6, 12, 48, 150]) * step)
        for key, start in starts
    ]
    expected = {}
    for key in range(4):
        for instant in range(-900 * step, 1100 * step, step):
            concurrency = sum(
                row_key == key and start <= instant < end
                for row_key, start, end in intervals
            )
            if concurrency > expected.get((key, instant // DAY * DAY), (0,))[0]:
                expected[key, instant // DAY * DAY] = (concurrency, instant)
    result_df = daily_peaks(
        spark.createDataFrame(intervals, "key int, start bigint, end bigint"),
        ["key"],
        slicing,
    )
    assert {
        (row.key, row.day): (row.peak, row.peak_at) for row in result_df.collect()
    } == expected


def test_split_detects_skewed_slices_by_relative_or_absolute_size(spark):
    sizes = dict.fromkeys(range(2000), 10) | {7: 15, 8: 500}
    slices_df = spark.createDataFrame(sizes.items(), "slice bigint, size int")
    events_df = slices_df.select(
        "slice", F.explode(F.array_repeat("slice", F.col("size"))).alias("instant")
    )
    for min_crowd, max_calm, skewed_count in (
        (5, 1000, 500),
        (500, 1000, 0),
        (5, 12, 515),
    ):
        regular_df, skewed_df = SliceConfig(
            min_crowd=min_crowd, max_calm=max_calm
        ).split(events_df)
        assert (regular_df.count(), skewed_df.count()) == (
            sum(sizes.values()) - skewed_count,
            skewed_count,
        )


def test_sessionization(spark):
    events, expected, start = sorted(generate_skewed_events(300, 600)), Counter(), None
    for (prev_key, prev_instant), (key, instant) in pairwise([(None, 0), *events]):
        start = start if key == prev_key and instant - prev_instant <= 7 else instant
        expected[key, start] += 1
    slots_df = aggregate_slots(
        spark.createDataFrame(events, "key int, instant bigint"), ["key"], 7
    )
    result_df = (
        with_session_start(slots_df, ["key"], 7)
        .groupBy("key", "session_start")
        .sum("events")
    )
    assert {(key, start): size for key, start, size in result_df.collect()} == expected


def test_exact_quantiles(spark):
    rows = [
        (key, number / 16 if number % 9 else number * 1e300)
        for key, number in generate_skewed_events(2000, 200)
    ]
    quantiles = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    expected = set()
    for key in range(4):
        values = sorted(value for row_key, value in rows if row_key == key)
        expected.add(
            (
                key,
                len(values),
                *(values[ceil(q * len(values)) - 1] for q in quantiles.values()),
            )
        )
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "key int, value double"),
        ["key"],
        "value",
        quantiles,
    )
    assert set(map(tuple, result_df.collect())) == expected


def test_sample_by_lowest_digest(spark):
    rows = sorted(
        {
            (key, f"{abs(number):05x}")
            for key, number in generate_skewed_events(900, 2**12)
        }
    )
    expected = set()
    for key in range(4):
        digests = [digest for row_key, digest in rows if row_key == key]
        sample_size = ceil(len(digests) / 7)
        expected |= {
            (key, digest, len(digests), sample_size) for digest in digests[:sample_size]
        }
    result_df = sample_by_lowest_digest(
        spark.createDataFrame(rows, "key int, id string"), ["key"], "id", Fraction(1, 7)
    )
    assert set(map(tuple, result_df.collect())) == expected


def test_linear_regression_fits_only_groups_with_unique_solution(spark):
    points = np.random.default_rng(1).normal([1e4, 5, 0], 1, (200, 3))
    groups = {
        "noisy": points,
        "collinear": [(a, 3 * a - 1, y) for a, _, y in points],
        "constant": [(a, 0.1, y) for a, _, y in points],
        "two": points[:2],
    }
    rows = [
        (name, *map(float, point))
        for name, group_points in groups.items()
        for point in group_points
    ]
    fits_df = fit_linear_regression(
        spark.createDataFrame(rows, "name string, a double, b double, y double"),
        ["name"],
        "y",
        "a",
        "b",
    )
    actual = {row.name: row[2:] for row in fits_df.collect()}

    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.c_[np.ones(200), points[:, :2]], points[:, 2]
    )
    assert actual.pop("noisy") == pytest.approx(
        [*coefficients, np.sqrt(residual_sum_squares / 200)]
    )
    assert set(actual.values()) == {(None,) * 4}


def test_iteration_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        iterate_until_converged(
            spark.range(1),
            lambda state: state.selectExpr("id + 1 AS id"),
            F.col("id") < 9,
            max_steps=3,
        )
