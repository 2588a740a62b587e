"""Tests for SimHash groups, Hamming edges and connected components against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, generate_text, add_edge_case_rows
from tripmart.llm.components import connected_components
from tripmart.llm.simhash import (
    build_hamming_ball_masks,
    drop_near_duplicates,
    select_masks_to_emit,
    build_hamming_edges,
    find_near_duplicate_groups,
)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    originals = [generate_text(rng, 300) for _ in range(12)]
    texts = [
        f"{text} {generate_text(rng, rng.randint(0, 6))}" for text in originals * 4
    ]
    texts += [originals[0].upper().replace(" ", "\n\t"), generate_text(rng, 70_000)]
    return (
        add_edge_case_rows(list(enumerate(texts)))
        + [(None, generate_text(rng, 30))] * 2
    )


def signed(value):
    return value - (value >> 63 << 64)


def collect_components(roots_df):
    return {
        frozenset(nodes)
        for _, nodes in roots_df.groupBy("root").agg(F.collect_set("node")).collect()
    }


def test_near_duplicate_groups_match_brute_force(spark, docs):
    fingerprints = [brute_force.simhash(text) for _, text in docs]
    groups = brute_force.hamming_groups(fingerprints, 3)
    expected = []
    representative_ids = []
    for group in groups:
        members = [
            (doc_id, signed(value))
            for (doc_id, _), value in zip(docs, fingerprints)
            if value in group
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_id) for member in members]
        representative_ids.append((min_id,))
    assert max(map(len, groups)) > 2

    docs_df = documents(spark, docs, "fingerprint", "component_id", "root", "version")
    assert to_multiset(find_near_duplicate_groups(docs_df)) == to_multiset(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(representative_ids)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_fingerprints_share_a_variant_for_every_bit_difference_pattern(radius):
    masks, inner = build_hamming_ball_masks(radius)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    left = np.random.default_rng(0).integers(
        2**64, size=len(differences), dtype=np.uint64
    )
    right = left ^ differences
    for start in range(0, len(left), 2000):
        batch = slice(start, start + 2000)
        emitted = select_masks_to_emit(
            left[batch], masks, inner
        ) | select_masks_to_emit(right[batch], masks, inner)
        in_other_ball = (
            np.bitwise_count(differences[batch, None] ^ masks) <= radius // 2
        )
        assert (emitted & in_other_ball).any(axis=1).all()


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_edges_connect_exactly_the_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    values = [0, 2**64 - 1]
    for _ in range(250):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in set(values)], "fingerprint bigint"
    )
    expected = {
        frozenset(map(signed, group))
        for group in brute_force.hamming_groups(values, radius)
        if len(group) > 1
    }
    assert (
        collect_components(
            connected_components(build_hamming_edges(fingerprints_df, radius))
        )
        == expected
    )


def test_finds_components_spanning_multiple_tasks(spark):
    path_edges = list(pairwise(range(120)))
    star_edges = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*path_edges, *star_edges, (-5, -4)], "a bigint, b bigint"
    )
    expected = {
        frozenset(range(120)),
        frozenset(range(1000, 1100)),
        frozenset({-5, -4}),
    }
    assert (
        collect_components(connected_components(edges_df, links_per_task=40))
        == expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
