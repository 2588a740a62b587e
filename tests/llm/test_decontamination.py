"""Tests for benchmark matching against a brute-force reference that fingerprints and verifies every window."""

from __future__ import annotations

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, generate_text, add_edge_case_rows
from tripmart.llm import decontamination
from tripmart.llm.decontamination import mark_contaminated

RNG = random.Random(8)
TEMPLATE = generate_text(RNG, 30)
ITEMS = [generate_text(RNG, num_words) for num_words in (5, 14, 20, 33, 60)] + [
    f"{TEMPLATE} {generate_text(RNG, 9)}" for _ in range(6)
]
BENCHMARK = [
    *enumerate(ITEMS),
    (0, ITEMS[0]),
    (50, "la " * 12),
    (51, "too short"),
    (52, None),
    (53, ""),
]


def make_benchmark_df(spark, items=BENCHMARK):
    return documents(spark, items, "size", "item").withColumnRenamed(
        "doc_id", "item_id"
    )


def perturb_item(rng, item):
    words = item.split()
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
        words[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
    return rng.choice([" ", ",\n"]).join(words).title()


@pytest.mark.parametrize(
    ("similarity", "radius", "broadcast_rows"),
    [(0.8, 15, 10**6), (0.6, 6, 0)],
    ids=["defaults", "shuffled index"],
)
def test_matches_agree_with_brute_force(
    spark, monkeypatch, similarity, radius, broadcast_rows
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(radius)
    texts = [
        f"{generate_text(rng, rng.randint(0, 130))} {perturb_item(rng, item)} {generate_text(rng, 3)}"
        for item in ITEMS * 4
    ]
    texts += [
        item.split(" ", num_dropped)[-1] for item in ITEMS for num_dropped in (1, 4)
    ]
    docs = add_edge_case_rows(
        list(
            enumerate(
                [
                    *texts,
                    "la " * 200,
                    "too short",
                    " ".join(ITEMS),
                    generate_text(rng, 200),
                ]
            )
        )
    )

    marked_rows = mark_contaminated(
        documents(spark, docs), make_benchmark_df(spark), 5, similarity, radius
    ).collect()
    assert to_multiset(row[:2] for row in marked_rows) == to_multiset(docs)
    for row in marked_rows:
        expected = brute_force.find_benchmark_matches(
            row.text, BENCHMARK, 5, similarity, radius
        )
        assert {
            match.item_id: match.similarity for match in row.matches
        } == pytest.approx(expected)
        assert row.contaminated == bool(expected)
    assert any(match.similarity < 1 for row in marked_rows for match in row.matches)


def test_locates_item_in_long_text_and_ignores_shared_template(spark):
    rng = random.Random(9)
    docs = [
        (1, f"{generate_text(rng, 100_000)} {ITEMS[2]}"),
        (2, f"{TEMPLATE} {generate_text(rng, 40)}"),
    ]
    docs_df = documents(spark, docs, "matches", "contaminated", "version", "words")
    contaminated, clean = (
        mark_contaminated(docs_df, make_benchmark_df(spark)).orderBy("doc_id").collect()
    )
    assert contaminated.matches == [(2, 1, 0, 100_000, 20)]
    assert (clean.contaminated, clean.matches, clean.version, clean.words) == (
        False,
        [],
        "theirs",
        "theirs",
    )


def test_text_shorter_than_item_is_compared_as_single_window(spark):
    words = ITEMS[4].split()
    docs = [(1, " ".join(words[:-2])), (2, " ".join(words[:30]))]
    near_copy, half_copy = (
        mark_contaminated(documents(spark, docs), make_benchmark_df(spark))
        .orderBy("doc_id")
        .collect()
    )
    ((item_id, similarity, _, first_word, length),) = near_copy.matches
    assert (item_id, similarity, first_word, length) == (
        4,
        pytest.approx(54 / 56),
        0,
        58,
    )
    assert not half_copy.contaminated


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        mark_contaminated(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert (
        not mark_contaminated(
            documents(spark, [(1, ITEMS[3])]), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
