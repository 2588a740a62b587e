"""Tests for word- and byte-level passage deduplication against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, generate_text, add_edge_case_rows
from tripmart.llm import occurrences
from tripmart.llm.arrays import factorize_keys
from tripmart.llm.spans import docs_to_segments
from tripmart.llm.substrings import difference_cover, remove_repeated_passages
from tripmart.llm.suffixes import rank_pairs, remove_repeated_bytes


def generate_overlapping_docs(seed, num_docs=60):
    """Generate documents with random IDs that mix new text, periodic text and excerpts from each other."""
    rng, texts = random.Random(seed), []
    for _ in range(num_docs):
        parts = [generate_text(rng, rng.randint(0, 30), rng.choice(["en", "fr"]))]
        for source in rng.sample(texts, min(len(texts), 3)):
            start = rng.randrange(len(source) + 1)
            parts.append(
                source[start : start + rng.choice([30, 48, 49, 50, 51, 70, 90, 400])]
            )
        parts.append(rng.choice(["", "ab", "la ", "é"]) * rng.randint(0, 60))
        rng.shuffle(parts)
        texts.append(rng.choice(["", " ", "\n", " \t"]).join(parts))
    return add_edge_case_rows(list(zip(rng.sample(range(-100, 100), num_docs), texts)))


def assert_words_as_by_brute_force(spark, docs, width=13, **options):
    deduped_rows = remove_repeated_passages(
        documents(spark, docs), width, **options
    ).collect()
    actual = (
        (row.doc_id, row.text, *brute_force.split_words(row.kept))
        for row in deduped_rows
    )
    assert to_multiset(actual) == to_multiset(
        (*doc, *words)
        for doc, words in zip(docs, brute_force.deduplicate_words(docs, width))
    )


def assert_bytes_as_by_brute_force(spark, docs, width=50, **options):
    deduped_df = remove_repeated_bytes(documents(spark, docs), width, **options)
    actual_df = deduped_df.select("doc_id", "text", "kept", F.size("removed_spans"))
    assert to_multiset(actual_df) == to_multiset(
        (*doc, *result)
        for doc, result in zip(docs, brute_force.deduplicate_bytes(docs, width))
    )


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_covers_every_shift(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for shift in range(period):
        assert any((position + shift) % period in cover for position in cover)


@pytest.mark.parametrize(("width", "passes"), [(13, 1), (1, 1), (5, 2), (26, 1)])
def test_word_deduplication_matches_brute_force(spark, width, passes):
    assert_words_as_by_brute_force(
        spark, generate_overlapping_docs(width), width, passes=passes
    )


def test_removes_13_word_but_not_12_word_duplicates_at_every_alignment(spark):
    rng, docs = random.Random(1), []
    for first_offset, second_offset, extra_words in np.ndindex(7, 7, 2):
        passage = generate_text(rng, 12 + extra_words)
        for offset in (first_offset, second_offset):
            docs.append((len(docs), f"own{len(docs)} " * offset + passage))
    changed_df = remove_repeated_passages(documents(spark, docs)).filter("kept != text")
    assert sorted(row.doc_id for row in changed_df.collect()) == list(
        range(3, len(docs), 4)
    )


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (50, {}),
        (50, {"seed_bytes": 1, "passes": 1}),
        (50, {"max_bucket": 2}),
        (7, {"seed_bytes": 2}),
        (101, {}),
    ],
    ids=["defaults", "doubling from single bytes", "split buckets", "short", "long"],
)
def test_byte_deduplication_matches_brute_force(spark, width, options):
    assert_bytes_as_by_brute_force(
        spark, generate_overlapping_docs(width + len(options)), width, **options
    )


def test_prefix_doubling_ties_only_suffixes_equal_up_to_threshold(spark):
    rng = random.Random(4)
    phrases = [
        "".join(rng.choices("ab", [5, 1], k=rng.randint(11, 20))).encode()
        for _ in range(40)
    ]
    rows = [(0, entry_id, entry_id, phrase) for entry_id, phrase in enumerate(phrases)]
    entries_df = spark.createDataFrame(rows, ["anchor", "entry", "owner", "phrase"])
    groups_df = (
        rank_pairs(entries_df, 11, 1)
        .groupBy("left", "right")
        .agg(F.collect_set(F.struct("entry", "position")))
    )

    expected = {}
    for entry_id, phrase in enumerate(phrases):
        for i in range(len(phrase) - 10):
            expected.setdefault(phrase[i : i + 11], set()).add((entry_id, i))
    tied_groups = {
        frozenset(map(tuple, positions))
        for *_, positions in groups_df.collect()
        if len(positions) > 1
    }
    assert tied_groups == {
        frozenset(positions) for positions in expected.values() if len(positions) > 1
    }


def test_removed_span_can_expand_to_character_boundaries(spark):
    shared_text = generate_text(random.Random(2), 20)
    docs_df = documents(spark, [(1, f"é{shared_text}é"), (2, f"1©{shared_text}è2")])
    assert (
        remove_repeated_bytes(docs_df).filter("doc_id = 2").first().kept
        == b"1\xc2\xa82"
    )
    assert (
        remove_repeated_bytes(docs_df, whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept
        == b"12"
    )


@pytest.mark.parametrize(
    "compare", [assert_words_as_by_brute_force, assert_bytes_as_by_brute_force]
)
def test_handles_long_texts_and_high_frequency_passage(spark, monkeypatch, compare):
    monkeypatch.setattr(occurrences, "_RECORDS_HELD", 50)
    rng = random.Random(3)
    long_text = generate_text(rng, 40_000)
    shared_text = generate_text(rng, 30)
    docs = [
        (i, f"{generate_text(rng, 3)} {shared_text} {generate_text(rng, 3)}")
        for i in range(400)
    ]
    compare(
        spark,
        [
            *docs,
            (500, long_text),
            (501, long_text[-300:]),
            (502, f"{long_text[:150_000]} new {long_text[150_000:]}"),
        ],
    )


def test_hot_key_does_not_cause_partition_skew(spark):
    class WholeTextSearch(occurrences.DuplicateSearch):
        keys, density = ("digest",), 1

        def scan(self, block):
            return (
                block.offsets[:-1],
                block.offsets[1:],
                block.hashes(block.offsets[:-1], block.offsets[1:]),
            )

        def compare(self, records):
            assert not factorize_keys(records["digest"]).any()
            return (
                records["doc_id"] > records["doc_id"].min(),
                records["doc_id"] == records["doc_id"].min(),
            )

    segments = docs_to_segments(
        documents(spark, [(i, "the same") for i in range(8000)])
    ).toArrow()
    (batch,) = occurrences._partition_occurrences(
        WholeTextSearch(), 0, 1, 8, iter(segments.to_batches())
    )
    assert (
        max(len(payload) for payload in batch["records"].to_pylist())
        < 1200 * WholeTextSearch().dtype.itemsize
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_input_and_column_name_collisions(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    extra_columns = ["version", "start", "spans", "mark", "anchor", "a.b"]
    text = generate_text(random.Random(0), 20)
    docs_df = documents(
        spark, [(1, text), (2, text)], "kept", "removed_spans", *extra_columns
    )
    first, second = remove(docs_df).orderBy("doc_id").collect()
    assert (
        first.kept
        and not second.kept
        and {second[name] for name in extra_columns} == {"theirs"}
    )
