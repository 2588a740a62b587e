"""Tests for content-defined chunking against a byte-by-byte gear hash, and for containment of edited texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tripmart.llm.blocks import iter_text_blocks
from tripmart.llm.fingerprints import (
    GEAR_TABLE,
    chunk_fingerprint,
    containment,
    split_into_chunks,
)

RNG = random.Random(6)
TEXT = generate_text(RNG, 1500)
OTHER = generate_text(RNG, 1500)
LONG = generate_text(RNG, 60_000, "fr")


def reference_chunks(text, size=64):
    chunks, rolling_hash = [b""], 0
    for byte in (text or "").encode():
        chunks[-1] += bytes([byte])
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        threshold_scale = 0.5 if len(chunks[-1]) <= size else 2
        if (
            len(chunks[-1]) == 4 * size
            or len(chunks[-1]) >= size // 4
            and rolling_hash < threshold_scale * 2**16 / size
        ):
            chunks.append(b"")
            rolling_hash = 0
    return list(filter(None, chunks))


def compute_containments(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "part string, whole string")
    return [
        score
        for (score,) in pairs_df.select(
            containment(*map(chunk_fingerprint, pairs_df.columns))
        ).collect()
    ]


@pytest.mark.parametrize("size", [64, 512])
def test_chunks_match_reference_regardless_of_adjacent_texts(size):
    texts = [TEXT, *EDGE_CASE_TEXTS, LONG, OTHER]
    blocks = iter_text_blocks(pa.array([text or "" for text in texts]))
    actual = [chunks for block in blocks for chunks in split_into_chunks(block, size)]
    assert actual == [reference_chunks(text, size) for text in texts]
    chunk_sizes = np.array([len(chunk) for chunk in actual[-2]])
    assert (
        size < chunk_sizes.mean() < 1.5 * size
        and chunk_sizes.std() < 0.7 * chunk_sizes.mean()
    )


def test_containment_is_shared_fraction_of_distinct_chunk_bytes(spark):
    first_half = TEXT[: len(TEXT) // 2]
    pairs = [
        (TEXT, f"shifted {TEXT}"),
        (first_half, TEXT),
        (TEXT * 3, TEXT),
        (TEXT, first_half + OTHER),
        (TEXT, OTHER),
    ]
    pairs.append((LONG[-9000:], LONG))
    scores = compute_containments(spark, pairs)
    for (part, whole), score in zip(pairs, scores):
        part_chunks = set(reference_chunks(part))
        whole_chunks = set(reference_chunks(whole))
        assert score == pytest.approx(
            sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
        )
    assert scores == pytest.approx([1, 1, 1, 0.5, 0, 1], abs=0.06)


def test_edge_case_texts_contain_themselves_and_null_is_treated_as_empty(spark):
    assert set(
        compute_containments(
            spark, [(text, text) for text in EDGE_CASE_TEXTS] + [(None, "")]
        )
    ) == {1}
    assert set(compute_containments(spark, [("", "x"), ("x", None), ("x", "y")])) == {0}
    assert (
        spark.range(1)
        .select(containment(F.lit(None).cast("binary"), F.lit(b"")))
        .first()[0]
        == 1
    )


def test_identical_texts_have_identical_fingerprints(spark):
    docs_df = documents(
        spark, list(enumerate([TEXT, OTHER, TEXT, None, "", TEXT])), "fingerprint"
    )
    assert docs_df.select(chunk_fingerprint("text")).distinct().count() == 3
    assert documents(spark, []).select(chunk_fingerprint("text")).collect() == []
