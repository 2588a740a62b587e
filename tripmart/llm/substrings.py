"""Word n-gram deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences take every value modulo a period.
For any offset between two copies of a passage, each period contains a word that is at a cover position
in both. It is therefore enough to compare short anchors at cover positions across the corpus, and to
expand only the anchors shared by multiple documents into their full surrounding windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    group_maximum,
    group_minimum,
    factorize_keys,
    hashes_at,
    window_hashes,
)
from tripmart.llm.blocks import TextBlock
from tripmart.llm.occurrences import DuplicateSearch, run_search
from tripmart.llm.resources import releasing_shuffles
from tripmart.llm.spans import remove_spans, extract_segments, docs_to_segments
from tripmart.runtime import temporarily

# Periods of the form q * q + q + 1, which have covers of only q + 1 residues.
_PERIODS = (1, 3, 7, 13, 21, 31)
_WORDS_PER_BYTE = 1 / 6


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, passes: int = 1
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller doc_id.

    Adds or overwrites ``kept`` (the remaining text with its original whitespace) and ``removed_spans``
    (byte offsets). Words are split on ASCII whitespace and compared by 128-bit hashes, without normalization.
    Windows are matched against the original input. ``docs`` is scanned several times, so it should be a
    stored table. Increasing ``passes`` reduces peak shuffle storage.

    All rows are returned. Null text is treated as empty, and texts are never truncated. Rows with the
    same id are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    period = max(period for period in _PERIODS if 2 * period <= window_words + 1)
    anchor_marker = _SharedAnchorMarker(window_words, period, difference_cover(period))
    with releasing_shuffles(docs.sparkSession):
        candidate_spans = run_search(docs_to_segments(docs), anchor_marker, passes)
        with temporarily(extract_segments(docs, candidate_spans)) as candidate_segments:
            duplicate_spans = run_search(
                candidate_segments, _RepeatedWindowMarker(window_words), passes
            )
    return remove_spans(docs, duplicate_spans).withColumn(
        "kept", F.col("kept").cast("string")
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences take every value modulo ``period``."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _SharedAnchorMarker(DuplicateSearch):
    """Marks the windows around each anchor that occurs in multiple documents."""

    window_words: int
    period: int
    cover: tuple[int, ...]

    keys = ("anchor",)

    @property
    def density(self) -> float:
        return _WORDS_PER_BYTE * len(self.cover) / self.period

    def scan(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        starts, ends = block.words()
        positions, remaining = _word_counts(block, starts)
        anchor_words = self.window_words - self.period + 1
        anchor_indices = np.flatnonzero(
            np.isin(positions % self.period, self.cover) & (remaining >= anchor_words)
        )
        first_words = anchor_indices - np.minimum(
            positions[anchor_indices], self.period - 1
        )
        last_words = (
            anchor_indices
            + np.minimum(remaining[anchor_indices], self.window_words)
            - 1
        )
        return (
            starts[first_words],
            ends[last_words],
            hashes_at(block.hashes(starts, ends), anchor_indices, anchor_words),
        )

    def compare(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        anchor_ids = factorize_keys(occurrences["anchor"])
        doc_ids = occurrences["doc_id"]
        min_doc_ids = group_minimum(anchor_ids, doc_ids)
        max_doc_ids = group_maximum(anchor_ids, doc_ids)
        return min_doc_ids != max_doc_ids, (doc_ids == min_doc_ids) | (
            doc_ids == max_doc_ids
        )


@dataclass(frozen=True)
class _RepeatedWindowMarker(DuplicateSearch):
    """Marks each window that also occurs in an earlier document."""

    window_words: int

    keys = ("upper_hash", "lower_hash")
    density = _WORDS_PER_BYTE

    def scan(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        starts, ends = block.words()
        _, remaining = _word_counts(block, starts)
        indices = np.flatnonzero(remaining >= self.window_words)
        hash_halves = (
            window_hashes(block.hashes(starts, ends, seed), self.window_words)[indices]
            for seed in (1, 2)
        )
        return starts[indices], ends[indices + self.window_words - 1], *hash_halves

    def compare(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_ids = occurrences["doc_id"]
        is_duplicate = doc_ids > group_minimum(
            factorize_keys(occurrences["upper_hash"], occurrences["lower_hash"]),
            doc_ids,
        )
        return is_duplicate, ~is_duplicate


def _word_counts(block: TextBlock, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's zero-based position in its text and the number of words remaining, including itself."""
    word_offsets = np.searchsorted(starts, block.offsets)
    text_indices = block.owners(starts)
    word_indices = np.arange(len(starts))
    return (
        word_indices - word_offsets[text_indices],
        word_offsets[text_indices + 1] - word_indices,
    )
