"""Byte-level substring deduplication using distributed prefix doubling to rank suffixes.

Emitting one row per byte per round would shuffle a hundred times the corpus size. As is usual for
suffix arrays of repetitive collections, the texts are first parsed into a dictionary of overlapping
phrases, and only the dictionary's suffixes are ranked:

1. The *anchor* (minimizer) of a suffix is the minimum k-gram hash in its first ``min_bytes`` bytes.
   Suffixes that share this prefix share an anchor, so each anchor's bucket can be ranked independently.
2. Consecutive suffixes with the same anchor form a *phrase*. Identical phrases are deduplicated into one
   dictionary entry, whose *owner* is the first document that contains it.
3. If a bucket has only one entry, its suffixes are already unique. For the remaining entries, Spark
   sorts rank pairs at increasing offsets and re-ranks them until a suffix is unique or its rank
   covers ``min_bytes`` bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import explode_rows
from tripmart.llm.arrays import (
    group_maximum,
    group_minimum,
    factorize_keys,
    mix64,
    concat_ranges,
    window_hashes,
    sliding_window_min,
)
from tripmart.llm.blocks import LANE_BYTES, TextBlock, to_binary_array, iter_text_blocks
from tripmart.llm.documents import DOCUMENT_KEY
from tripmart.llm.exchange import estimate_num_partitions
from tripmart.llm.occurrences import DuplicateSearch, run_search
from tripmart.llm.resources import releasing_shuffles
from tripmart.llm.spans import remove_spans, extract_segments, docs_to_segments
from tripmart.runtime import materialize, temporarily

# Phrase marks: a duplicate of a phrase in an earlier document, or an entry that shares its bucket with others.
_COPY, _CONTESTED = 1, 2
_SORT_BYTES_PER_PHRASE = 1000


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    seed_bytes: int = 16,
    max_bucket: int = 2000,
    passes: int = 2,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller doc_id.

    Adds or overwrites ``kept`` (the remaining UTF-8 bytes) and ``removed_spans`` (the maximal removed ranges).
    Substrings are matched against the original input. With ``whole_characters``, spans are aligned to
    character boundaries so that ``kept`` is valid UTF-8.

    The other parameters only affect performance. Substrings of up to ``seed_bytes`` serve as their own ranks.
    Buckets with more than ``max_bucket`` phrases are split. Increasing ``passes`` reduces peak shuffle storage.

    All rows are returned. Null text is treated as empty, and texts are never truncated. Rows with the
    same id are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if min_bytes < 2 or seed_bytes < 1:
        raise ValueError("A match needs at least two bytes, and a seed at least one.")
    parser = _PhraseParser(min_bytes)
    with releasing_shuffles(docs.sparkSession):
        marked_spans = run_search(docs_to_segments(docs), parser, passes)
        duplicate_spans, candidate_spans = (
            marked_spans.filter(F.col("mark") == mark) for mark in (_COPY, _CONTESTED)
        )
        # Materialize the segments first: two Python operators in one task would each hold their own worker.
        with temporarily(extract_segments(docs, candidate_spans)) as segments:
            phrases = materialize(parser.of_stretches(segments))
        matched_spans = _find_repeated_spans(
            _split_skewed_buckets(phrases, min_bytes, max_bucket), min_bytes, seed_bytes
        )
        all_spans = duplicate_spans.drop("mark").unionByName(matched_spans)
        spans = materialize(
            all_spans.groupBy(*DOCUMENT_KEY).agg(
                F.flatten(F.collect_set("spans")).alias("spans")
            )
        )
    return remove_spans(docs, spans, whole_characters)


def rank_pairs(entries: DataFrame, min_bytes: int, seed_bytes: int) -> DataFrame:
    """Run prefix doubling on dictionary entries with ``anchor``, ``entry`` (id), ``phrase`` and ``owner`` columns.

    Returns the ``position`` and the ``left`` and ``right`` ranks of each suffix that was not pruned as unique.
    Within a bucket, rank pairs are equal if and only if the first ``min_bytes`` bytes are equal.
    """
    prefix_lengths = [math.ceil(min_bytes / 2), min_bytes]
    while prefix_lengths[0] > seed_bytes:
        prefix_lengths.insert(0, math.ceil(prefix_lengths[0] / 2))
    offsets = [longer - shorter for shorter, longer in pairwise(prefix_lengths)]

    entry_columns = ("anchor", "entry", "owner", "suffixes")
    position = F.col("position")
    phrase_length = F.length("phrase")
    pairs = (
        entries.withColumn("suffixes", phrase_length - min_bytes + 1)
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(0), phrase_length - prefix_lengths[1])),
        )
        .filter(_is_needed(offsets[1:]))
        .select(
            *entry_columns,
            "position",
            F.substring("phrase", position + 1, prefix_lengths[0]).alias("left"),
            F.substring("phrase", position + 1 + offsets[0], prefix_lengths[0]).alias(
                "right"
            ),
        )
    )
    rank_window = Window.partitionBy("anchor").orderBy("left", "right")
    for round_number, offset in enumerate(offsets[1:], 2):
        # A pair is unique if its rank equals the running count, which includes ties.
        rank_bounds = [
            F.rank().over(rank_window).alias("rank"),
            F.count("*").over(rank_window).alias("last_place"),
        ]
        tied_suffixes = pairs.select(*entry_columns, "position", *rank_bounds).filter(
            "rank < last_place"
        )
        rank = F.col("rank")
        null_rank = F.lit(None).cast("int")
        partial_pairs = explode_rows(
            {"position": position, "left": rank, "right": null_rank},
            {"position": position - offset, "left": null_rank, "right": rank},
        )
        pairs = (
            tied_suffixes.select(*entry_columns, partial_pairs)
            .filter(_is_needed(offsets[round_number:]))
            .groupBy(*entry_columns, "position")
            .agg(F.max("left").alias("left"), F.max("right").alias("right"))
            .dropna()
        )
    return pairs


def _is_needed(offsets: Sequence[int]) -> Column:
    """Check whether the rounds at ``offsets`` propagate the rank at ``position`` to one of the phrase's suffixes."""
    shifts = reduce(
        lambda acc, offset: acc | {shift + offset for shift in acc}, offsets, {0}
    )
    return reduce(
        or_,
        (
            F.col("position").between(shift, F.col("suffixes") + shift - 1)
            for shift in sorted(shifts)
        ),
    )


def _find_repeated_spans(
    phrases: DataFrame, min_bytes: int, seed_bytes: int
) -> DataFrame:
    """Return the part of each phrase found in earlier documents. Its suffixes overlap, so this is a single span."""
    entry_keys = ["anchor", "entry"]
    phrases = phrases.withColumn("entry", F.xxhash64("phrase"))
    entries = materialize(
        phrases.groupBy(*entry_keys, "phrase").agg(F.min("doc_id").alias("owner"))
    )
    num_partitions = estimate_num_partitions(
        phrases.sparkSession, entries.count() * _SORT_BYTES_PER_PHRASE
    )

    # Segments also include the phrases between candidates. Skip single-owner buckets, which need no ranking.
    bucket_window = Window.partitionBy("anchor")
    has_multiple_owners = F.min("owner").over(bucket_window) < F.max("owner").over(
        bucket_window
    )
    candidates = (
        entries.repartition(num_partitions, "anchor")
        .withColumn("has_rivals", has_multiple_owners)
        .filter("has_rivals")
    )
    match_bounds = (
        rank_pairs(candidates, min_bytes, seed_bytes)
        .withColumn(
            "first_owner",
            F.min("owner").over(Window.partitionBy("anchor", "left", "right")),
        )
        .filter("first_owner < owner")
        .groupBy(*entry_keys)
        .agg(
            F.min("position").alias("skipped"),
            (F.max("position") + min_bytes).alias("reached"),
        )
    )
    entries_with_bounds = entries.drop("phrase").join(
        materialize(match_bounds), entry_keys, "left"
    )
    is_duplicate = F.col("doc_id") > F.col("owner")
    start = F.col("start")
    span = F.struct(
        (start + F.when(is_duplicate, 0).otherwise(F.col("skipped"))).alias("start"),
        (start + F.when(is_duplicate, F.col("size")).otherwise(F.col("reached"))).alias(
            "end"
        ),
    )
    return (
        phrases.select(
            *DOCUMENT_KEY, *entry_keys, "start", F.length("phrase").alias("size")
        )
        .join(materialize(entries_with_bounds), entry_keys)
        .filter(is_duplicate | F.col("reached").isNotNull())
        .select(*DOCUMENT_KEY, F.array(span).alias("spans"))
    )


def _split_skewed_buckets(
    phrases: DataFrame, min_bytes: int, max_bucket: int
) -> DataFrame:
    """Split skewed buckets at the edges of very common passages: each suffix becomes a phrase with a new anchor."""
    skewed_buckets = materialize(
        phrases.groupBy("anchor").count().filter(F.col("count") > max_bucket)
    )
    suffix_positions = F.when(
        F.col("count").isNotNull(), F.sequence(F.lit(0), F.length("phrase") - min_bytes)
    )
    prefix = F.substring("phrase", F.col("position") + 1, min_bytes)
    return (
        phrases.join(skewed_buckets, "anchor", "left")
        .withColumn("position", F.explode_outer(suffix_positions))
        .select(
            *DOCUMENT_KEY,
            (F.col("start") + F.coalesce("position", F.lit(0))).alias("start"),
            F.when(F.col("position").isNull(), F.col("anchor"))
            .otherwise(F.xxhash64(prefix))
            .alias("anchor"),
            F.coalesce(prefix, "phrase").alias("phrase"),
        )
    )


@dataclass(frozen=True)
class _PhraseParser(DuplicateSearch):
    """Parses texts into phrases, marking duplicates and the entries that need ranking."""

    min_bytes: int

    keys = ("anchor", "digest")

    @property
    def choices(self) -> int:
        """The number of candidate k-grams per anchor, which is also the maximum number of suffixes per phrase."""
        return self.min_bytes * 2 // 5 + 1

    @property
    def density(self) -> float:
        return 2 / (self.choices + 1)

    def scan(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        starts, ends, anchors = self._parse(block)
        return starts, ends, anchors, block.hashes(starts, ends)

    def compare(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = factorize_keys(occurrences["anchor"])
        digests = occurrences["digest"]
        doc_ids = occurrences["doc_id"]
        is_duplicate = doc_ids > group_minimum(
            factorize_keys(buckets, digests), doc_ids
        )
        min_digests = group_minimum(buckets, digests)
        max_digests = group_maximum(buckets, digests)
        marks = np.select(
            [is_duplicate, min_digests != max_digests], [_COPY, _CONTESTED]
        )
        return marks, ~is_duplicate & (
            (digests == min_digests) | (digests == max_digests)
        )

    def of_stretches(self, segments: DataFrame) -> DataFrame:
        """Parse segments into one row per ``phrase``, with its ``anchor`` and ``start`` offset in the document."""

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in iter_text_blocks(batch["text"]):
                    starts, ends, anchors = self._parse(block)
                    text_indices = block.owners(starts)
                    lengths = ends - starts
                    source_rows = batch.select([*DOCUMENT_KEY, "start"]).take(
                        text_indices + block.rows.start
                    )
                    data = block.data[
                        np.repeat(starts, lengths) + concat_ranges(lengths)
                    ]
                    columns = {
                        "start": (
                            source_rows["start"].to_numpy()
                            + starts
                            - block.offsets[text_indices]
                        ).astype(np.int32),
                        "anchor": anchors.view(np.int64),
                        "phrase": to_binary_array(
                            data, np.append(0, np.cumsum(lengths))
                        ),
                    }
                    yield pa.record_batch(
                        {name: source_rows[name] for name in DOCUMENT_KEY} | columns
                    )

        return segments.mapInArrow(
            parse_batches,
            "doc_id bigint, version bigint, start int, anchor bigint, phrase binary",
        )

    def _parse(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and anchor of each phrase."""
        anchor_bytes = self.min_bytes - self.choices + 1
        units, unit_bytes = (
            (block.lanes(), LANE_BYTES)
            if anchor_bytes >= LANE_BYTES
            else (block.data, 1)
        )
        anchors = sliding_window_min(
            window_hashes(mix64(units), anchor_bytes, unit_bytes), self.choices
        )

        is_run_start = np.ones(len(anchors), bool)
        is_run_start[1:] = anchors[1:] != anchors[:-1]
        is_run_start[block.offsets[block.offsets < len(anchors)]] = True
        run_starts = np.flatnonzero(is_run_start)
        text_ends = block.offsets[block.owners(run_starts) + 1]
        run_ends = np.minimum(
            np.append(run_starts, len(anchors))[1:], text_ends - self.min_bytes + 1
        )

        # Periodic text produces long runs of the same anchor, which are split into multiple phrases.
        phrase_counts = np.maximum(-((run_starts - run_ends) // self.choices), 0)
        starts = (
            np.repeat(run_starts, phrase_counts)
            + concat_ranges(phrase_counts) * self.choices
        )
        return (
            starts,
            np.minimum(starts + self.choices, np.repeat(run_ends, phrase_counts))
            + self.min_bytes
            - 1,
            anchors[starts],
        )
