"""Merge byte spans, extract them as segments, and remove them from documents.

A segment is a row with ``doc_id``, ``version``, ``start`` (its byte offset in the document) and ``text`` (its bytes).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import factorize_keys, run_starts
from tripmart.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    key_columns,
    encode_utf8,
    with_struct_fields,
)
from tripmart.llm.exchange import shuffle_packed_records

MARKED_SPAN = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("mark", "i1"),
    ]
)

_SPANS_DDL = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ROW_BATCH_SIZE = 1024

Span = tuple[int, int]


def docs_to_segments(docs: DataFrame) -> DataFrame:
    """Convert each document with a non-null id and text to a single segment."""
    valid_df = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return valid_df.select(
        *key_columns(), F.lit(0).alias("start"), encode_utf8("text").alias("text")
    )


def extract_segments(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract one segment for each of a document's ``spans``."""

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch.slice(offset, _ROW_BATCH_SIZE)
                segment_texts = [
                    text[start:end]
                    for text, doc_spans in _iter_texts_with_spans(
                        chunk["text"], chunk["spans"]
                    )
                    for start, end in doc_spans
                ]
                doc_keys = chunk.select(DOCUMENT_KEY).take(
                    chunk["spans"].value_parent_indices()
                )
                segment_keys = doc_keys.append_column(
                    "start", chunk["spans"].flatten().field("start")
                )
                yield segment_keys.append_column(
                    "text", pa.array(segment_texts, pa.binary())
                )

    with_spans_df = (
        docs_to_segments(docs)
        .join(spans, list(DOCUMENT_KEY))
        .select(*DOCUMENT_KEY, "text", "spans")
    )
    return with_spans_df.mapInArrow(
        slice_texts, "doc_id bigint, version bigint, start int, text binary"
    )


def merge_packed_spans(packed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Merge overlapping or adjacent spans into one ``spans`` array per document and mark.

    ``packed_df`` must contain packed ``MARKED_SPAN`` records assigned to partitions by document.
    """

    def merge_partition(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        spans = np.concatenate(list(batches))
        # Put the group id in the upper 32 bits of each offset, so one running maximum merges spans within every group.
        group_keys = (
            factorize_keys(spans["doc_id"], spans["version"], spans["mark"]) << 32
        )
        order = np.argsort(group_keys + spans["start"])
        spans, group_keys = spans.take(order), group_keys[order]
        starts_new_span = np.ones(len(spans), bool)
        starts_new_span[1:] = (group_keys + spans["start"])[1:] > np.maximum.accumulate(
            group_keys + spans["end"]
        )[:-1]
        start_indices = np.flatnonzero(starts_new_span)
        bounds = [
            spans["start"][start_indices],
            np.maximum.reduceat(spans["end"], start_indices),
        ]
        group_offsets = run_starts(group_keys[start_indices])
        merged = pa.StructArray.from_arrays(bounds, ["start", "end"])
        span_lists = pa.ListArray.from_arrays(
            np.append(group_offsets, len(start_indices)), merged
        )
        yield pa.record_batch(
            {
                name: spans[name][start_indices[group_offsets]]
                for name in (*DOCUMENT_KEY, "mark")
            }
            | {"spans": span_lists}
        )

    schema = f"doc_id bigint, version bigint, mark tinyint, spans {_SPANS_DDL}"
    return shuffle_packed_records(
        packed_df, num_partitions, MARKED_SPAN, merge_partition, schema
    )


def remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Add ``kept``, the bytes left after removing a document's ``spans``, and the merged ``removed_spans``.

    If ``whole_characters`` is set, spans are expanded to UTF-8 character boundaries so no character is split.
    """

    @F.arrow_udf(f"kept binary, removed_spans {_SPANS_DDL}")
    def remove_from_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        removed_spans = []

        def iter_remaining_texts() -> Iterator[bytes]:
            for text, doc_spans in _iter_texts_with_spans(texts, span_lists):
                removed_spans.append(
                    _merge_spans(
                        _expand_to_char_boundaries(text, span) for span in doc_spans
                    )
                    if whole_characters
                    else _merge_spans(doc_spans)
                )
                gaps = pairwise([(0, 0), *removed_spans[-1], (len(text), len(text))])
                yield b"".join(text[end:start] for (_, end), (start, _) in gaps)

        remaining_texts = pa.array(iter_remaining_texts(), pa.binary(), size=len(texts))
        return pa.StructArray.from_arrays(
            [remaining_texts, pa.array(removed_spans, _SPANS_ARROW_TYPE)],
            ["kept", "removed_spans"],
        )

    with_spans_df = join_document_results(
        docs, spans.select(*DOCUMENT_KEY, F.col("spans").alias("removed_spans"))
    )
    return with_struct_fields(
        with_spans_df,
        remove_from_texts.asNondeterministic()(encode_utf8("text"), "removed_spans"),
    )


def _iter_texts_with_spans(
    texts: pa.Array, spans: pa.ListArray
) -> Iterator[tuple[bytes, list[Span]]]:
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    offsets = np.cumsum(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    for text, (lo, hi) in zip(texts, pairwise([0, *offsets])):
        yield text.as_py(), list(zip(starts[lo:hi], ends[lo:hi]))


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _expand_to_char_boundaries(text: bytes, span: Span) -> Span:
    def is_continuation_byte(offset: int) -> bool:
        return 0 < offset < len(text) and text[offset] & 0xC0 == 0x80

    start, end = span
    while is_continuation_byte(start):
        start -= 1
    while is_continuation_byte(end):
        end += 1
    return start, end
