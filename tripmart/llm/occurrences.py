"""Group occurrences of identical strings and mark each one by comparing it with the rest of its group.

Both passage operators are built on these searches. A string may occur in every document, so to limit skew
each task compares its occurrences map-side first and shuffles only the few unresolved ones by key.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import files
from tripmart.llm.arrays import factorize_keys, mix64
from tripmart.llm.blocks import TextBlock, iter_text_blocks
from tripmart.llm.exchange import (
    PACKED_SCHEMA,
    shuffle_packed_records,
    pack_by_partition,
    estimate_num_partitions,
)
from tripmart.llm.spans import MARKED_SPAN, merge_packed_spans
from tripmart.runtime import materialize, get_checkpoint_dir

_COMPARISON_BATCH_SIZE = 1 << 18
_RECORDS_HELD = 1 << 21


class DuplicateSearch(ABC):
    """Base class that defines which substrings to check for duplicates and how to mark their occurrences."""

    # Field names of an occurrence's 64-bit hashes. The first is the shuffle key.
    keys: tuple[str, ...]

    @property
    @abstractmethod
    def density(self) -> float:
        """Expected number of occurrences per byte of text, used to size the shuffle."""

    @abstractmethod
    def scan(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        """Return the start offsets (ascending), end offsets and keys of the occurrences in a block."""

    @abstractmethod
    def compare(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's mark (0 for none) and a mask of those that need further comparison by key."""

    @property
    def dtype(self) -> np.dtype:
        """Structured dtype of an occurrence record."""
        return np.dtype([*((key, "<u8") for key in self.keys), *MARKED_SPAN.descr])


def run_search(
    segments: DataFrame, search: DuplicateSearch, passes: int = 1
) -> DataFrame:
    """Search text ``segments`` and return the merged ``spans`` for each document and ``mark``.

    Each of the ``passes`` scans all the text but shuffles only a subset of the keys. This reduces peak
    shuffle storage without changing the result.
    """
    spark = segments.sparkSession
    text_bytes = segments.agg(F.sum(F.length("text"))).first()[0] or 0
    partitions = estimate_num_partitions(
        spark, text_bytes * search.density * search.dtype.itemsize / passes
    )
    span_partitions = estimate_num_partitions(
        spark, text_bytes * search.density * MARKED_SPAN.itemsize
    )

    with files.work_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        for pass_index in range(passes):
            packed = segments.mapInArrow(
                partial(_partition_occurrences, search, pass_index, passes, partitions),
                PACKED_SCHEMA,
            )
            marked = shuffle_packed_records(
                packed,
                partitions,
                search.dtype,
                partial(_reduce_occurrences, search, span_partitions),
                PACKED_SCHEMA,
            )
            marked.write.mode("append").option("parquet.block.size", 1 << 24).parquet(
                temp_dir
            )
        return materialize(
            merge_packed_spans(
                spark.read.schema(PACKED_SCHEMA).parquet(temp_dir), span_partitions
            )
        )


def _partition_occurrences(
    search: DuplicateSearch,
    share: int,
    passes: int,
    partitions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition unresolved occurrences by key and distribute resolved ones evenly."""
    scanned = (records for batch in batches for records in _scan(search, batch))
    pass_records = (
        records.compress(records[search.keys[0]] % passes == share)
        for records in scanned
    )
    for records in _rebatch_arrays(pass_records, _COMPARISON_BATCH_SIZE):
        marks, is_unresolved = search.compare(records)
        records["mark"] = np.where(is_unresolved, 0, marks)
        location_keys = mix64(records["doc_id"]) + records["start"].astype(np.uint64)
        yield pack_by_partition(
            records,
            np.where(is_unresolved, records[search.keys[0]], location_keys),
            partitions,
        )


def _reduce_occurrences(
    search: DuplicateSearch, partitions: int, arrivals: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Mark a partition's occurrences and partition the resulting spans by document.

    The buffer of unresolved records is compacted whenever it doubles in size.
    """

    def pack_marked_spans(records: np.ndarray) -> pa.RecordBatch:
        spans = records.compress(records["mark"] > 0)[list(MARKED_SPAN.names)].astype(
            MARKED_SPAN
        )
        return pack_by_partition(spans, spans["doc_id"] ^ spans["version"], partitions)

    buffer, buffer_limit = [], _RECORDS_HELD
    for incoming in arrivals:
        yield pack_marked_spans(incoming)
        buffer.append(incoming.compress(incoming["mark"] == 0))
        if sum(map(len, buffer)) > buffer_limit:
            pending = _concatenate(buffer)
            marks, is_unresolved = search.compare(pending)
            pending["mark"] = np.where(is_unresolved, 0, marks)
            yield pack_marked_spans(pending)
            buffer = [pending.compress(is_unresolved)]
            buffer_limit = max(buffer_limit, 2 * len(buffer[0]))
    pending = _concatenate(buffer)
    buffer.clear()
    pending["mark"], _ = search.compare(pending)
    yield pack_marked_spans(pending)


def _scan(search: DuplicateSearch, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the occurrences in a batch of text segments, block by block. Duplicate rows are scanned once."""
    key_names = ("doc_id", "version", "start")
    _, unique_indices = np.unique(
        factorize_keys(*(batch[name].to_numpy() for name in key_names)),
        return_index=True,
    )
    if len(unique_indices) < len(batch):
        batch = batch.take(unique_indices)
    doc_ids, versions, segment_starts = (batch[name].to_numpy() for name in key_names)
    for block in iter_text_blocks(batch["text"]):
        starts, ends, *keys = search.scan(block)
        block_rows = block.owners(starts)
        rows = block_rows + block.rows.start
        shift = segment_starts[rows] - block.offsets[block_rows]
        records = np.empty(len(starts), search.dtype)
        fields = (*keys, doc_ids[rows], versions[rows], starts + shift, ends + shift, 0)
        for name, values in zip(records.dtype.names, fields, strict=True):
            records[name] = values
        yield records


def _rebatch_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= size:
            yield _concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield _concatenate(buffer)


def _concatenate(records: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is several times faster than copying field by field."""
    return np.concatenate([part.view(np.uint8) for part in records]).view(
        records[0].dtype
    )
