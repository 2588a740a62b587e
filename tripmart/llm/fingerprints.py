"""Document fingerprinting based on content-defined chunking.

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an edit only shifts nearby
boundaries. A fingerprint is the set of a text's chunk digests, each weighted by its chunk length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName
from tripmart.llm.arrays import mix64
from tripmart.llm.blocks import TextBlock, iter_text_blocks
from tripmart.llm.documents import encode_utf8

GEAR_BITS = 16
GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)

_DIGEST_BYTES, _LENGTH_BYTES = 8, 2
_ENTRY_BYTES = _DIGEST_BYTES + _LENGTH_BYTES


def chunk_fingerprint(text: ColumnOrName, chunk_bytes: int = 64) -> Column:
    """Compute a binary fingerprint: one entry (8-byte digest, 2-byte length) per distinct chunk, in sorted order.

    ``chunk_bytes`` is the target chunk size, from 64 to 8192. Chunks are at most four times that size and,
    except for the last, at least a quarter of it. Texts are never truncated. Null and empty texts produce
    an empty fingerprint, and identical texts produce identical fingerprints.
    """
    if not 4 * GEAR_BITS <= chunk_bytes <= 8192:
        raise ValueError("Chunks must have from 64 to 8192 bytes.")

    @F.arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunked = (
            chunks
            for block in iter_text_blocks(texts)
            for chunks in split_into_chunks(block, chunk_bytes)
        )
        return pa.array(
            [
                b"".join(sorted(set(map(_encode_chunk_entry, chunks))))
                for chunks in chunked
            ],
            pa.binary(),
        )

    return compute_fingerprints(encode_utf8(text))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the fraction of chunk bytes in the ``query`` fingerprint that also appear in ``reference``.

    Null is treated as an empty fingerprint, which is contained only in another empty fingerprint.
    """

    @F.arrow_udf("double")
    def compute_containment(queries: pa.Array, references: pa.Array) -> pa.Array:
        pairs = zip(queries.fill_null(b""), references.fill_null(b""))
        return pa.array(
            [_containment(left.as_py(), right.as_py()) for left, right in pairs],
            pa.float64(),
        )

    return compute_containment(query, reference)


def split_into_chunks(block: TextBlock, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield the list of chunks for each text in the block.

    Uses normalized chunking: a boundary is four times less likely before ``chunk_bytes`` than after it.
    """
    hashes = GEAR_TABLE.take(block.data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    threshold = (1 << GEAR_BITS) // chunk_bytes
    find_strict = (hashes < threshold // 2).tobytes().find
    find_loose = (hashes < threshold * 2).tobytes().find

    data = block.data.tobytes()
    min_size = chunk_bytes // 4
    max_size = chunk_bytes * 4
    for start, text_end in pairwise(block.offsets.tolist()):
        chunks = []
        while start < text_end:
            target_end = start + chunk_bytes
            max_end = start + max_size
            end = (
                find_strict(1, start + min_size - 1, target_end) + 1
                or find_loose(1, target_end, max_end) + 1
                or max_end
            )
            chunks.append(data[start : min(end, text_end)])
            start = end
        yield chunks


def _encode_chunk_entry(chunk: bytes) -> bytes:
    return xxhash.xxh3_64_digest(chunk) + len(chunk).to_bytes(_LENGTH_BYTES)


def _containment(query: bytes, reference: bytes) -> float:
    if not query or not reference:
        return float(query == reference)
    query_entries, ref_entries = (
        np.frombuffer(fingerprint, f"S{_ENTRY_BYTES}")
        for fingerprint in (query, reference)
    )
    lengths = np.ndarray(
        len(query_entries), f">u{_LENGTH_BYTES}", query, _DIGEST_BYTES, (_ENTRY_BYTES,)
    )
    is_shared = (
        ref_entries.take(ref_entries.searchsorted(query_entries), mode="clip")
        == query_entries
    )
    return lengths[is_shared].sum() / lengths.sum()
