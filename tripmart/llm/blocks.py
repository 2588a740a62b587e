"""Small contiguous blocks of whole texts for vectorized processing with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmart.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges

LANE_BYTES = 8

_SPAN_BATCH_SIZE = 1 << 15


class TextBlock(NamedTuple):
    """A slice of a batch's ``rows`` in a zero-padded buffer. Text i is ``padded[offsets[i]:offsets[i + 1]]``."""

    rows: slice
    padded: np.ndarray
    offsets: np.ndarray

    @property
    def data(self) -> np.ndarray:
        """The bytes of all texts, without the trailing padding."""
        return self.padded[: self.offsets[-1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def lanes(self, dtype: str = "<u8") -> np.ndarray:
        """Return an overlapping view that reads one ``dtype`` integer at each byte offset."""
        return np.ndarray(self.offsets[-1], dtype, self.padded, strides=(1,))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(len(self.offsets) - 1),
            np.diff(np.searchsorted(positions, self.offsets)),
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of True in ``mask``, splitting at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        data = self.data
        return self.runs((data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Spans must be non-empty."""
        if len(starts) > _SPAN_BATCH_SIZE:
            halves = zip(np.array_split(starts, 2), np.array_split(ends, 2))
            return np.concatenate([self.hashes(*half, seed) for half in halves])
        sizes = ends - starts
        lane_counts = -(-sizes // LANE_BYTES)
        lane_indices = concat_ranges(lane_counts)
        last_lanes = np.cumsum(lane_counts) - 1
        values = self.lanes()[
            np.repeat(starts, lane_counts) + LANE_BYTES * lane_indices
        ]
        values[last_lanes] <<= (-sizes % LANE_BYTES * 8).astype(np.uint64)
        values += (lane_indices + (seed << 32) + 1).view(np.uint64) * GOLDEN_RATIO_64
        return mix64(
            np.add.reduceat(mix64(values), last_lanes - lane_counts + 1)
            + sizes.astype(np.uint64)
        )

    def translated(self, table: np.ndarray) -> TextBlock:
        """Return a copy with each byte mapped through the lookup ``table``."""
        return self._replace(padded=table.take(self.padded))


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = 1 << 17, max_rows: int = 4096
) -> Iterator[TextBlock]:
    """Split a batch of non-null texts into blocks. A text larger than ``max_bytes`` gets its own block."""
    data, offsets = get_data_and_offsets(texts)
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        padded = np.concatenate(
            [data[offsets[start] : offsets[end]], np.zeros(LANE_BYTES, np.uint8)]
        )
        yield TextBlock(
            slice(start, end), padded, offsets[start : end + 1] - offsets[start]
        )
        start = end


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and the ``len(values) + 1`` offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    return (
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
