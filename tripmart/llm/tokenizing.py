"""SentencePiece encoding and decoding, with the tokenizers library as the backend.

Each task tokenizes distinct words once, in multithreaded batches, and assembles its documents from the
cached results. This also makes it cheap enough to verify every word against the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmart.functions.columns import ColumnOrName
from tripmart.llm.blocks import TextBlock, to_binary_array, iter_text_blocks
from tripmart.llm.documents import encode_utf8, with_struct_fields
from tripmart.llm.piece_model import SPACE_MARKER, PieceModel
from tripmart.llm.resources import release_memory

_BLOCK_BYTES = 1_500_000
_REMEMBERED_WORDS = 400_000
_REMEMBERED_BYTES = 16 << 20
_WORDS_PER_CALL = 5000
_ENCODED_ARROW_TYPE = pa.struct(
    {"token_ids": pa.list_(pa.int32()), "parity": pa.bool_(), "round_trip": pa.bool_()}
)
_UNDECODABLE = re.compile("[\udc80-\udcff]")


def read_model(path: str | Path) -> bytes:
    """Read and validate a model file. The returned bytes are shipped to the executors with the job."""
    return PieceModel.parse(Path(path).read_bytes()).source


def encode_documents(
    docs: DataFrame, model: bytes, num_threads: int = 2, verify: bool = True
) -> DataFrame:
    """Tokenize documents, adding or overwriting ``token_ids``, ``parity`` and ``round_trip``.

    Token ids always come from the backend. ``parity`` is true if the sentencepiece library normalizes the
    text and segments every word identically. If ``verify`` is false, the check is skipped and ``parity`` is null.
    ``round_trip`` is true if the ids decode to exactly the input text, which normalization can prevent.

    Rows are encoded independently and never truncated. Null and empty texts have no tokens, and control piece
    names are treated as plain text. A Python worker's thread count is fixed by the first ``num_threads`` it uses.
    """

    @F.arrow_udf("token_ids array<int>, parity boolean, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(num_threads)
        )
        encoder = _Encoder(PieceModel.parse(model), num_threads, verify)
        for texts in batches:
            for block in iter_text_blocks(texts, _BLOCK_BYTES):
                yield encoder.encode(texts[block.rows])
                release_memory()
        del encoder
        release_memory()

    return with_struct_fields(docs, encode.asNondeterministic()(encode_utf8("text")))


def decode_tokens(token_ids: ColumnOrName, model: bytes) -> Column:
    """Decode an array of token ids to text.

    Null input returns null. Null and out-of-range ids decode to the unknown piece, control pieces are
    omitted, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(PieceModel.parse(model))
        for ids in batches:
            yield pa.array(
                [
                    raw and _decode_utf8_lossy(raw)
                    for raw in decoder.decode(ids).to_pylist()
                ],
                pa.string(),
            )

    return decode(token_ids)


def _decode_utf8_lossy(raw: bytes) -> str:
    return _UNDECODABLE.sub(
        "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
    )


class _Decoder:
    """Concatenates the surface forms of token ids, stripping the leading space added during encoding."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        strip_leading_space = model.adds_prefix or model.trims_spaces
        strip_mask = [
            strip_leading_space and piece.text.startswith(SPACE_MARKER)
            for piece in model.pieces
        ]
        initial_surfaces = [
            surface[1:] if should_strip else surface
            for surface, should_strip in zip(surfaces, strip_mask)
        ]
        self._size = len(surfaces)
        # Lookup table: mid-text surface forms, then start-of-text forms, each followed by an entry for invalid ids.
        self._surfaces = pa.array(
            [
                *surfaces,
                model.unknown_surface,
                *initial_surfaces,
                model.unknown_surface,
            ],
            pa.binary(),
        )
        self._opens_text = np.array(
            [*map(bool, initial_surfaces if model.trims_spaces else surfaces), True]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._size)
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        nonempty_counts = np.append(
            np.int32(0), np.cumsum(self._opens_text[ids], dtype=np.int32)
        )
        ids[
            nonempty_counts[:-1] == np.repeat(nonempty_counts[offsets[:-1]], lengths)
        ] += (self._size + 1)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._surfaces.take(ids), mask=token_ids.is_null()
            ),
            b"",
        )


class _Verifier:
    """Verifies normalization and segmentation against the sentencepiece library."""

    def __init__(self, model: PieceModel, num_threads: int) -> None:
        self._normalize = SentencePieceProcessor(model_proto=model.source).normalize
        self._segment = SentencePieceProcessor(
            model_proto=model.without_normalization(), num_threads=num_threads
        ).encode

    def normalizes_alike(
        self, texts: pa.BinaryArray, normalized: pa.StringArray
    ) -> np.ndarray:
        escaped_texts = (
            text.as_py().replace(b" ", SPACE_MARKER.encode())
            for text in normalized.cast(pa.binary())
        )
        return np.fromiter(
            (
                (self._normalize(text.as_py()) or b"") == actual
                for text, actual in zip(texts, escaped_texts)
            ),
            bool,
        )

    def segments_alike(
        self, words: Sequence[str], token_ids: Sequence[list[int]]
    ) -> np.ndarray:
        return np.fromiter(
            (
                expected == actual
                for expected, actual in zip(self._segment(words), token_ids)
            ),
            bool,
        )


class _Encoder:
    """Encodes blocks of texts using a bounded cache of token ids per word."""

    def __init__(self, model: PieceModel, num_threads: int, verify: bool) -> None:
        self._normalize = model.normalizer()
        self._segmenter = model.segmenter()
        self._decoder = _Decoder(model)
        self._splits_words = model.keeps_words_apart
        self._verifier = _Verifier(model, num_threads) if verify else None
        self._forget()

    def encode(self, texts: pa.BinaryArray) -> pa.StructArray:
        normalized = pa.array(
            [
                self._normalize(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
        )
        (block,) = iter_text_blocks(normalized, normalized.nbytes, len(normalized))
        starts = self._word_starts(block)
        cache_indices = self._look_up(
            to_binary_array(block.data, np.append(starts, len(block.data)))
        )

        word_offsets = np.searchsorted(starts, block.offsets)
        ids_by_word = self._ids.take(cache_indices)
        token_ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )
        parity = pa.nulls(len(texts), pa.bool_())
        if self._verifier:
            mismatch_counts = np.diff(
                np.append(0, np.cumsum(self._disputed[cache_indices]))[word_offsets]
            )
            parity = (mismatch_counts == 0) & self._verifier.normalizes_alike(
                texts, normalized
            )
        round_trip = pc.equal(self._decoder.decode(token_ids), texts)
        return pa.StructArray.from_arrays(
            [token_ids, parity, round_trip], type=_ENCODED_ARROW_TYPE
        )

    def _word_starts(self, block: TextBlock) -> np.ndarray:
        """Return the start offset of each word, counting leading spaces as part of the word."""
        is_word_start = np.zeros(len(block.data) + 1, bool)
        if self._splits_words:
            is_space = block.data == ord(" ")
            is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[block.offsets] = True
        return np.flatnonzero(is_word_start[:-1])

    def _look_up(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any missing words."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _REMEMBERED_BYTES
        ):
            self._forget()
        num_cached = len(self._words)
        dictionary_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dictionary_array.dictionary
        new_words = pc.replace_substring(
            self._words[num_cached:].cast(pa.string()), " ", SPACE_MARKER
        )
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            self._learn(
                new_words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
        return dictionary_array.indices.to_numpy()[num_cached:]

    def _learn(self, words: Sequence[str]) -> None:
        token_ids = [
            encoding.ids
            for encoding in self._segmenter.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        offsets = np.cumsum([0, *map(len, token_ids)])
        id_array = pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(token_ids), np.int32)
        )
        self._ids = pa.concat_arrays([self._ids, id_array])
        if self._verifier:
            self._disputed = np.append(
                self._disputed, ~self._verifier.segments_alike(words, token_ids)
            )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
        self._disputed = np.empty(0, bool)
