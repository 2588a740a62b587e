"""Reading a SentencePiece model file, and rebuilding its segmenter in the tokenizers library."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values of the published schema, sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

# Protobuf wire types, and the sizes in bytes of the two fixed-width types.
_VARINT, _LENGTH_PREFIXED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int

    @classmethod
    def parse(cls, message: bytes) -> Piece:
        """Parse a piece from its protobuf message."""
        fields = dict(_fields(message))
        (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
        return cls(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed for encoding and decoding. ``source`` holds the serialized model."""

    source: bytes
    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, source: bytes) -> PieceModel:
        """Parse a unigram or BPE model from its protobuf message."""
        fields = list(_fields(source))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        algorithm = trainer.get(_MODEL_TYPE, UNIGRAM)
        marks_word_starts = normalizer.get(
            _ESCAPE_WHITESPACES, True
        ) and not trainer.get(_WHITESPACE_AS_SUFFIX)
        if algorithm not in (UNIGRAM, BPE) or not marks_word_starts:
            raise ValueError(
                "Only unigram and BPE models that mark the starts of words are supported."
            )
        return cls(
            source,
            tuple(
                Piece.parse(value)
                for field_number, value in fields
                if field_number == _PIECES
            ),
            algorithm,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            adds_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            trims_spaces=bool(normalizer.get(_REMOVE_EXTRA_WHITESPACES, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece crosses a word boundary, so words can be tokenized independently."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def normalizer(self) -> Callable[[str], str]:
        """Return a function that applies the model's character map, whitespace rule and dummy prefix.

        Spaces in its output are not yet replaced with ``SPACE_MARKER``.
        """
        map_characters = (
            normalizers.Precompiled(self.character_map).normalize_str
            if self.character_map
            else str
        )
        prefix = " " * self.adds_prefix

        def normalize(text: str) -> str:
            text = map_characters(text)
            if self.trims_spaces:
                text = re.sub(" {2,}", " ", text).lstrip(" ").rstrip(" " + SPACE_MARKER)
            return text and prefix + text.replace(SPACE_MARKER, " ")

        return normalize

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for this model. It expects normalized text with spaces replaced by ``SPACE_MARKER``."""
        # The input has no spaces, so a leading space stops unknown, control and unused pieces from matching it.
        tokens = [
            f" {text}" if kind in (UNKNOWN, CONTROL, UNUSED) else text
            for text, _, kind in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        if self.algorithm == UNIGRAM:
            token_scores = [
                (token, piece.score) for token, piece in zip(tokens, self.pieces)
            ]
            model = models.Unigram(token_scores, unk_id, self.byte_fallback)
        else:
            vocab = {token: token_id for token_id, token in enumerate(tokens)}
            fallback_options = {
                "unk_token": tokens[unk_id],
                "fuse_unk": True,
                "byte_fallback": self.byte_fallback,
            }
            # Disable the library's word cache: it outlives the model and would leak worker memory with every task.
            model = models.BPE(
                vocab, self._merges(), cache_capacity=0, **fallback_options
            )
        tokenizer = Tokenizer(model)
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Byte pieces cannot be renamed, so split literal text like "<0x41>" after the "<" to prevent a match.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        tokenizer.add_tokens(
            [
                AddedToken(piece.text)
                for piece in self.pieces
                if piece.kind == USER_DEFINED
            ]
        )
        return tokenizer

    def without_normalization(self) -> bytes:
        """Return the serialized model with normalization disabled and segmentation unchanged.

        Appending a normalizer spec is enough, because later protobuf fields override earlier ones.
        """
        empty_map = [_CHARACTER_MAP << 3 | _LENGTH_PREFIXED, 0]
        spec = [
            *empty_map,
            _ADD_DUMMY_PREFIX << 3 | _VARINT,
            False,
            _REMOVE_EXTRA_WHITESPACES << 3 | _VARINT,
            False,
        ]
        return self.source + bytes(
            [_NORMALIZER_SPEC << 3 | _LENGTH_PREFIXED, len(spec), *spec]
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each token, indexed by token id."""
        overrides = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else overrides.get(kind, text.replace(SPACE_MARKER, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merge pairs, sorted by descending score of the merged piece.

        Ties put longer left pieces first, which mimics SentencePiece's left-to-right merge order.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        splits = [(text[:i], text[i:]) for text in scores for i in range(1, len(text))]
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(
            merges, key=lambda merge: (-scores["".join(merge)], -len(merge[0]))
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                (_FIXED_WIRE_TYPE_SIZES[wire_type], offset)
                if wire_type in _FIXED_WIRE_TYPE_SIZES
                else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        if offset > len(message) or wire_type not in (
            _VARINT,
            _LENGTH_PREFIXED,
            *_FIXED_WIRE_TYPE_SIZES,
        ):
            raise ValueError("This is not a SentencePiece model file.")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i in count():
        byte = int.from_bytes(message[offset + i : offset + i + 1])
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
