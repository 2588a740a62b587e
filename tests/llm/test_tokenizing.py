"""Parity tests for the reimplemented tokenizer against the sentencepiece library."""

from __future__ import annotations

import os
import random
import struct
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tripmart.llm import piece_model, tokenizing
from tripmart.llm.piece_model import PieceModel
from tripmart.llm.queries import default_tokenizer
from tripmart.llm.tokenizing import decode_tokens, encode_documents

RNG = random.Random(3)
FRAGMENTS = [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "▁",
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "ing",
    "é",
    "😀",
    "𓀀",
    "0",
    "==",
    "-",
]
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(generate_text(RNG, 200, lang) for lang in SYLLABLES),
    *("".join(RNG.choices(FRAGMENTS, k=RNG.randint(1, 30))) for _ in range(300)),
    *(f"a{' ' * spaces}b{'-' * spaces}" for spaces in range(40)),
]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files.")
    return default_tokenizer()


def field(field_number, value):
    """Encode a single protobuf field."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_unigram_model(byte_fallback, trims_spaces, *extra_pieces):
    """Build a serialized unigram model with a synthetic vocabulary and random scores."""
    rng = random.Random(0)
    vocab = dict.fromkeys(
        [
            "▁",
            *"abdeghilnortwy",
            *SYLLABLES["en"].split(),
            "▁th",
            "▁the",
            "▁an",
            "ther",
            *extra_pieces,
        ]
    )
    pieces = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        *((name, 0.0, piece_model.CONTROL) for name in ("<s>", "</s>")),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [(token, rng.uniform(-9, -2), piece_model.NORMAL) for token in vocab]
    piece_fields = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return (
        b"".join(piece_fields)
        + field(2, field(35, int(byte_fallback)))
        + field(3, field(4, int(trims_spaces)))
    )


def assert_matches_sentencepiece(spark, model, texts, **options):
    encoded_df = encode_documents(
        documents(spark, list(enumerate(texts)), "token_ids", "parity"),
        model,
        **options,
    )
    rows = (
        encoded_df.withColumn("decoded", decode_tokens("token_ids", model))
        .orderBy("doc_id")
        .collect()
    )
    reference = SentencePieceProcessor(model_proto=model)
    assert [row.token_ids for row in rows] == reference.encode(
        [text or "" for text in texts]
    )
    assert [row.decoded for row in rows] == [
        reference.decode(row.token_ids) for row in rows
    ]
    assert all(row.round_trip == (row.decoded == (row.text or "")) for row in rows)
    return rows


def test_model_parsing_matches_sentencepiece(model):
    parsed = PieceModel.parse(model)
    reference = SentencePieceProcessor(model_proto=model)
    expected = [
        (reference.id_to_piece(piece_id), reference.get_score(piece_id))
        for piece_id in range(len(reference))
    ]
    assert [(piece.text, piece.score) for piece in parsed.pieces] == expected
    assert (parsed.algorithm, parsed.byte_fallback, parsed.keeps_words_apart) == (
        piece_model.BPE,
        True,
        True,
    )
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(model[:1000])


@pytest.mark.parametrize("verify", [False, True])
def test_backend_matches_sentencepiece_ids_and_round_trips(spark, model, verify):
    rows = assert_matches_sentencepiece(spark, model, TEXTS, verify=verify)
    assert {row.parity for row in rows} == {verify or None}
    assert all(row.round_trip or "▁" in row.text for row in rows)


def test_encodes_long_text_with_word_cache_eviction(spark, model, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    monkeypatch.setattr(tokenizing, "_BLOCK_BYTES", 3000)
    rng = random.Random(4)
    assert_matches_sentencepiece(
        spark,
        model,
        [generate_text(rng, 100_000), *(generate_text(rng, 300) for _ in range(20))],
    )


@pytest.mark.parametrize(
    "options",
    [(True, False), (False, True), (True, True, "on▁th")],
    ids=["byte fallback", "unknowns", "across words"],
)
def test_unigram_models_match_sentencepiece(spark, options):
    rows = assert_matches_sentencepiece(spark, build_unigram_model(*options), TEXTS)
    assert all(row.parity for row in rows)


def test_applies_character_map_normalization(spark):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    texts = [
        "ﬁne ｔｈｅ ①",
        "e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}½\tthe\n",
        *TEXTS,
    ]
    rows = assert_matches_sentencepiece(
        spark,
        build_unigram_model(True, True) + normalizer.serialized_model_proto(),
        texts,
    )
    assert all(row.parity for row in rows)
    assert (rows[0].decoded, rows[0].round_trip) == ("fine the 1", False)


@pytest.mark.parametrize(
    "fault",
    [{"trims_spaces": True}, {"byte_fallback": False}],
    ids=["normaliser", "segmenter"],
)
def test_verification_flags_mismatches_without_changing_token_ids(fault):
    faulty_model = replace(PieceModel.parse(build_unigram_model(True, False)), **fault)
    texts = pa.array(["the other", "the  é"], pa.binary())
    verified, unverified = (
        tokenizing._Encoder(faulty_model, 1, verify).encode(texts)
        for verify in (True, False)
    )
    assert verified.field("parity").to_pylist() == [True, False]
    assert verified.field("token_ids") == unverified.field("token_ids")


def test_decode_handles_special_and_invalid_ids(spark, model):
    reference = SentencePieceProcessor(model_proto=model)
    word_ids = reference.encode("word")
    truncated_ids = reference.encode("𓀀")[:-1]
    sequences = [
        [1, *word_ids, *word_ids, 2],
        truncated_ids,
        [0],
        [],
        None,
        [None],
        [-1],
        [32_000],
    ]
    df = spark.createDataFrame([(ids,) for ids in sequences], "ids array<int>")
    decoded = [
        text for (text,) in df.select(decode_tokens(F.col("ids"), model)).collect()
    ]
    assert decoded == [
        *map(reference.decode, sequences[:4]),
        None,
        *[reference.decode([0])] * 3,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_encode_handles_empty_input(spark, texts):
    assert_matches_sentencepiece(spark, build_unigram_model(True, False), texts)
