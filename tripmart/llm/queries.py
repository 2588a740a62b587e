"""Queries that run the text operators on a corpus directory with production settings.

The directory contains ``documents.parquet`` and, for the queries that need them, the ``labels``,
``benchmark`` and ``pages`` tables. Queries that rewrite text return its digest instead of the text.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import files
from tripmart.llm import crawls, languages, quality, sharding, tokenizing, warc
from tripmart.llm.decontamination import mark_contaminated
from tripmart.llm.documents import encode_utf8
from tripmart.llm.resources import use_small_batches
from tripmart.llm.simhash import find_near_duplicate_groups
from tripmart.llm.substrings import remove_repeated_passages
from tripmart.llm.suffixes import remove_repeated_bytes
from tripmart.runtime import get_checkpoint_dir

# Ordinal grades derived from the quality and toxicity labels.
JUNK, TOXIC, CLEAN = 0, 1, 2

NUM_SHARDS = 24
_ID_BYTES = 8
_TOKENIZER_FILE = "piece_bpe_32k.model"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for long texts and read a Parquet table from the corpus directory."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> bytes:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return tokenizing.read_model(Path(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (junk < toxic < clean) and flag those likely to be clean."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_readable = F.col("quality") == 1
    is_toxic = F.col("toxic") == 1
    grade = (
        F.when(~is_readable, JUNK)
        .when(is_readable & is_toxic, TOXIC)
        .when(is_readable & ~is_toxic, CLEAN)
    )
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").withColumn("grade", grade)
    )
    return quality.grade_documents(docs, model, min_grade=CLEAN).drop("text")


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, with checks for sentencepiece parity and round-trip decoding."""
    encoded_df = tokenizing.encode_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        "parity",
        "round_trip",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents. Return word counts and a digest of the remaining text."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        window_words=13,
    )
    n_words = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("n_words")
    )
    return deduped_df.select(
        "doc_id",
        n_words,
        F.regexp_extract_all("kept", F.lit(_WORD_PATTERN), 0).alias("words"),
    ).select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.size("words")).alias("n_removed"),
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return counts and a digest of the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=50
    )
    return deduped_df.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards balanced by byte size."""
    docs = read_table(spark, data_dir, "documents")
    size = _text_byte_length() + _ID_BYTES
    return sharding.shard_by_bytes(
        docs, NUM_SHARDS, sharding.content_key(), size, ties=["doc_id"]
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Size-based sharding makes no guarantee about a row's assignment when the shard count grows.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and highest similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.col("matches.item_id").alias("item_ids"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = languages.fit_language_model(docs.filter(~F.col("held_out")))
    return languages.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with revisit records for duplicate payloads, then read them back and index them."""
    chunks = crawls.build_page_chunks(read_table(spark, data_dir, "pages"))
    archives = warc.write_archives(
        chunks, files.create_session_temp_folder(spark, get_checkpoint_dir(spark))
    )
    return crawls.build_page_index(warc.read_chunks(archives))


def _text_byte_length() -> Column:
    return F.length(encode_utf8("text")).cast("bigint")
