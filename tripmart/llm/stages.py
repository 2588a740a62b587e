"""Pipeline stages that transform a raw corpus into token sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the last
preserve the input columns, regardless of their names. Texts of any length are processed without truncation,
and empty input produces empty output. Each operator documents how it handles null IDs and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import quoted
from tripmart.llm import languages, simhash, tokenizing
from tripmart.llm.decontamination import mark_contaminated
from tripmart.llm.queries import default_tokenizer, read_table
from tripmart.llm.resources import use_small_batches
from tripmart.llm.suffixes import remove_repeated_bytes

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents without a confident prediction.

    Null texts and texts with no letters are dropped. If no document has a ``lang``, all are dropped.
    A missing ``lang`` is filled with the prediction. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    predictions_df = languages.identify_languages(
        _pack_original_columns(docs), languages.fit_language_model(docs)
    )
    confident_df = predictions_df.filter(
        (F.col("lang_pred") != languages.UNDETERMINED)
        & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _restore_original_columns(
        confident_df, docs.columns, lang=F.coalesce("original.lang", "lang_pred")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster. Identical rows are also deduplicated."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, at character boundaries, and update ``n_chars``.

    Documents emptied by the removal are dropped. Those with no matches, including null or empty texts, are unchanged.
    """
    use_small_batches(spark)
    deduplicated_df = remove_repeated_bytes(
        _pack_original_columns(docs), min_bytes=50, whole_characters=True
    )
    is_unchanged = F.size("removed_spans") == 0
    remaining_text = F.col("kept").cast("string")
    return _restore_original_columns(
        deduplicated_df.filter(is_unchanged | (F.length("kept") > 0)),
        docs.columns,
        text=F.when(is_unchanged, F.col("text")).otherwise(remaining_text),
        n_chars=F.when(is_unchanged, F.col("original.n_chars")).otherwise(
            F.length(remaining_text)
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing an item from the benchmark table in ``data_dir``. Null and empty texts are kept."""
    flagged_df = mark_contaminated(
        _pack_original_columns(docs), read_table(spark, data_dir, "benchmark")
    )
    return _restore_original_columns(
        flagged_df.filter(~F.col("contaminated")), docs.columns
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count ``n_tokens``, ``parity`` and ``round_trip``."""
    use_small_batches(spark)
    encoded_df = tokenizing.encode_documents(docs, default_tokenizer())
    return encoded_df.withColumn("n_tokens", F.size("token_ids")).drop("text")


def _pack_original_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator outputs cannot overwrite them."""
    metadata_columns = (F.col(quoted(name)) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", F.struct(*metadata_columns).alias("original"))


def _restore_original_columns(
    rows: DataFrame, columns: Sequence[str], **changed: Column
) -> DataFrame:
    """Reverse ``_pack_original_columns``, overriding the columns given in ``changed``."""
    overrides = {"text": F.col("text")} | changed
    return rows.select(
        *(overrides.get(name, F.col("original")[name]).alias(name) for name in columns)
    )
