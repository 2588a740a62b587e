"""Tests for the queries against reference SQL, and for the pipeline on a corpus with injected test cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_same_rows, run_reference_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, generate_text, write_corpus
from tests.storage import list_data_files, stopped_at
from tripmart.llm import queries, stages
from tripmart.llm.tokenizing import decode_tokens

RNG = random.Random(11)
CLEAN_DOCS = [
    (i, generate_text(RNG, 400, lang), lang)
    for i, lang in enumerate(["en", "fr", "de"] * 10)
]
ITEM = generate_text(RNG, 25)
PASSAGE = CLEAN_DOCS[3][1][500:1100]
OWN = generate_text(RNG, 100).upper()
INJECTED_DOCS = [
    (100, CLEAN_DOCS[0][1], "en"),
    (101, CLEAN_DOCS[6][1].upper().replace(" ", "  "), "en"),
    CLEAN_DOCS[2],
    (102, OWN + PASSAGE, None),
    (103, f"{generate_text(RNG, 50)} {ITEM} {generate_text(RNG, 50)}", "en"),
    (104, None, "en"),
    (105, "", None),
    (None, "12 345", "fr"),
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    docs = [
        (doc_id, text, lang, "web", text and len(text) or None)
        for doc_id, text, lang in CLEAN_DOCS + INJECTED_DOCS
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, benchmark=[(1, ITEM)]
    )


@pytest.mark.parametrize("name", ["repeated_word_removal", "repeated_byte_removal"])
def test_query_matches_reference_sql(spark, deliveries, tmp_path, name):
    edge_case_dir = write_corpus(
        tmp_path,
        documents=list(enumerate([*EDGE_CASE_TEXTS, OWN + PASSAGE, PASSAGE] * 2)),
    )
    for data_dir in (edge_case_dir, deliveries["small"]):
        assert_same_rows(
            getattr(queries, name)(spark, data_dir), run_reference_sql(name, data_dir)
        )


def test_classifiers_are_accurate_on_held_out_sample_documents(
    spark, deliveries, tmp_path
):
    docs_df, labels_df = (
        queries.read_table(spark, deliveries["medium"], name)
        for name in ("documents", "labels")
    )
    predictions_df = (
        queries.language_predictions(spark, deliveries["medium"])
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.99

    data_dir = write_corpus(
        tmp_path,
        documents=docs_df.collect(),
        labels=labels_df.filter("doc_id % 4 > 0").collect(),
    )
    graded_df = queries.quality_grades(spark, data_dir).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    assert (
        graded_df.selectExpr(
            "avg(int(selected = (quality = 1 AND toxic = 0)))"
        ).first()[0]
        >= 0.9
    )


def test_pipeline_filters_injected_cases_keeps_clean_documents_and_resumes(
    spark, corpus, tmp_path
):
    with stopped_at(stages, "mark_contaminated"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    files_before = list_data_files(tmp_path)
    tokenized_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert {path.parts[0] for path in files_before ^ list_data_files(tmp_path)} == {
        "decontamination",
        "sentencepiece",
    }

    decoded_df = tokenized_df.select(
        "doc_id",
        decode_tokens("token_ids", queries.default_tokenizer()),
        "lang",
        "n_chars",
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text, lang, len(text))
        for doc_id, text, lang in [*CLEAN_DOCS, (102, OWN, "en")]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, corpus, name, stage
):
    extra_columns = dict.fromkeys(
        ["score", "kept", "matches", "original", "version", "fingerprint", "a.b"],
        F.lit("theirs"),
    )
    docs_df = queries.read_table(spark, corpus, "documents").withColumns(extra_columns)
    result_df = stage(spark, docs_df, corpus)
    assert result_df.dtypes == docs_df.dtypes or stage is stages.tokenize
    rows = result_df.collect()
    assert {row[column] for row in rows for column in extra_columns} == {"theirs"}
    assert {row.doc_id for row in rows} >= {doc_id for doc_id, *_ in CLEAN_DOCS}
    assert stage(spark, docs_df.limit(0), corpus).collect() == []
