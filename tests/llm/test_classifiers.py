"""Tests for the quality and language models: held-out accuracy and edge-case handling."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    to_multiset,
    documents,
    generate_text,
    add_edge_case_rows,
)
from tripmart.llm.fitting import minimize
from tripmart.llm.languages import fit_language_model, identify_languages
from tripmart.llm.quality import fit_quality_model, grade_documents
from tripmart.llm.sampling import sample_per_label


def generate_graded_text(rng, grade):
    """Generate junk (grade 0), prose containing a mock insult (grade 1) or clean prose (grade 2)."""
    text = generate_text(rng, rng.randint(30, 300))
    junk = rng.choice([text.replace(" ", " | "), f"{generate_text(rng, 1)} " * 80])
    return [
        junk,
        f"{text} {rng.choice(['Blockhead!', 'dunce', 'nitwit,'])} {generate_text(rng, 5)}",
        text,
    ][grade]


def make_ratings_df(spark, ratings):
    return spark.createDataFrame(ratings, "doc_id bigint, grade double")


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.zeros(2)) == pytest.approx([1, 1], abs=1e-3)


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id < 7, 'rare', if(id < 900, 'common', 'hot')) AS label"
    )
    sample_df = sample_per_label(df, F.col("id"), 300)
    assert to_multiset(sample_df.select("label", "label_rows")) == {
        ("rare", 7): 7,
        ("common", 893): 100,
        ("hot", 19_100): 100,
    }
    assert to_multiset(sample_df) == to_multiset(
        sample_per_label(df.repartition(3), F.col("id"), 300)
    )


def test_quality_model_grades_held_out_documents(spark):
    rng = random.Random(1)
    docs = [(i, generate_graded_text(rng, i % 3)) for i in range(900)]
    ratings = [(i, float(i % 3)) for i in range(600)] + [
        (0, 0.0),
        (1, None),
        (None, 2.0),
        (5000, 1.0),
    ]
    model = fit_quality_model(
        documents(spark, add_edge_case_rows(docs), "label", "features"),
        make_ratings_df(spark, ratings),
    )
    assert list(model.grades) == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]

    held_out = grade_documents(
        documents(spark, docs[600:]), model, min_grade=2
    ).toPandas()
    assert (held_out.selected == (held_out.doc_id % 3 == 2)).mean() >= 0.97
    assert (held_out.expected_grade - held_out.doc_id % 3).abs().mean() < 0.15

    long_text = generate_text(rng, 60_000)
    edge_case_df = documents(
        spark,
        list(enumerate([long_text, f"{long_text} dunce", *EDGE_CASE_TEXTS, long_text])),
        "selected",
        "expected_grade",
    )
    predictions = (
        grade_documents(edge_case_df, model, min_grade=2)
        .toPandas()
        .sort_values("doc_id")
    )
    assert (
        predictions.tail_probability.between(0, 1).all()
        and predictions.expected_grade.between(0, 2).all()
    )
    clean_grade, toxic_grade, null_grade, empty_grade, *_, duplicate_grade = (
        predictions.expected_grade
    )
    assert toxic_grade < clean_grade == duplicate_grade and null_grade == empty_grade


def test_fit_recovers_cumulative_link_model(spark):
    rng = np.random.default_rng(3)
    effects = {"good": 1.5, "fine": 0.5, "poor": -2.0}
    thresholds = [-1.5, 0, 1]
    word_masks = rng.random((6000, 3)) < 0.5
    scores = word_masks @ list(effects.values())
    grades = np.array([1.0, 2.0, 4.0, 5.0])[
        np.searchsorted(thresholds, scores + rng.logistic(size=len(scores)))
    ]
    docs_df = documents(
        spark,
        [
            (i, " ".join(np.array(list(effects))[mask]))
            for i, mask in enumerate(word_masks)
        ],
    )

    model = fit_quality_model(
        docs_df,
        make_ratings_df(spark, list(enumerate(grades.tolist()))),
        max_training_rows=4000,
    )
    predictions = (
        grade_documents(docs_df, model, min_grade=3).toPandas().sort_values("doc_id")
    )
    tail_probabilities = 1 / (1 + np.exp(thresholds - scores[:, None]))
    np.testing.assert_allclose(
        predictions.tail_probability, tail_probabilities[:, 1], atol=0.05
    )
    np.testing.assert_allclose(
        predictions.expected_grade, 1 + tail_probabilities @ [1, 2, 1], atol=0.15
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, False)), ([(1, 3.0)], (3, 1, True))]
)
def test_quality_model_handles_no_ratings_or_single_grade(spark, ratings, expected):
    docs_df = documents(spark, [(1, "some text")])
    model = fit_quality_model(docs_df, make_ratings_df(spark, ratings))
    assert grade_documents(docs_df, model, min_grade=2).first()[2:] == expected
    assert grade_documents(documents(spark, []), model, min_grade=2).collect() == []


def test_language_model_classifies_held_out_texts_including_related_languages(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, rng.randint(8, 80), lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 120)
    ]
    invalid_rows = [
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, "unlabelled", None),
        rows[0],
    ]
    model = fit_language_model(
        make_labelled_df(spark, rows[:400] + invalid_rows), max_training_rows=300
    )
    family_summary = {
        family.name: (family.languages, len(family.duels)) for family in model.families
    }
    assert family_summary == {
        "Germanic": (("de", "en", "nl"), 3),
        "Romance": (("es", "fr"), 1),
    }

    held_out = identify_languages(make_labelled_df(spark, rows[400:]), model).toPandas()
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.99 and held_out.score.median() > 0.9

    mostly_dutch = (
        f"{generate_text(rng, 3000, 'fr')} {generate_text(rng, 60_000, 'nl')}"
    )
    edge_case_df = documents(
        spark,
        list(enumerate([mostly_dutch, *EDGE_CASE_TEXTS * 2])),
        "score",
        "lang_pred",
        "family",
    )
    predictions = (
        identify_languages(edge_case_df, model).drop("doc_id").distinct().collect()
    )
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert row.lang_pred == "nl" or row.text != mostly_dutch


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], (None, "und", 0)), ([(1, "kaixo", "eu")], ("eu", "eu", 1))],
)
def test_language_model_handles_no_labels_or_single_language(spark, rows, expected):
    model = fit_language_model(make_labelled_df(spark, rows))
    assert (
        identify_languages(documents(spark, [(1, "some text")]), model).first()[2:]
        == expected
    )
    assert identify_languages(documents(spark, []), model).collect() == []
