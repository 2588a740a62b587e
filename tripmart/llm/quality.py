"""Document quality grading using ordinal regression with a cumulative logit link.

A linear model over hashed features gives each text one score, shared by all grades. Ordered thresholds
map scores to grades: P(grade >= g) = sigmoid(score - threshold of g).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import mix64, run_starts
from tripmart.llm.blocks import TextBlock, iter_text_blocks
from tripmart.llm.documents import encode_utf8, with_struct_fields
from tripmart.llm.fitting import minimize, sigmoid
from tripmart.llm.sampling import sample_per_label
from tripmart.runtime import materialize

_FEATURE_BITS = 22
_STEM_BYTES = (3, 5)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them, and ``weights`` for hashed ``features``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each text and each grade g."""
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        scores = np.zeros(len(texts))
        for block in iter_text_blocks(texts):
            text_indices, features = _extract_features(block)
            scores[block.rows] = np.bincount(
                text_indices, weights[features], len(block.lengths)
            )
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_rows: int = 12_000,
    max_features: int = 1024,
    l2_penalty: float = 20.0,
) -> QualityModel:
    """Fit a quality model on ``ratings``, which has a ``doc_id`` and a numeric ``grade`` (higher is better).

    Trains on a stratified sample of at most ``max_training_rows`` ratings, with an equal quota per grade
    and sample weights that restore the true distribution. Selects the ``max_features`` features most
    associated with the grade, and applies ``l2_penalty`` more weakly to the most discriminative. Ratings
    without a grade or a matching document are ignored, and a document counts once per distinct grade.
    """
    labels_df = ratings.select(
        "doc_id", F.col("grade").cast("double").alias("label")
    ).dropna()
    labels_df = materialize(
        labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_df = sample_per_label(labels_df, F.col("doc_id"), max_training_rows)
    doc_labels_df = materialize(
        sampled_df.groupBy("doc_id").agg(
            F.collect_list(F.struct("label", "label_rows")).alias("all")
        )
    )

    # If several texts share a doc_id, keep only one so that each rating yields a single training example.
    training_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(doc_labels_df), "doc_id")
        .select(
            "doc_id", "all", _extract_packed_features(F.col("text")).alias("features")
        )
        .groupBy("doc_id", "all")
        .agg(F.max("features").alias("features"))
        .select("doc_id", F.inline("all"), "features")
    )
    return _fit(
        training_df.toArrow().sort_by(
            [("doc_id", "ascending"), ("label", "ascending")]
        ),
        max_features,
        l2_penalty,
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add the columns ``expected_grade``, ``tail_probability`` (of grade >= ``min_grade``) and ``selected``.

    A document is selected if its tail probability is at least ``min_probability``. Existing columns with
    these names are overwritten. Each row is graded independently on its full text, with null treated as
    empty. A model fitted on no ratings returns nulls and selects nothing.
    """

    @F.arrow_udf("expected_grade double, tail_probability double")
    def predict_grades(texts: pa.Array) -> pa.Array:
        expected_grade = tail_probability = pa.nulls(len(texts), pa.float64())
        if len(model.grades):
            tails_by_grade = model.tails(texts)
            expected_grade = (tails_by_grade * np.diff(model.grades, prepend=0)).sum(
                axis=1
            )
            tail_probability = tails_by_grade[:, model.grades >= min_grade].max(
                axis=1, initial=0
            )
        return pa.StructArray.from_arrays(
            [expected_grade, tail_probability], ["expected_grade", "tail_probability"]
        )

    graded_df = with_struct_fields(
        docs, predict_grades.asNondeterministic()(encode_utf8("text"))
    )
    return graded_df.withColumn(
        "selected",
        F.coalesce(F.col("tail_probability") >= min_probability, F.lit(False)),
    )


def _extract_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, hashed feature) pairs of a block as two parallel arrays.

    The features are words, word prefixes (stems shared by inflected forms), and log-scale buckets of the
    word count, the ratio of total to distinct words, and the inverse frequency of each byte value.
    """
    num_texts = len(block.lengths)
    starts, ends = block.runs(_IS_WORD_BYTE.take(block.data))
    text_indices = block.owners(starts)
    lowercased = block.translated(_LOWERCASE_TABLE)
    words = _deduplicate_pairs(text_indices, lowercased.hashes(starts, ends))
    stems = [
        _deduplicate_pairs(
            text_indices, lowercased.hashes(starts, np.minimum(starts + size, ends))
        )
        for size in _STEM_BYTES
    ]
    word_counts = np.bincount(text_indices, minlength=num_texts)
    repetition_ratios = (word_counts + 1) / (
        np.bincount(words >> _FEATURE_BITS, minlength=num_texts) + 1
    )

    byte_counts = np.bincount(
        np.repeat(np.arange(num_texts) << 8, block.lengths) + block.data,
        minlength=num_texts << 8,
    )
    inverse_byte_freqs = block.lengths[:, None] / np.where(
        byte_counts, byte_counts, np.inf
    ).reshape(num_texts, 256)
    stats = np.column_stack(
        [(word_counts + 1.0) ** 2, repetition_ratios**2, inverse_byte_freqs]
    )
    stat_rows, stat_cols = np.nonzero(stats)
    log_buckets = np.log2(stats[stat_rows, stat_cols]).astype(np.int64)

    pairs = np.sort(
        np.concatenate(
            [
                words,
                *stems,
                _deduplicate_pairs(
                    stat_rows, mix64((stat_cols + 1) << 8 | log_buckets)
                ),
            ]
        )
    )
    pairs = pairs[run_starts(pairs)]
    return pairs >> _FEATURE_BITS, pairs & (1 << _FEATURE_BITS) - 1


def _deduplicate_pairs(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    pairs = np.sort(
        text_indices << _FEATURE_BITS | (hashes >> 64 - _FEATURE_BITS).view(np.int64)
    )
    return pairs[run_starts(pairs)]


def _extract_packed_features(text: Column) -> Column:
    @F.arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        packed_features = []
        for block in iter_text_blocks(texts):
            text_indices, features = _extract_features(block)
            packed_features += [
                feature_ids.tobytes()
                for feature_ids in np.split(
                    features.astype("<i4"), run_starts(text_indices)[1:]
                )
            ]
        return pa.array(packed_features, pa.binary())

    return pack_features(encode_utf8(text))


def _fit(examples: pa.Table, max_features: int, l2_penalty: float) -> QualityModel:
    grades, class_ids, class_counts = np.unique(
        examples["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int32), np.empty(0))
    sample_weights = examples["label_rows"].to_numpy() / class_counts[class_ids]
    sample_weights /= sample_weights.mean()

    example_features = [
        np.frombuffer(packed.as_buffer(), "<i4") for packed in examples["features"]
    ]
    features = _select_chi_square_features(example_features, class_ids, max_features)
    feature_to_column = np.full(1 << _FEATURE_BITS, len(features), np.int32)
    feature_to_column[features] = np.arange(len(features))
    feature_matrix = np.zeros((len(example_features), len(features) + 1), np.float32)
    for row, feature_ids in zip(feature_matrix, example_features):
        row[feature_to_column[feature_ids]] = 1

    # Scale up features whose frequency varies most between grades, so that they are regularized less.
    frequencies = np.array(
        [
            (class_ids == class_id).astype(np.float32) @ feature_matrix / count
            for class_id, count in enumerate(class_counts)
        ]
    )
    scales = (
        1
        + np.ptp(np.log(frequencies + 1 / class_counts.mean()), axis=0).astype(
            np.float32
        )
        ** 2
    )
    feature_matrix *= scales
    weights, thresholds = _fit_cumulative_logit(
        feature_matrix[:, :-1], class_ids, sample_weights, l2_penalty
    )
    return QualityModel(grades, thresholds, features, weights * scales[:-1])


def _select_chi_square_features(
    example_features: list[np.ndarray], class_ids: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the top ``max_features`` features by chi-square statistic against the grade."""
    totals, weighted_squares = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for class_id, class_prior in enumerate(np.bincount(class_ids) / len(class_ids)):
        observed = np.zeros_like(totals)
        for row in np.flatnonzero(class_ids == class_id):
            observed[example_features[row]] += 1
        totals += observed
        weighted_squares += observed**2 / np.float32(class_prior)
    candidates = np.flatnonzero(totals)
    return candidates[
        np.argsort(
            totals[candidates] - weighted_squares[candidates] / totals[candidates],
            kind="stable",
        )[:max_features]
    ]


def _fit_cumulative_logit(
    feature_matrix: np.ndarray,
    class_ids: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood. Gaps between thresholds are fitted in log space."""
    num_thresholds = class_ids.max()
    means = feature_matrix.mean(axis=0)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:num_thresholds])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        edges = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        scores = feature_matrix @ weights.astype(np.float32) - means @ weights
        lower_logits = scores - edges[class_ids]
        upper_logits = scores - edges[class_ids + 1]
        gap_factors = -np.expm1(upper_logits - lower_logits)
        losses = (
            np.logaddexp(0, -lower_logits)
            + np.logaddexp(0, upper_logits)
            - np.log(gap_factors)
        )

        grad_lower = sample_weights * (sigmoid(-lower_logits) + 1 / gap_factors - 1)
        grad_upper = -sample_weights * (sigmoid(upper_logits) + 1 / gap_factors - 1)
        grad_thresholds = (
            np.bincount(class_ids, grad_lower, num_thresholds + 2)
            + np.bincount(class_ids + 1, grad_upper, num_thresholds + 2)
        )[1:-1]
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(params[1:num_thresholds])
        )
        grad_scores = -(grad_lower + grad_upper)
        grad_weights = (
            grad_scores.astype(np.float32) @ feature_matrix
            - grad_scores.sum() * means
            + l2_penalty * weights
        )
        return (
            sample_weights @ losses + l2_penalty / 2 * weights @ weights,
            np.concatenate([grad_gaps, grad_weights]),
        )

    best_params = minimize(
        objective, np.zeros(num_thresholds + feature_matrix.shape[1])
    )
    return (
        best_params[num_thresholds:],
        unpack_thresholds(best_params) + means @ best_params[num_thresholds:],
    )
