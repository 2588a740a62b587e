"""Two-stage language identification: predict the family, then the language by one-vs-one voting.

Every classifier is a linear support vector machine (SVM) over hashed byte n-grams. Each one-vs-one SVM
is trained only on its two languages, so it focuses on the features that separate closely related languages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.blocks import TextBlock, iter_text_blocks
from tripmart.llm.documents import encode_utf8, with_struct_fields
from tripmart.llm.fitting import minimize, sigmoid
from tripmart.llm.sampling import sample_per_label

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Each unlisted language forms its own family.
FAMILIES = {
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Indo-Aryan": ("hi", "mr", "ne"),
    "Malayic": ("id", "ms"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_NGRAM_SIZES = (2, 3, 4)
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lowercases ASCII letters and maps all other ASCII characters to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b >= 0x80 or bytes([b]).isalpha() else 32 for b in range(256)).lower(),
    np.uint8,
)
_TEXT_BATCH_SIZE = 64
# Scales SVM scores so that a text on the margin gets 98% confidence.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related ``languages`` and their one-vs-one classifiers.

    ``duels`` holds one row of SVM weights per language pair. A positive score favors the first language.
    """

    name: str
    languages: tuple[str, ...]
    duels: np.ndarray

    def choose(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most votes and its lowest pairwise probability, which also breaks ties."""
        num_languages = len(self.languages)
        pairwise_probs = np.ones((len(profiles), num_languages, num_languages))
        first, second = np.triu_indices(num_languages, 1)
        pairwise_probs[:, first, second] = sigmoid(
            _MARGIN_SLOPE * (profiles @ self.duels.T)
        )
        pairwise_probs[:, second, first] = 1 - pairwise_probs[:, first, second]
        min_probs = pairwise_probs.min(axis=2)
        best_indices = ((pairwise_probs > 0.5).sum(axis=2) + min_probs).argmax(axis=1)
        return (
            np.array(self.languages, object)[best_indices],
            min_probs[np.arange(len(profiles)), best_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical language classifier. ``machines`` holds one row of one-vs-rest SVM weights per family."""

    families: tuple[LanguageFamily, ...]
    machines: np.ndarray
    feature_bits: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the family, language and score of each text. Empty texts are undetermined."""
        family_names = np.full(len(texts), None, object)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for block in (
            iter_text_blocks(texts, max_rows=_TEXT_BATCH_SIZE) if self.families else ()
        ):
            profiles = _build_ngram_profiles(block, self.feature_bits).astype(
                np.float64
            )
            margins = profiles @ self.machines.T
            family_probs = 1 / np.exp(
                _MARGIN_SLOPE / 2 * (margins - margins.max(axis=1, keepdims=True))
            ).sum(axis=1)
            for family_index, family in enumerate(self.families):
                block_rows = np.flatnonzero(
                    (margins.argmax(axis=1) == family_index) & (block.lengths > 0)
                )
                rows = block_rows + block.rows.start
                languages[rows], language_probs = family.choose(profiles[block_rows])
                family_names[rows], scores[rows] = (
                    family.name,
                    family_probs[block_rows] * language_probs,
                )
        columns = [
            pa.array(family_names, pa.string()),
            pa.array(languages, pa.string()),
            scores.round(6),
        ]
        return pa.StructArray.from_arrays(columns, ["family", "lang_pred", "score"])


def fit_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_training_rows: int = 6000,
    feature_bits: int = 12,
    cost: float = 10.0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using a class-balanced sample of at most ``max_training_rows`` rows.

    Rows with a null language or no letters are ignored. ``cost`` is the SVM penalty (C) for margin violations.
    """

    @F.arrow_udf("binary")
    def encode_profiles(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, max_rows=_TEXT_BATCH_SIZE)
        rows = [
            zlib.compress(row, 1)
            for block in blocks
            for row in _build_ngram_profiles(block, feature_bits).astype("<f2")
        ]
        return pa.array(rows, pa.binary())

    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    valid_docs = valid_docs.select("doc_id", "text", F.col("lang").alias("label"))
    sampled_docs = sample_per_label(
        valid_docs, F.struct("doc_id", "text"), max_training_rows
    )
    examples = sorted(
        sampled_docs.select("label", encode_profiles(encode_utf8("text"))).collect()
    )
    profiles = {
        language: np.array(
            [np.frombuffer(zlib.decompress(encoded), "<f2") for _, encoded in group],
            np.float32,
        )
        for language, group in groupby(examples, itemgetter(0))
    }
    num_features = (1 << feature_bits) + 1

    def fit_svms(label_maps: Iterable[Mapping[str, int]]) -> np.ndarray:
        datasets = (
            [(profiles[language], label) for language, label in label_map.items()]
            for label_map in label_maps
        )
        return np.array(
            [_fit_svm(dataset, num_features, cost) for dataset in datasets]
        ).reshape(-1, num_features)

    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in profiles:
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    fitted_families = [
        LanguageFamily(
            name,
            tuple(members),
            fit_svms(
                {first: 1, second: -1} for first, second in combinations(members, 2)
            ),
        )
        for name, members in languages_by_family.items()
    ]
    one_vs_rest = fit_svms(
        dict.fromkeys(profiles, -1) | dict.fromkeys(members, 1)
        for members in languages_by_family.values()
    )
    return LanguageModel(tuple(fitted_families), one_vs_rest, feature_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a ``score`` from 0 to 1, overwriting columns with the same names.

    Predictions depend only on each row's full text, so identical texts get identical results. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if the model was trained on no languages.
    """

    @F.arrow_udf("family string, lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return with_struct_fields(
        docs,
        predict.asNondeterministic()(encode_utf8(F.when(_has_letter(), F.col("text")))),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _build_ngram_profiles(block: TextBlock, feature_bits: int) -> np.ndarray:
    """Return the square roots of each text's relative hashed n-gram frequencies (unit L2 norm), plus a bias term."""
    num_texts = len(block.lengths)
    num_features = (1 << feature_bits) + 1
    four_grams = block.translated(_BYTE_NORMALIZATION_TABLE).lanes("<u4").copy()
    row_offsets = np.repeat(np.arange(num_texts) * num_features, block.lengths)
    # Skip runs of spaces, which carry no language signal, and n-grams that cross into the next text.
    skip_mask = four_grams.astype(np.uint16) == 0x2020
    counts = np.zeros(num_texts * num_features, np.int64)
    for size in _NGRAM_SIZES:
        skip_mask[(block.offsets[1:] - size + 1)[block.lengths >= size - 1]] = True
        feature_indices = (
            (four_grams & (1 << 8 * size) - 1) * _NGRAM_HASH_MULTIPLIER
        ) >> 32 - feature_bits
        feature_indices[skip_mask] = num_features - 1
        counts += np.bincount(row_offsets + feature_indices, minlength=len(counts))
    profiles = counts.reshape(num_texts, num_features).astype(np.float32)
    profiles /= np.maximum(profiles[:, :-1].sum(axis=1, keepdims=True), 1)
    profiles[:, -1] = 1
    return np.sqrt(profiles, out=profiles)


def _fit_svm(
    dataset: Sequence[tuple[np.ndarray, int]], num_features: int, cost: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on groups of profiles labelled 1 or -1."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = weights @ weights / 2
        gradient = weights.copy()
        for profiles, label in dataset:
            violations = np.maximum(
                1 - label * (profiles @ weights.astype(np.float32)), 0
            )
            loss += cost * np.square(violations, dtype=np.float64).sum()
            gradient -= 2 * cost * label * (violations @ profiles)
        return loss, gradient

    return minimize(objective, np.zeros(num_features), tolerance=1e-4)
