"""Language identification with a string kernel.

Similarity is the blended-spectrum presence kernel: the number of distinct character n-grams, up to
a maximum length, that two texts share, normalized so that self-similarity is 1. A one-vs-rest ridge
regression per language is fitted on a Nystroem approximation built from a few landmark texts. Tasks
aggregate the normal equations, and only those and the landmarks are collected to the driver.
Scoring takes one matrix multiplication per batch of texts and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from streamtable.llm.frames import (
    map_texts,
    empty_if_null,
    text_chunks,
    with_struct_fields,
)
from streamtable.llm.training import SAMPLE_ORDER, sample_balanced, limit_sample
from streamtable.llm.words import TokenizedTexts, is_letter

UNDETERMINED = "und"

_TEXTS_PER_MATMUL = 32
# Inverse softmax temperature. Scales ridge outputs, which are fitted to 0/1 targets, into logits.
_SHARPNESS = 12.0


@dataclass(frozen=True)
class SpectrumFeaturizer:
    """Extracts character n-grams of length 1 to ``longest``, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield feature batches with one row per text. Dot products of rows give kernel values."""
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            words = TokenizedTexts(texts[start : start + _TEXTS_PER_MATMUL], is_letter)
            lengths = np.diff(words.first_code[words.first_word])
            row_starts = np.repeat(np.arange(len(lengths)) << self.bits, lengths)
            present = np.zeros((len(lengths), 1 << self.bits), bool)
            for ngrams in words.grams(range(1, self.longest + 1), self.bits):
                present.reshape(-1)[row_starts + ngrams] = True
            counts = np.array(
                [max(np.count_nonzero(row), 1) for row in present], np.float32
            )
            yield present * counts[:, None] ** -0.5


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier.

    ``weights`` has one column per language: the landmark features times their coefficients.
    """

    spectrum: SpectrumFeaturizer
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Return the most likely language of each text and its softmax probability."""
        outputs = np.vstack(
            [rows @ self.weights for rows in self.spectrum.presence(texts)]
        )
        odds = np.exp(
            _SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True)),
            dtype=np.float64,
        )
        labels = pa.array(self.languages).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, 1 / odds.sum(axis=1)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    n_landmarks: int = 256,
    ridge: float = 0.01,
    max_rows: int = 8000,
    max_bytes: int = 64 * 1024**2,
    featurizer: SpectrumFeaturizer = SpectrumFeaturizer(),
) -> LanguageModel:
    """Fit a model on a balanced sample of full texts, capped at ``max_rows`` and ``max_bytes``.

    Rows with no label or no letters are ignored, and duplicate rows count once. If no rows remain,
    the model has no languages. Allow a few dozen landmarks per language.
    """
    examples = docs.select(
        col(text_column).alias("text"), col(label_column).cast("string").alias("label")
    )
    balanced = sample_balanced(examples, "text", max_rows).filter(_has_letter("text"))
    sample = limit_sample(balanced, max_rows, max_bytes)
    sample = sample.withColumn("text", col("text").cast("binary"))
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if len(languages) > n_landmarks:
        raise ValueError(
            f"{len(languages)} languages need more than {n_landmarks} landmarks"
        )
    weights = np.zeros((1 << featurizer.bits, len(languages)), np.float32)
    if languages:
        landmark_texts = (
            sample.orderBy(*SAMPLE_ORDER).limit(n_landmarks).toArrow()["text"]
        )
        feature_ids, landmarks = _landmark_features(featurizer, landmark_texts)
        moments = _kernel_moments(sample, featurizer, feature_ids, landmarks, languages)
        weights[feature_ids] = landmarks @ _solve_ridge(
            landmarks.T @ landmarks, moments, ridge
        )
    return LanguageModel(featurizer, languages, weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1), predicted from each full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and
    predictions depend only on the text column.
    """
    fields = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        predicted = map_texts(
            text_column, model.predict, "lang_pred string, score double"
        )
        fields = when(_has_letter(text_column), predicted).otherwise(fields)
    return with_struct_fields(docs, fields)


def _has_letter(text_column: str) -> Column:
    return empty_if_null(text_column).rlike(r"\p{L}")


def _landmark_features(
    featurizer: SpectrumFeaturizer, texts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of features present in any landmark, and a feature-by-landmark matrix."""

    def iter_batches() -> Iterator[np.ndarray]:
        return (
            rows for chunk in text_chunks(texts) for rows in featurizer.presence(chunk)
        )

    feature_ids = np.flatnonzero(sum(rows.sum(axis=0) for rows in iter_batches()))
    return feature_ids, np.vstack([rows[:, feature_ids] for rows in iter_batches()]).T


def _kernel_moments(
    sample: DataFrame,
    featurizer: SpectrumFeaturizer,
    feature_ids: np.ndarray,
    landmarks: np.ndarray,
    languages: list[str],
) -> np.ndarray:
    """Compute [K'K | K'Y] for the sample-by-landmark kernel matrix K and one-hot labels Y."""
    packed_mask = np.packbits(landmarks > 0, axis=0)
    scales = landmarks.max(axis=0, initial=0)
    shape = (len(scales), len(scales) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                np.unpackbits(packed_mask, axis=0, count=len(feature_ids)) * scales
            )
            presence = (
                p
                for chunk in text_chunks(batch["text"])
                for p in featurizer.presence(chunk)
            )
            kernel = np.vstack(
                [p.take(feature_ids, axis=1) @ features for p in presence], dtype=float
            )
            targets = np.array(batch["label"].to_pylist())[:, None] == np.array(
                languages
            )
            sums = (kernel.T @ np.hstack([kernel, targets])).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = sample.mapInArrow(compute_partial_sums, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_numpy().reshape(shape)


def _solve_ridge(
    landmark_kernel: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the ridge coefficients, with one row per landmark and one column per language."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    gram, cross_products = np.hsplit(moments, [len(moments)])
    lhs = whitening.T @ gram @ whitening + ridge * np.eye(whitening.shape[1])
    return (whitening @ np.linalg.solve(lhs, whitening.T @ cross_products)).astype(
        np.float32
    )
