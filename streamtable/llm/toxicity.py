"""Score text toxicity with a recurrent network over sliding windows.

Each word's embedding is concatenated with the sum of its character n-gram embeddings, so unseen
spellings still share features with their stem. A bidirectional GRU with attention pooling scores
overlapping windows of words, and a text's score is the maximum over its windows. Labels are per
text: training samples windows in proportion to their current odds, which focuses it on the
passages that explain the label.

The model has a fixed size of a few megabytes and is fitted on a bounded sample. Scoring is one pass
over the corpus, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from streamtable.llm.frames import map_texts
from streamtable.llm.recurrent import Weights, forward, init_weights, sigmoid
from streamtable.llm.training import SAMPLE_ORDER, sample_balanced, limit_sample
from streamtable.llm.words import (
    TokenizedTexts,
    is_letter_or_digit,
    ranks_within_groups,
)
from streamtable.operators.joins import lookup_join
from streamtable.session import materialize_as_parquet

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_GRAM_LENGTHS = (5, 6)
_HASH_BITS = 18
_EMBEDDING_WIDTH = 4
_HIDDEN_WIDTH = 12
_WINDOWS_PER_BATCH = 512

_TEXTS_PER_LABEL = 12
_SAMPLES_PER_TEXT = 4
_NETWORK_RATE, _EMBEDDING_RATE = 0.01, 1.0
_EVIDENCE_SIGMAS = 4
_CONFIDENT_LOGIT = 5


class _Windows:
    """Overlapping windows covering all words in a batch of texts, with their embedding indices."""

    def __init__(self, texts: Sequence[str]):
        words = TokenizedTexts(texts, is_letter_or_digit)
        self.first_gram = words.first_code
        self.gram_rows = list(words.grams(_GRAM_LENGTHS, _HASH_BITS))
        self.word_rows = (words.hashes() >> np.uint64(64 - _HASH_BITS)).astype(np.intp)
        n_words = np.diff(words.first_word)
        n_windows = (n_words > 0) - np.minimum(
            WINDOW_WORDS - n_words, 0
        ) // WINDOW_STRIDE
        self.text = np.repeat(np.arange(len(texts)), n_windows)
        starts = words.first_word[self.text] + WINDOW_STRIDE * ranks_within_groups(
            n_windows
        )
        word_indices = starts + np.arange(WINDOW_WORDS)[:, None]
        self.filled = word_indices < words.first_word[self.text + 1]
        self.words = np.where(self.filled, word_indices, 0)


@dataclass
class ToxicityModel:
    """Embedding tables for hashed words and character n-grams, and the network weights."""

    word_table: np.ndarray
    gram_table: np.ndarray
    network: Weights

    def score(self, texts: list[str]) -> pa.DoubleArray:
        """Return each text's maximum window probability, or 0 for a text without words."""
        windows = _Windows(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, windows.text, self.logits(windows, self.embed(windows))
        )
        return pa.array(sigmoid(max_logits))

    def embed(self, windows: _Windows) -> np.ndarray:
        """Return one input vector per word."""
        gram_embeddings = sum(
            self.gram_table.take(rows, axis=0) for rows in windows.gram_rows
        )
        subword_embeddings = np.add.reduceat(gram_embeddings, windows.first_gram[:-1])
        return np.hstack(
            [self.word_table.take(windows.word_rows, axis=0), subword_embeddings]
        )

    def logits(self, windows: _Windows, embeddings: np.ndarray) -> np.ndarray:
        """Return one logit per window."""
        logits = np.empty(len(windows.text), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            inputs = embeddings.take(windows.words[:, batch], axis=0).mT
            logits[batch], _ = forward(self.network, inputs, windows.filled[:, batch])
        return logits


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 6000,
    max_bytes: int = 24 * 1024**2,
    steps: int = 250,
    seed: int = 0,
) -> ToxicityModel:
    """Fit on a class-balanced sample of full texts, limited by ``max_rows`` and ``max_bytes``.

    A document is toxic if any of its labels is non-zero. Rows with a null or without words do not
    contribute to training, and duplicate rows count once. With only one class, the model always
    predicts that class; with no labels, it always predicts non-toxic.
    """
    doc_labels = labels.select(id_column, col(label_column).cast("boolean")).toDF(
        "id", "label"
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    # Sample the ids first to avoid shuffling the corpus.
    sampled_labels = materialize_as_parquet(
        sample_balanced(doc_labels, "id", max_rows), "drawn_labels"
    )
    texts = docs.select(id_column, text_column).toDF("id", "text")
    sample = limit_sample(
        lookup_join(texts, sampled_labels, ["id"], "inner"), max_rows, max_bytes
    )
    sample = sample.withColumn("text", make_valid_utf8("text")).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in SAMPLE_ORDER])
    return train(sample["text"].to_pylist(), sample["label"].to_pylist(), steps, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite ``score``, the toxicity of each full text from 0 to 1.

    Null texts and texts without words score 0. All rows are preserved, including duplicates, and
    the score depends only on the text.
    """
    return docs.withColumn("score", map_texts(text_column, model.score, "double"))


def train(
    texts: Sequence[str], labels: Sequence[bool], steps: int, seed: int
) -> ToxicityModel:
    """Train a model by stochastic gradient descent on class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    tables = np.zeros((2, 1 << _HASH_BITS, _EMBEDDING_WIDTH), np.float32)
    model = ToxicityModel(
        *tables, init_weights(2 * _EMBEDDING_WIDTH, _HIDDEN_WIDTH, rng)
    )
    texts_by_class = [
        [t for t, label in zip(texts, labels) if label == target]
        for target in (False, True)
    ]
    if not all(texts_by_class):
        model.network["offset"] += (
            _CONFIDENT_LOGIT if any(labels) else -_CONFIDENT_LOGIT
        )
        return model
    tables[..., 0] = _wilson_toxicity_scores(
        *map(_document_frequencies, texts_by_class)
    )
    targets = np.repeat([False, True], _TEXTS_PER_LABEL)
    mean_sq_grads = dict.fromkeys(model.network, 0.0)
    for step in range(steps):
        batch = [
            (class_texts, rng.integers(len(class_texts), size=_TEXTS_PER_LABEL))
            for class_texts in texts_by_class
        ]
        windows = _Windows(
            [class_texts[i] for class_texts, indices in batch for i in indices]
        )
        if len(windows.text):
            _apply_gradient_step(
                model,
                windows,
                targets,
                mean_sq_grads,
                min(2 * (1 - step / steps), 1),
                rng,
            )
    return model


def _document_frequencies(texts: Sequence[str]) -> np.ndarray:
    """Count the texts that use each row of the word and n-gram embedding tables."""
    counts = np.zeros((2, 1 << _HASH_BITS))
    for text in texts:
        windows = _Windows([text])
        counts[0, windows.word_rows] += 1
        counts[1, np.concatenate(windows.gram_rows)] += 1
    return counts


def _wilson_toxicity_scores(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Score features from 0 to 1 by how far their toxic rate's Wilson lower bound exceeds the base rate.

    Used to initialise the embeddings. With zero initialisation, training can plateau for a long
    time because most words are non-toxic.
    """
    total = clean_counts + toxic_counts
    z = _EVIDENCE_SIGMAS
    base_rate = (toxic_counts.sum() + 1) / (total.sum() + 2)
    margin = z * np.sqrt(toxic_counts * clean_counts / np.maximum(total, 1) + z**2 / 4)
    lower_bound = (toxic_counts + z**2 / 2 - margin) / (total + z**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _apply_gradient_step(
    model: ToxicityModel,
    windows: _Windows,
    targets: np.ndarray,
    mean_sq_grads: dict[str, float],
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Update the embeddings with SGD and the network with RMSprop, whose state is ``mean_sq_grads``."""
    embeddings = model.embed(windows)
    sampled = _sample_windows(windows, model.logits(windows, embeddings), rng)
    words = windows.words[:, sampled]
    logits, backward = forward(
        model.network, embeddings[words].mT, windows.filled[:, sampled]
    )
    network_grads, input_grads = backward(
        (sigmoid(logits) - targets[windows.text[sampled]]) / len(sampled)
    )
    for name, gradient in network_grads.items():
        mean_sq_grads[name] = 0.95 * mean_sq_grads[name] + 0.05 * np.mean(gradient**2)
        model.network[name] -= (
            lr_scale * _NETWORK_RATE * gradient / np.sqrt(mean_sq_grads[name] + 1e-8)
        )
    words, updates = words.ravel(), lr_scale * _EMBEDDING_RATE * input_grads.mT.reshape(
        words.size, -1
    )
    word_updates, subword_updates = np.hsplit(updates, 2)
    np.subtract.at(model.word_table, windows.word_rows[words], word_updates)
    lengths = np.diff(windows.first_gram)[words]
    grams = np.repeat(windows.first_gram[words], lengths) + ranks_within_groups(lengths)
    for rows in windows.gram_rows:
        np.subtract.at(
            model.gram_table, rows[grams], np.repeat(subword_updates, lengths, axis=0)
        )


def _sample_windows(
    windows: _Windows, logits: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample windows from each text in proportion to their odds, using the Gumbel-max trick."""
    last_window_indices = np.flatnonzero(np.diff(windows.text, append=-1))
    noisy_logits = logits + rng.gumbel(size=(_SAMPLES_PER_TEXT, len(logits)))
    return np.concatenate(
        [
            np.lexsort((sample, windows.text))[last_window_indices]
            for sample in noisy_logits
        ]
    )
