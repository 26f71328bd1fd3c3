"""A document quality classifier that uses only text features: character, word and repetition statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rallynest.llm.arrays import to_list_array, offsets_to_row_indices
from rallynest.llm.documents import annotate, sample_labelled_documents
from rallynest.llm.ordinal import sigmoid
from rallynest.llm.words import Words

PROSE_PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    "\n",
    PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in PROSE_PUNCTUATION),
)
CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in char_class for char_class in CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)

# Each feature uses a linear spline with knots at these training quantiles, constant outside the boundary knots.
KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98, 1.0)
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """An additive logistic model. ``prior`` is the fraction of good documents in the training set."""

    knots: np.ndarray
    weights: np.ndarray
    prior: float

    def predict(self, texts: pa.Array) -> dict:
        """Compute the `score_texts` output column for a batch of texts."""
        words = Words(texts)
        scores = sigmoid(
            _build_design_matrix(_extract_features(words), self.knots) @ self.weights
        )
        return {"text_score": scores.round(12) * (np.diff(words.bounds) > 0)}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    most_examples: int = 20_000,
) -> QualityModel:
    """Fit a quality model on ``docs`` joined to ``labels`` by ``doc_id``. A ``label_col`` value above 0 means good.

    ``most_examples`` caps the number of labelled documents whose features, about a dozen each, are collected.
    Null ids, null labels and null or empty texts are skipped. Duplicate ids count once, with their highest label.
    With no labels, the model scores every text that contains words as 1.
    """
    labelled = sample_labelled_documents(docs, labels, label_col, most_examples).filter(
        "text <> ''"
    )
    sample = annotate(labelled, _extract_text_features, "measures array<double>")
    examples = sample.select("doc_id", "label", "measures").toArrow().sort_by("doc_id")
    if not examples.num_rows:
        return QualityModel(np.zeros((1, 1)), np.array([np.inf]), 0.5)
    is_good = examples["label"].to_numpy() > 0
    features = (
        examples["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(is_good), -1)
    )
    knots = np.quantile(features, KNOT_QUANTILES, axis=0)
    return QualityModel(
        knots,
        _fit_logistic(_build_design_matrix(features, knots), is_good),
        float(is_good.sum() + 1) / (len(is_good) + 2),
    )


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``text_score``, the probability that the whole text is good. A text that is null or has no words scores 0."""
    return annotate(docs, model.predict, "text_score double")


def _extract_features(words: Words) -> np.ndarray:
    """Compute length, character class ratio, mean word length and repetition features for each text."""
    byte_lengths = np.maximum(np.diff(words.offsets), 1)
    word_counts = np.maximum(np.diff(words.bounds), 1)
    byte_histograms = np.array(
        [
            np.bincount(words.raw[start:end], minlength=256)
            for start, end in pairwise(words.offsets)
        ]
    )
    vocabulary = words.vocabularies()
    max_term_counts = np.zeros(len(byte_lengths), np.int64)
    np.maximum.at(
        max_term_counts, offsets_to_row_indices(vocabulary.bounds), vocabulary.counts
    )
    return np.column_stack(
        [
            np.log(word_counts),
            byte_histograms @ CLASS_OF_BYTE / byte_lengths[:, None],
            np.log1p(
                np.bincount(words.rows, words.ends - words.starts, len(byte_lengths))
                / word_counts
            ),
            max_term_counts / word_counts,
            np.log1p(np.diff(vocabulary.bounds)) / np.log1p(word_counts),
            np.diff(words.shingles(3).bounds) / np.maximum(word_counts - 2, 1),
        ]
    )


def _extract_text_features(texts: pa.Array) -> dict:
    features = _extract_features(Words(texts))
    return {
        "measures": to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )
    }


def _build_design_matrix(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Return an intercept column and, for each feature, a ramp from 0 to 1 between each pair of adjacent knots."""
    widths = np.diff(knots, axis=0)
    ramps = (
        (features[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf)
    ).clip(0, 1)
    return np.column_stack([np.ones(len(features)), ramps.reshape(len(features), -1)])


def _fit_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised log loss by Newton's method, halving any step that increases the loss."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * (design @ weights)).sum()
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - RIDGE_PENALTY * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights
