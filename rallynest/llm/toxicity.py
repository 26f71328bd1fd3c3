"""Grade toxicity severity using ordinal regression on the terms in a text.

A term is a word or its stem; stems let different forms of a word share a weight. A term that is frequent in a text
adds a separate feature, which distinguishes heavy use of a word from incidental use in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rallynest.llm.arrays import (
    Bags,
    list_parent_indices,
    to_list_array,
    mix64,
    offsets_to_row_indices,
)
from rallynest.llm.documents import annotate, sample_labelled_documents
from rallynest.llm.ordinal import fit, grade_probabilities
from rallynest.llm.words import Words

STEM_CHARACTERS = 4
# Typographic quotes, dashes, emoji and similar characters, which `Words` would otherwise treat as part of a word.
NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]+"
# A term is frequent in a text if it occurs more than once and makes up at least this fraction of the words.
FREQUENT_TERM_FRACTION = 0.01


@dataclass(frozen=True)
class SeverityModel:
    """Hashed ``terms`` with one weight each, and the ordered ``thresholds`` between consecutive ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        """Compute the `grade_severity` output columns for a batch of texts."""
        term_sets = _extract_term_sets(texts)["terms"]
        term_indices = (
            pc.index_in(term_sets.flatten(), pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
        )
        scores = np.bincount(
            list_parent_indices(term_sets),
            np.append(self.weights, 0)[term_indices],
            len(texts),
        )
        probs = grade_probabilities(scores, self.thresholds)
        return {
            "expected_severity": probs @ self.grades,
            "grade": self.grades[np.searchsorted(self.thresholds, scores)],
            "grade_probabilities": to_list_array(
                probs.ravel(), np.arange(len(texts) + 1) * len(self.grades)
            ),
        }


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "severity",
    most_examples: int = 10_000,
    sparsity: float = 0.5,
    dropout: float = 0.25,
) -> SeverityModel:
    """Fit the integer grades in ``label_col`` (higher is more severe) on ``docs`` joined to ``labels`` by ``doc_id``.

    ``most_examples`` caps the number of labelled documents whose term sets are collected, which also bounds the model
    size. A higher ``sparsity`` keeps fewer terms. Null ids and grades are skipped, and duplicate ids count once, with
    their highest grade. With only one grade the model always predicts it; with no labels it predicts 0.

    ``dropout`` is the fraction of terms masked in training, so that a single insult is detected even if all examples
    contain several. It biases the model towards higher grades; 0 gives the best calibrated probabilities.
    """
    if not 0 <= dropout < 1:
        raise ValueError(f"dropout must be at least 0 and below 1, not {dropout}")
    sample = annotate(
        sample_labelled_documents(docs, labels, label_col, most_examples),
        _extract_term_sets,
        "terms array<bigint>",
    )
    examples = sample.select("doc_id", "label", "terms").toArrow().sort_by("doc_id")
    grades, ranks = np.unique(
        examples["label"].to_numpy().astype(np.int32), return_inverse=True
    )
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, np.int32)
        return SeverityModel(
            np.zeros(0, np.int64), np.zeros(0), np.zeros(0), constant_grade
        )
    term_sets = examples["terms"].combine_chunks()
    terms = term_sets.flatten().dictionary_encode()
    selected_terms, weights, thresholds = fit(
        list_parent_indices(term_sets),
        terms.indices.to_numpy(),
        ranks,
        sparsity,
        dropout,
    )
    return SeverityModel(
        terms.dictionary.to_numpy()[selected_terms], weights, thresholds, grades
    )


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade`` and the ``grade_probabilities``, lowest grade first.

    The full text is scored and a single occurrence of a term counts, so insults are not diluted in long texts.
    Case and punctuation are ignored in every script. A null or empty text scores like one with no weighted terms.
    All rows are returned; input columns are preserved unless an output has the same name. No shuffle is required.
    """
    return annotate(
        docs,
        model.predict,
        "expected_severity double, grade int, grade_probabilities array<double>",
    )


def _extract_term_sets(texts: pa.Array) -> dict:
    """Return the distinct hashed ``terms`` of each text, plus a second hash for each frequent term."""
    words = Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " ")
    )
    stems, _ = words.stems(STEM_CHARACTERS)
    bags = Bags.of(np.column_stack([words.hashes(), stems]).ravel(), 2 * words.bounds)
    min_counts = np.maximum(FREQUENT_TERM_FRACTION * np.diff(words.bounds), 2)
    frequent_indices = np.flatnonzero(
        bags.counts >= min_counts[offsets_to_row_indices(bags.bounds)]
    )
    terms = np.insert(
        bags.tokens, frequent_indices, mix64(bags.tokens[frequent_indices])
    )
    return {
        "terms": to_list_array(
            terms.view(np.int64),
            bags.bounds + np.searchsorted(frequent_indices, bags.bounds),
        )
    }
