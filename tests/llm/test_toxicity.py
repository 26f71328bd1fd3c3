"""Tests for ordinal regression on synthetic data and for severity grading on held-out texts."""

from functools import partial

import numpy as np
import pytest

from rallynest.llm import ordinal, queries
from rallynest.llm.schemas import DOCUMENTS, LABELS
from rallynest.llm.toxicity import fit_severity, grade_severity
from rallynest.session import create_literal_df
from rallynest.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_adds_columns_to_any_table,
    collect_by_doc_id,
    make_documents,
    prose,
)

# Synthetic insults mapped to their grades, in order of increasing severity.
INSULTS = {"": 0, "dullwit": 1, "rotbrain": 2, "slimegut": 5}
GRADES_SCHEMA = "doc_id bigint, severity int"


def make_toxic_texts(seeds):
    return [
        f"{prose(seed, 30)} {list(INSULTS)[seed % 4].upper()}! {prose(-seed, 10)}"
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    grades = [(seed, list(INSULTS.values())[seed % 4]) for seed in range(240)]
    labels_df = create_literal_df(
        spark, [*grades, (3, 0), (None, 9), (4, None), (999, 9)], GRADES_SCHEMA
    )
    return fit_severity(make_documents(spark, make_toxic_texts(range(240))), labels_df)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.5, -1.5, 1.0, *[0] * 30])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((6_000, len(weights))) < 0.2
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    selected, fitted_weights, fitted_thresholds = ordinal.fit(
        *np.nonzero(features), grades, sparsity=2
    )
    assert selected.tolist() == [0, 1, 2]
    assert [*fitted_weights, *fitted_thresholds] == pytest.approx(
        [*weights[:3], *thresholds], abs=0.15
    )


@pytest.mark.parametrize(("dropout", "caught"), [(0.0, False), (0.25, True)])
def test_dropout_makes_one_signal_sufficient_when_positives_have_three(dropout, caught):
    rng = np.random.default_rng(0)
    grades = np.repeat([1, 0], [200, 1_800])
    signals = rng.permuted(np.arange(8) < 3 * grades[:, None], axis=1)
    noise = rng.random((len(grades), 50)) < 0.2
    selected, weights, thresholds = ordinal.fit(
        *np.nonzero(np.hstack([signals, noise])), grades, 0.5, dropout
    )
    assert selected.tolist() == [*range(8)]
    assert (weights > thresholds[0]).tolist() == [caught] * 8
    assert ordinal.grade_probabilities(np.zeros(1), thresholds)[0, 0] > 0.99


def test_predicts_grade_and_expected_severity_for_held_out_texts(spark, model):
    graded_df = grade_severity(
        make_documents(spark, make_toxic_texts(range(1_000, 1_040))), model
    )
    rows = collect_by_doc_id(
        graded_df, "grade", "expected_severity", "grade_probabilities"
    )
    assert [grade for grade, *_ in rows] == [*INSULTS.values()] * 10
    for grade, severity, probabilities in rows:
        assert sum(probabilities) == pytest.approx(1) and min(probabilities) >= 0
        assert (
            severity == pytest.approx(np.dot(probabilities, [0, 1, 2, 5]))
            and abs(severity - grade) < 0.3
        )


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    long_text = prose(1, 100_000)
    graded_df = grade_severity(
        make_documents(spark, [f"{long_text} slimegut", long_text, *EDGE_CASE_TEXTS]),
        model,
    )
    assert collect_by_doc_id(graded_df, "grade") == [5] + [0] * (
        1 + len(EDGE_CASE_TEXTS)
    )


def test_detects_insult_next_to_unicode_punctuation_and_symbols(spark, model):
    texts = [
        "“Slimegut”",
        "you—slimegut…",
        "😡slimegut😡",
        "¡SLIMEGUT!",
        "a\u00a0slimegut",
    ]
    assert collect_by_doc_id(
        grade_severity(make_documents(spark, texts), model), "grade"
    ) == [5] * len(texts)


def test_detects_unseen_insult_variant_by_stem(spark):
    texts = [f"{prose(seed, 30)} {f'grüm{seed}' * (seed % 2)}" for seed in range(62)]
    labels_df = create_literal_df(
        spark, [(seed, seed % 2) for seed in range(60)], GRADES_SCHEMA
    )
    docs_df = make_documents(spark, [*texts, texts[-1].upper()])
    assert collect_by_doc_id(
        grade_severity(docs_df, fit_severity(docs_df, labels_df)), "grade"
    )[60:] == [0, 1, 1]


def test_distinguishes_high_from_low_term_frequency(spark):
    texts = [
        f"{prose(seed, 40)} {'vermin ' * (1 + 3 * (seed % 2))}" for seed in range(62)
    ]
    labels_df = create_literal_df(
        spark, [(seed, seed % 2) for seed in range(60)], GRADES_SCHEMA
    )
    docs_df = make_documents(spark, [*texts, f"{prose(62, 5_000)} {'vermin ' * 4}"])
    assert collect_by_doc_id(
        grade_severity(docs_df, fit_severity(docs_df, labels_df)), "grade"
    )[60:] == [0, 1, 0]


def test_grade_severity_adds_columns_to_any_table(spark, model):
    assert_adds_columns_to_any_table(
        partial(grade_severity, model=model), make_documents(spark, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.0), ([(0, 3), (1, 3)], 3.0), ([(0, 0), (1, 4)], 2.0)],
)
def test_predicts_constant_without_informative_features(spark, labels, expected):
    docs_df = make_documents(spark, [None, ""])
    graded_df = grade_severity(
        docs_df, fit_severity(docs_df, create_literal_df(spark, labels, GRADES_SCHEMA))
    )
    assert collect_by_doc_id(graded_df, "expected_severity") == pytest.approx(
        [expected] * 2
    )


def test_fit_respects_training_example_limit(spark):
    labels_df = create_literal_df(
        spark, [(seed, seed) for seed in range(20)], GRADES_SCHEMA
    )
    assert (
        len(
            fit_severity(
                make_documents(spark, make_toxic_texts(range(20))),
                labels_df,
                most_examples=3,
            ).grades
        )
        == 3
    )


def test_recall_and_false_positive_rate_on_held_out_sample_documents(
    spark, medium_data
):
    labels_df = read_table(spark, medium_data, LABELS)
    inputs = {
        "documents": read_table(spark, medium_data, DOCUMENTS),
        "labels": labels_df.filter("doc_id % 4 > 0"),
    }
    predicted = dict(
        queries.toxicity_grades(spark, inputs).select("doc_id", "toxic").collect()
    )
    held_out = [
        (predicted[row.doc_id], row.toxic)
        for row in labels_df.filter("doc_id % 4 = 0").collect()
    ]
    assert np.mean([flagged for flagged, toxic in held_out if toxic]) > 0.75
    assert np.mean([flagged for flagged, toxic in held_out if not toxic]) < 0.02
