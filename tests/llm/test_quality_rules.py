"""Tests for quality metrics and rule calibration.

Counts are checked against brute-force and SQL references, binomial bounds against exact fractions,
and the false rejection rate guarantee by simulation.
"""

import re
from fractions import Fraction
from itertools import accumulate
from math import comb
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from rallynest.llm import queries, sql
from rallynest.llm.quality_rules import (
    compute_allowances,
    apply_rules,
    calibrate,
    with_quality_metrics,
)
from rallynest.llm.schemas import LABELS
from rallynest.session import create_literal_df
from rallynest.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_adds_columns_to_any_table,
    collect_by_doc_id,
    make_documents,
    prose,
)

DEFAULT_COUNTS = {
    "n_words": 200,
    "word_chars": 1_000,
    "n_capitals": 0,
    "n_lines": 1,
    "n_dup_lines": 0,
    "n_repeat_words": 0,
}


def make_holdout(spark, rows):
    """Build a labelled holdout set from ``lang, n_symbols, quality`` rows, with all other metrics held constant."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = create_literal_df(
        spark,
        rows_with_ids,
        "doc_id bigint, lang string, n_symbols bigint, quality int",
    )
    return df.withColumns(
        {
            name: lit(value)
            for name, value in (DEFAULT_COUNTS | {"base_failed": False}).items()
        }
    )


def test_counts_match_brute_force_without_python_udfs(spark):
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "1",
        "#",
        "😀",
        "\xa0",
        "\x01",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
        " a b ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    unique_words = " ".join(f"w{index}" for index in range(50))
    texts += [
        "a a a",
        "a a a a",
        prose(1, 50_000) * 2,
        unique_words,
        f"{unique_words} {'x ' * 50}",
        f"{unique_words} {'x ' * 51}",
    ]
    metrics_df = with_quality_metrics(make_documents(spark, texts).repartition(2))
    expected = [brute_force.rule_counts(text) for text in texts]
    assert collect_by_doc_id(metrics_df, *expected[0]) == [
        tuple(counts.values()) for counts in expected
    ]
    assert [counts["base_failed"] for counts in expected[-3:]] == [False, False, True]
    assert not re.search("Python|Pandas|Arrow", physical_plan(metrics_df))


@pytest.mark.parametrize(("rate", "error"), [("0.05", "0.0125"), ("0.5", "0.000001")])
def test_allowances_are_exact_binomial_bounds(spark, rate, error):
    def compute_exact_bound(trials):
        numer, denom = Fraction(rate).as_integer_ratio()
        scaled_pmf = (
            comb(trials, count) * numer**count * (denom - numer) ** (trials - count)
            for count in range(trials + 1)
        )
        return next(
            count
            for count, tail in enumerate(accumulate(scaled_pmf))
            if tail > Fraction(error) * denom**trials
        )

    sizes = [1, 85, 86, 500, 7_000]
    result = compute_allowances(
        create_literal_df(spark, zip(sizes, sizes), "key int, good_labels long"),
        float(rate),
        float(error),
    )
    assert_same_rows(
        result, [(size, size, compute_exact_bound(size)) for size in sizes]
    )


def test_false_rejection_rate_stays_within_limit_in_every_stratum(spark):
    # Good documents score uniformly from 0 to 1 and bad ones at least 0.7, so cutoff c has a false rejection rate of 1 - c.
    rng = Random(0)
    rows = [
        (str(lang), rng.randint(1, 1_000), 1)
        for lang in range(30)
        for _ in range(1_000)
    ]
    rows += [
        (str(lang), rng.randint(700, 1_000), 0)
        for lang in range(30)
        for _ in range(1_000)
    ]
    holdout = make_holdout(spark, rows)
    cutoffs = calibrate(holdout, holdout, most_rejected=0.1).collect()
    assert len(cutoffs) == 30 and all(
        0.9 <= row.cutoff < 1 and row.bad_rejected > row.good_rejected
        for row in cutoffs
    )


def test_cutoffs_are_calibrated_per_stratum_given_enough_labels(at_scale):
    # Bounding false rejections at 5% with 95% confidence takes 59 good labels for one stratum, or 86 each for four.
    good_by_lang = {
        "prose": (10, 86),
        "code": (400, 86),
        None: (20, 86),
        "rare": (10, 85),
    }
    rows = [
        (lang, num_symbols, 1)
        for lang, (num_symbols, num_labels) in good_by_lang.items()
        for _ in range(num_labels)
    ]
    holdout = make_holdout(
        at_scale,
        rows + [(lang, 600, 0) for lang in good_by_lang] + [("prose", 900, None)],
    )
    cutoffs = calibrate(holdout.union(holdout), holdout.union(holdout))
    expected = [("prose", 0.305), ("code", 0.5), (None, 0.31)]
    assert_same_rows(
        cutoffs, [(lang, "symbols", cutoff, 86, 0, 1) for lang, cutoff in expected]
    )
    assert calibrate(holdout.where("lang = 'rare'"), holdout).count() == 1

    cases = [
        ("prose", 305),
        ("prose", 306),
        ("code", 450),
        (None, 450),
        ("rare", 999),
        ("unseen", 999),
    ]
    verdicts = collect_by_doc_id(
        apply_rules(make_holdout(at_scale, [(*case, None) for case in cases]), cutoffs),
        "kept",
        "failed_rules",
    )
    assert verdicts == [
        (True, []),
        (False, ["symbols"]),
        (True, []),
        (False, ["symbols"]),
        (True, []),
        (True, []),
    ]


def test_rejection_counts_exclude_documents_rejected_by_earlier_rules(spark):
    holdout = make_holdout(
        spark, [("en", 0, 1)] * 500 + [("en", 600, 0)] * 20 + [("en", 0, 0)] * 3
    )
    for capitals_predicate, expected in [
        ("n_symbols > 0", {"symbols": 20}),
        ("quality = 0", {"symbols": 20, "capitals": 3}),
    ]:
        metrics_df = holdout.withColumn(
            "n_capitals", expr(f"if({capitals_predicate} OR doc_id = 0, 900, 0)")
        )
        assert (
            dict(
                calibrate(metrics_df, holdout).select("rule", "bad_rejected").collect()
            )
            == expected
        )


def test_rules_handle_unlabelled_edge_cases_and_invalid_rate_raises(spark):
    def calibrate_and_apply(docs):
        metrics_df = with_quality_metrics(docs)
        return apply_rules(metrics_df, calibrate(metrics_df, make_holdout(spark, [])))

    assert_adds_columns_to_any_table(
        calibrate_and_apply,
        make_documents(spark, [prose(1), *EDGE_CASE_TEXTS]).withColumn(
            "lang", lit("en")
        ),
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        calibrate(make_holdout(spark, []), make_holdout(spark, []), most_rejected=0)


def test_rule_verdicts_match_sql_and_reject_low_quality_sample_documents(
    spark, medium_data
):
    verdicts = queries.rule_verdicts(spark, medium_data)
    assert_matches_sql(verdicts.drop("kept"), sql.RULE_COUNTS, medium_data)
    assert verdicts.where("kept AND base_failed").isEmpty()
    rejected = verdicts.where("NOT kept AND NOT base_failed").join(
        read_table(spark, medium_data, LABELS), "doc_id"
    )
    quality_labels = collect_by_doc_id(rejected, "quality")
    assert len(quality_labels) > 10 and sum(quality_labels) <= 1
