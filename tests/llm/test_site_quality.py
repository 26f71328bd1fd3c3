"""Test the quality classifier on held-out texts, and site-level shrinkage and weighting. All sites are synthetic."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rallynest.llm import queries, site_quality
from rallynest.llm.schemas import DOCUMENTS, LABELS
from rallynest.llm.site_quality import drop_low_quality, judge_quality, parse_site
from rallynest.llm.text_quality import QualityModel, fit_quality, score_texts
from rallynest.session import create_literal_df
from rallynest.sources.tables import read_table
from tests.compare import assert_same_rows, largest_partition_fraction
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_adds_columns_to_any_table,
    collect_by_doc_id,
    make_documents,
    prose,
    with_clashing_columns,
)

QUALITY_SCHEMA = "doc_id bigint, quality int"
SINGLE_SITE_EXPRS = {"host": "'example.org'", "path": "string(NULL)"}


def junk(seed):
    return [prose(seed).replace(" ", "$$ "), prose(seed, 4).upper() * 20][seed % 2]


def single_site_columns():
    return {level: F.expr(expr) for level, expr in SINGLE_SITE_EXPRS.items()}


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark,
        [*map(junk, range(40)), *(prose(seed, 20 + 9 * seed) for seed in range(120))],
    )
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(160)] + [
        (None, 0),
        (50, None),
        (51, 0),
    ]
    return fit_quality(docs, create_literal_df(spark, labels, QUALITY_SCHEMA))


@pytest.fixture
def judge_scores(spark, monkeypatch):
    """Return a function that runs ``judge_quality`` on ``host, path, score`` rows with a stub classifier and a 0.5 prior."""
    monkeypatch.setattr(
        site_quality,
        "score_texts",
        lambda docs, _: docs.withColumn("text_score", col("text")),
    )

    def score_rows(rows):
        docs = create_literal_df(spark, rows, "host string, path string, text double")
        return judge_quality(
            docs, QualityModel(np.zeros(0), np.zeros(0), 0.5), col("host"), col("path")
        ).toPandas()

    return score_rows


def test_classifier_separates_held_out_prose_from_junk_using_full_text(spark, model):
    texts = [
        prose(500),
        prose(501, 100_000),
        junk(502),
        junk(503),
        prose(504, 500) + junk(506) * 300,
        None,
        "",
        "?!",
    ]
    scores = collect_by_doc_id(
        score_texts(make_documents(spark, texts), model), "text_score"
    )
    assert min(scores[:2]) > 0.5 > max(scores[2:]) and scores[5:] == [0, 0, 0]


def test_host_shrinkage_matches_true_beta_prior(judge_scores):
    rng = np.random.default_rng(0)
    rates = rng.beta(6, 2, 500)
    scored = judge_scores(
        [
            (str(host), None, float(x))
            for host in range(500)
            for x in rng.random(9) < rates[host]
        ]
    )
    leave_one_out_sums = scored.groupby("host").text.transform("sum") - scored.text
    assert scored.host_quality.to_numpy() == pytest.approx(
        (leave_one_out_sums + 6) / (8 + 6 + 2), abs=0.05
    )
    assert scored.path_quality.equals(scored.host_quality)


def test_borderline_text_uses_path_quality_and_sparse_path_falls_back_to_host(
    judge_scores,
):
    site_scores = {
        ("good", "news"): 0.95,
        ("good", "wiki"): 0.95,
        ("good", "ads"): 0.05,
        ("bad", "news"): 0.05,
    }
    background_rows = [
        (*site, score) for site, score in site_scores.items() for _ in range(60)
    ] + [("bad", "news", 0.9999)]
    sites = [
        *site_scores,
        ("good", "new"),
        ("bad", "new"),
        ("lone", "new"),
        (None, "news"),
    ]
    scored = judge_scores(background_rows + [(*site, 0.5) for site in sites]).fillna(
        "unknown"
    )
    borderline = scored[scored.text == 0.5].set_index(["host", "path"]).quality_score
    assert (
        borderline["good", "ads"] < 0.1
        and 0.6 < borderline["good", "new"] < 0.7
        and borderline["good", "news"] > 0.9
    )
    assert borderline["bad", "new"] < 0.15 and scored[scored.text > 0.99].keep.all()
    assert (
        borderline["lone", "new"]
        == borderline["unknown", "news"]
        == pytest.approx(scored.text.mean())
    )


def test_single_host_does_not_cause_partition_skew(uncoalesced, model):
    docs = uncoalesced.range(2_400, numPartitions=24).selectExpr(
        "id AS doc_id", "'Some words.' AS text"
    )
    assert (
        largest_partition_fraction(judge_quality(docs, model, **single_site_columns()))
        < 0.2
    )


def test_parse_site_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://WWW.Example.org/en/1?x=2",
        "http://blog.example.org/page.html",
        "not a url",
        None,
    ]
    sites = create_literal_df(spark, zip(urls), "url string").select(
        *parse_site("url").values()
    )
    assert_same_rows(
        sites,
        [("example.org", "en"), ("blog.example.org", ""), (None, None), (None, None)],
    )


def test_quality_scoring_handles_edge_cases_and_clashing_columns(at_scale, model):
    assert_adds_columns_to_any_table(
        partial(judge_quality, model=model, **single_site_columns()),
        make_documents(at_scale, EDGE_CASE_TEXTS),
    )


def test_untrained_model_keeps_documents_with_words_unchanged(spark):
    docs = with_clashing_columns(make_documents(spark, ["a word", None, "?!"]), "keep")
    untrained_model = fit_quality(docs, create_literal_df(spark, [], QUALITY_SCHEMA))
    assert_same_rows(
        drop_low_quality(docs, untrained_model, **single_site_columns()),
        docs.where("doc_id = 0"),
    )


def test_document_quality_is_accurate_on_held_out_sample_documents(spark, medium_data):
    labels = read_table(spark, medium_data, LABELS)
    inputs = {
        "documents": read_table(spark, medium_data, DOCUMENTS),
        "labels": labels.where("doc_id % 3 > 0"),
    }
    predictions = dict(
        queries.document_quality(spark, inputs).select("doc_id", "keep").collect()
    )
    assert (
        np.mean(
            [
                predictions[row.doc_id] == row.quality
                for row in labels.where("doc_id % 3 = 0").collect()
            ]
        )
        > 0.97
    )
