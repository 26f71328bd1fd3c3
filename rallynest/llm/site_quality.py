"""Hierarchical empirical Bayes document quality: combine a text's score with path-level and host-level priors.

A host's fraction of good documents is modelled as Beta distributed around the corpus mean, and a path's fraction
around its host's mean. Prior weights are estimated from the corpus by the method of moments. Sites with few
documents therefore shrink towards the parent level, while estimates for large sites are dominated by their own data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    when,
)

from rallynest.llm.documents import attach, unused_column_name
from rallynest.llm.text_quality import QualityModel, score_texts
from rallynest.operators.joins import skew_aware_join
from rallynest.sources.scratch import frees_scratch, materialize

# Bounds on the prior weight, in pseudo-documents. The maximum applies when sites vary no more than sampling noise.
MIN_PRIOR_WEIGHT = 1.0
MAX_PRIOR_WEIGHT = 1e6
# Clamp site priors at least this far from 0 and 1, so that a confident text score can still override them.
MIN_SITE_UNCERTAINTY = 1e-3


class Priors(NamedTuple):
    """The corpus-wide fraction of good documents, and the host and path prior weights in pseudo-documents."""

    mean: float
    host_weight: float
    path_weight: float


def parse_site(url: Column | str) -> dict[str, Column]:
    """Parse a URL into the ``host`` and ``path`` (first directory) for `judge_quality`. Malformed URLs give nulls."""
    return {
        "host": regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", ""),
        "path": regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1),
    }


@frees_scratch
def judge_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    least_quality: float = 0.5,
) -> DataFrame:
    """Add ``quality_score``, the probability that a document is good, and ``keep`` (score >= ``least_quality``).

    Also adds the model's ``text_score``, and ``host_quality`` and ``path_quality``, the leave-one-out posterior means
    over the site's documents. ``path_quality`` replaces the model's training prior in the final score.

    A null host falls back to the corpus mean, and a null path to the host estimate. A text that is null or has no
    words scores 0. All rows are counted and returned; input columns are preserved unless an output has the same name.
    Texts are scored twice so that only per-site aggregates are materialized. They are never shuffled unless the
    caller retains the text column.
    """
    site_key = struct(host.alias("host"), path.alias("path"))
    scored = score_texts(docs.select(site_key.alias("key"), "text"), model)
    path_stats = materialize(
        scored.groupBy("key").agg(
            count("*").alias("docs"), F.sum("text_score").alias("good")
        )
    )
    paths_with_host = path_stats.withColumn("host", col("key.host")).filter(
        col("host").isNotNull()
    )
    host_stats = paths_with_host.groupBy("host").agg(
        F.sum("docs").alias("host_docs"), F.sum("good").alias("host_good")
    )
    site_stats = materialize(
        skew_aware_join(paths_with_host, host_stats, ["host"]).withColumn(
            "path", col("key.path")
        )
    )
    priors = _estimate_priors(path_stats, host_stats, site_stats)

    stats_col_name = unused_column_name(docs)
    stats = col(stats_col_name)
    text_score = col("text_score")
    host_quality = _posterior_mean(
        stats["host_good"] - text_score,
        stats["host_docs"] - 1,
        lit(priors.mean),
        priors.host_weight,
    )
    num_other_docs = when(stats["path"].isNotNull(), stats["docs"] - 1)
    path_quality = _posterior_mean(
        stats["good"] - text_score, num_other_docs, host_quality, priors.path_weight
    )
    site_prior = greatest(
        lit(MIN_SITE_UNCERTAINTY), least(path_quality, lit(1 - MIN_SITE_UNCERTAINTY))
    )
    good_mass = text_score * site_prior / model.prior
    bad_mass = (1 - text_score) * (1 - site_prior) / (1 - model.prior)
    quality_score = F.round(good_mass / (good_mass + bad_mass), 9)
    output_columns = {
        "host_quality": F.round(host_quality, 9),
        "path_quality": F.round(path_quality, 9),
        "quality_score": quality_score,
        "keep": quality_score >= least_quality,
    }
    enriched = attach(
        score_texts(docs, model),
        site_key,
        site_stats,
        stats_col_name,
        counts=path_stats.withColumnRenamed("docs", "count"),
    )
    return enriched.withColumns(output_columns).drop(stats_col_name)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column, **options
) -> DataFrame:
    """Return the input rows, unchanged, that `judge_quality` flags as ``keep`` with the given ``options``."""
    wrapped = docs.select(
        struct("*").alias("row"), "text", host.alias("host"), path.alias("path")
    )
    return (
        judge_quality(wrapped, model, col("host"), col("path"), **options)
        .filter("keep")
        .select("row.*")
    )


def _posterior_mean(
    good_count: Column, docs: Column, prior: Column, weight: float
) -> Column:
    """Return the Beta posterior mean, falling back to the prior when counts are null."""
    return coalesce((good_count + weight * prior) / (docs + weight), prior)


def _estimate_priors(
    path_stats: DataFrame, host_stats: DataFrame, site_stats: DataFrame
) -> Priors:
    total_good, total_docs = path_stats.agg(F.sum("good"), F.sum("docs")).first()
    mean = total_good / total_docs if total_docs else 0.5
    host_weight = _estimate_prior_weight(
        host_stats, "host_good", "host_docs", lit(mean), lit(total_docs or 1)
    )
    sites_with_path = site_stats.filter(col("path").isNotNull())
    path_weight = _estimate_prior_weight(
        sites_with_path,
        "good",
        "docs",
        col("host_good") / col("host_docs"),
        col("host_docs"),
    )
    return Priors(mean, host_weight, path_weight)


def _estimate_prior_weight(
    groups: DataFrame,
    good_col: str,
    docs: str,
    parent_mean: Column,
    parent_size: Column,
) -> float:
    """Estimate the weight w of a Beta prior from the dispersion of groups around their parent mean m.

    The number of good documents out of n has variance n m (1 - m) (1 + (n - 1) / (w + 1)). A finite population
    correction accounts for the lower observed variance of groups that make up a large fraction of their parent.
    """
    group_size = col(docs)
    sampling_variance = parent_mean * (1 - parent_mean) * (1 - group_size / parent_size)
    observed_variance = (col(good_col) - group_size * parent_mean) ** 2 / group_size
    excess_variance, scale = (
        groups.filter(group_size > 1)
        .agg(
            F.sum(observed_variance - sampling_variance),
            F.sum(sampling_variance * (group_size - 1)),
        )
        .first()
    )
    if not scale or excess_variance <= 0:
        return MAX_PRIOR_WEIGHT
    return min(max(scale / excess_variance - 1, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
