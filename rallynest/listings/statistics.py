"""Listing price statistics and data quality metrics for numeric casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from rallynest.functions.numbers import parse_money
from rallynest.listings.cleaning import (
    CATEGORY_COLUMNS,
    CUTOFF_QUANTILE,
    PARSERS,
    has_categories,
)
from rallynest.operators.quantiles import exact_quantile, value_counts
from rallynest.session import create_literal_df


def audit_casts(raw_df: DataFrame) -> DataFrame:
    """Count ``missing``, ``converted`` and ``unreadable`` values per parsed column, with the most common invalid value.

    Lenient casts silently turn invalid values into null. This reports how often that happens.
    """
    cast_results = array(
        *(
            struct(
                lit(name).alias("column_name"),
                col(name).isNull().alias("is_missing"),
                when(parse(col(name)).isNull(), col(name)).alias("junk"),
            )
            for name, parse in PARSERS.items()
        )
    )
    counts_df = (
        raw_df.select(inline(cast_results))
        .groupBy("column_name", "is_missing", "junk")
        .count()
    )
    all_columns_df = create_literal_df(
        raw_df.sparkSession, [(name,) for name in PARSERS], "column_name string"
    )
    return (
        counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("sum(if(is_missing, count, 0)) AS missing"),
            expr("sum(if(NOT is_missing AND junk IS NULL, count, 0)) AS converted"),
            expr("sum(if(junk IS NOT NULL, count, 0)) AS unreadable"),
            expr(
                "min_by(junk, (-count, junk)) FILTER (WHERE junk IS NOT NULL) AS commonest_unreadable"
            ),
        )
    )


def approximate_cutoffs(
    raw_df: DataFrame,
    quantile: float = CUTOFF_QUANTILE,
    rank_error: float = 0.0005,
    most_sketches: int = 10_000,
) -> DataFrame:
    """Estimate the price cutoff per neighbourhood, plus an overall cutoff in a row with a null neighbourhood.

    This takes one pass and shuffles only sketches. Each estimate is an observed price whose rank among n prices
    is off by at most ``rank_error * n``. The input is coalesced to at most ``most_sketches`` partitions, which bounds
    the number of sketches a task has to merge per neighbourhood, regardless of the number of input files.
    """
    prices_df = raw_df.filter(has_categories()).select(
        "neighbourhood", parse_money(col("price")).alias("price")
    )
    cutoff = percentile_approx("price", quantile, round(1 / rank_error))
    return (
        prices_df.coalesce(most_sketches)
        .rollup("neighbourhood")
        .agg(count("price").alias("prices"), cutoff.alias("price_cutoff"))
        .filter("prices > 0")
    )


def summarise_prices(clean_df: DataFrame) -> DataFrame:
    """Compute price statistics per neighbourhood and room type. The median is exact and is an observed price."""
    medians_df = exact_quantile(
        value_counts(clean_df, col("price"), CATEGORY_COLUMNS), 0.5, CATEGORY_COLUMNS
    )
    stats_df = clean_df.groupBy(*CATEGORY_COLUMNS).agg(
        count("*").alias("listing_count"),
        avg("price").alias("mean_price"),
        stddev_samp("price").alias("stddev_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return stats_df.join(medians_df, list(CATEGORY_COLUMNS)).select(
        *CATEGORY_COLUMNS,
        "listing_count",
        "mean_price",
        "stddev_price",
        "min_price",
        col("value").alias("median_price"),
        "max_price",
    )
