"""Clean raw listings into training data for the price model.

The price cutoff is the only fitted parameter. Once it is known, every rule is row-level, so the same functions work on
snapshots, incremental updates and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, when

from rallynest.functions.numbers import (
    cap_upper,
    parse_decimal,
    parse_money,
    parse_whole,
    zero_if_null,
)
from rallynest.functions.text import composite_key
from rallynest.operators.quantiles import exact_quantile, value_counts

CATEGORY_COLUMNS = ("neighbourhood", "room_type")
CUTOFF_QUANTILE = 0.95

# Parsers for the numeric columns that arrive as strings.
PARSERS = {
    "price": parse_money,
    "number_of_reviews": parse_whole,
    "minimum_nights": parse_whole,
    "reviews_per_month": parse_decimal,
    "calculated_host_listings_count": parse_decimal,
    "latitude": parse_decimal,
    "longitude": parse_decimal,
}

# Counts above these caps carry no additional information about the price.
CAPS = {"minimum_nights": 365, "calculated_host_listings_count": 100}

CLEAN_COLUMNS = (
    "listing_id",
    "id",
    "name",
    "host_name",
    *CATEGORY_COLUMNS,
    "last_review",
    "price",
    "log_price",
    "number_of_reviews",
    "reviews_per_month",
    "availability_365",
    "minimum_nights",
    "calculated_host_listings_count",
    "latitude",
    "longitude",
)


def parse_listings(raw_df: DataFrame) -> DataFrame:
    """Parse and cap the numeric columns without dropping any rows.

    The source id becomes ``listing_id``, and ``id`` becomes a composite key of the host id and source id.
    """
    numeric_cols = {name: parse(col(name)) for name, parse in PARSERS.items()}
    key_cols = {"listing_id": col("id"), "id": composite_key(col("host_id"), col("id"))}
    capped_cols = {name: cap_upper(col(name), cap) for name, cap in CAPS.items()}
    return raw_df.withColumns(numeric_cols | key_cols).withColumns(capped_cols)


def has_categories() -> Column:
    """Return a condition that is true when both neighbourhood and room type are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in CATEGORY_COLUMNS))


def price_cutoff(raw_df: DataFrame, quantile: float = CUTOFF_QUANTILE) -> float | None:
    """Compute the price above which a listing is an outlier, or None if no price can be parsed.

    The cutoff is the exact quantile over all listings with both categories, including zero and negative prices.
    """
    rows = exact_quantile(_price_counts(raw_df), quantile).collect()
    return rows[0]["value"] if rows else None


def build_cutoff_report(
    raw_df: DataFrame, quantile: float = CUTOFF_QUANTILE
) -> DataFrame:
    """Return one row with the number of parseable ``prices``, their ``price_cutoff`` and the ``kept_rows`` count."""
    counts = _price_counts(raw_df)
    valid_count = when(_is_valid_price(col("value"), col("cutoff")), col("rows"))
    return counts.withColumn("cutoff", exact_quantile(counts, quantile).scalar()).agg(
        zero_if_null(F.sum("rows")).alias("prices"),
        F.max("cutoff").alias("price_cutoff"),
        zero_if_null(F.sum(valid_count)).alias("kept_rows"),
    )


def clean(raw_df: DataFrame, cutoff: float | None) -> DataFrame:
    """Apply `parse_listings` and keep the rows with both categories and ``0 < price <= cutoff``.

    Prices are skewed, so the model's label ``log_price`` is their natural logarithm.
    """
    valid_df = parse_listings(raw_df).filter(
        has_categories() & _is_valid_price(col("price"), lit(cutoff))
    )
    labelled_df = valid_df.withColumn("log_price", log("price"))
    available_cols = labelled_df.columns
    return labelled_df.select(
        *(name for name in CLEAN_COLUMNS if name in available_cols)
    )


def clean_snapshot(raw_df: DataFrame) -> DataFrame:
    """Apply `clean` with a price cutoff computed from the same listings."""
    return clean(raw_df, price_cutoff(raw_df))


def get_rejected_listings(raw_df: DataFrame, cutoff: float | None) -> DataFrame:
    """Return the raw listings that `clean` drops, each with the first matching rejection ``reason``."""
    price = parse_money(col("price"))
    reason = (
        when(~has_categories(), "missing_category")
        .when(col("price").isNull(), "missing_price")
        .when(price.isNull(), "unreadable_price")
        .when(price <= 0, "non_positive_price")
        .otherwise("above_cutoff")
    )
    is_valid = has_categories() & _is_valid_price(price, lit(cutoff))
    return raw_df.filter(~is_valid.eqNullSafe(True)).withColumn("reason", reason)


def _price_counts(raw_df: DataFrame) -> DataFrame:
    return value_counts(raw_df.filter(has_categories()), parse_money(col("price")))


def _is_valid_price(price: Column, cutoff: Column) -> Column:
    return (price > 0) & (price <= cutoff)
