"""Listing queries over a directory that contains ``listings``, ``listing_updates`` or ``listing_lines``.

Queries that write tables use ``output_dir``, or a scratch directory if none is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rallynest.listings import cleaning, ingest, statistics
from rallynest.listings.snapshot import Snapshot
from rallynest.operators.profiling import profile_columns
from rallynest.sources.schemas import LISTING_LINES, LISTING_UPDATES, LISTINGS
from rallynest.sources.scratch import create_scratch_dir
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import read_table

log = logging.getLogger(__name__)


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw export lines into listings and quarantine tables, and return each line's parse result."""
    return ingest.ingest(
        spark,
        read_table(spark, data_dir, LISTING_LINES),
        output_dir or create_scratch_dir(spark),
    )


def csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each exported column from all its values."""
    return ingest.infer_types(read_table(spark, data_dir, LISTING_LINES))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of every raw column."""
    return profile_columns(read_table(spark, data_dir, LISTINGS))


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parseable, missing and unparseable values in each numeric column."""
    return statistics.audit_casts(read_table(spark, data_dir, LISTINGS))


def price_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 95th-percentile price cutoff and the number of listings it retains."""
    return cleaning.build_cutoff_report(read_table(spark, data_dir, LISTINGS))


def approximate_price_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th-percentile price in a single pass, overall and per neighbourhood."""
    return statistics.approximate_cutoffs(read_table(spark, data_dir, LISTINGS))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid listings, parsed and capped for modelling. Logs the cutoff and the retained row count."""
    raw_df = read_table(spark, data_dir, LISTINGS)
    report = cleaning.build_cutoff_report(raw_df).first()
    log.info(
        "price cutoff %s keeps %d listings", report["price_cutoff"], report["kept_rows"]
    )
    return cleaning.clean(raw_df, report["price_cutoff"])


def drop_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the full rows that cleaning rejects, each with a reason, and return their ids, prices and reasons."""
    raw_df = read_table(spark, data_dir, LISTINGS)
    quarantine = StoredTable(spark, output_dir or create_scratch_dir(spark))
    rejected_df = quarantine.replace(
        cleaning.get_rejected_listings(raw_df, cleaning.price_cutoff(raw_df))
    )
    return rejected_df.selectExpr("id AS listing_id", "price AS raw_price", "reason")


def neighbourhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, spread, minimum, maximum and median of cleaned prices per neighbourhood and room type."""
    return statistics.summarise_prices(
        cleaning.clean_snapshot(read_table(spark, data_dir, LISTINGS))
    )


def merged_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the updates into the stored snapshot, creating it if it does not exist, and return the result."""
    snapshot = Snapshot(spark, output_dir or create_scratch_dir(spark))
    snapshot.create(read_table(spark, data_dir, LISTINGS))
    return snapshot.merge(read_table(spark, data_dir, LISTING_UPDATES))
