"""Live table queries over a directory of input tables. Each processes all available files and returns its table.

Rerun with the same ``output_dir`` to process only new files. If it is omitted, a scratch directory is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallynest.sources.schemas import (
    FINALS_MATCHES,
    FINALS_PLAYERS,
    LISTING_UPDATES,
    LISTINGS,
    MATCH_SCORES,
)
from rallynest.sources.scratch import create_scratch_dir
from rallynest.sources.tables import read_table
from rallynest.streaming.finals import live_rematches, live_standings
from rallynest.streaming.listings import live_clean_listings, live_prices
from rallynest.streaming.live import Feed
from rallynest.streaming.tour import live_daily_counts, live_edges, live_results
from rallynest.tour.tables import Tour


def standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each finals player's wins and total points."""
    feed = Feed.of_table(spark, data_dir, FINALS_MATCHES)
    players = read_table(spark, data_dir, FINALS_PLAYERS)
    return live_standings(
        spark, feed, players, output_dir or create_scratch_dir(spark)
    ).catch_up()


def rematches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the pairs of finals players who played each other more than once."""
    feed = Feed.of_table(spark, data_dir, FINALS_MATCHES)
    return live_rematches(
        spark, feed, output_dir or create_scratch_dir(spark)
    ).catch_up()


def named_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all tour results, enriched with edition details and player names."""
    feed = Feed.of_table(spark, data_dir, MATCH_SCORES)
    tour = Tour(spark, data_dir)
    return live_edges(
        spark,
        feed,
        tour.players,
        tour.editions,
        output_dir or create_scratch_dir(spark),
    ).catch_up()


def daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tour matches, deliveries and late deliveries per play date and surface."""
    feed = Feed.of_table(spark, data_dir, MATCH_SCORES)
    tour = Tour(spark, data_dir)
    return live_daily_counts(
        spark, feed, tour.editions, output_dir or create_scratch_dir(spark)
    ).catch_up()


def current_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each tour result."""
    feed = Feed.of_table(spark, data_dir, MATCH_SCORES)
    return live_results(spark, feed, output_dir or create_scratch_dir(spark)).catch_up()


def clean_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return new and updated listings, cleaned using the snapshot's price cutoff."""
    feed = Feed.of_table(spark, data_dir, LISTING_UPDATES)
    snapshot = read_table(spark, data_dir, LISTINGS)
    return live_clean_listings(
        spark, feed, snapshot, output_dir or create_scratch_dir(spark)
    ).catch_up()


def priced_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a price for each new or updated listing, using a saved model trained on the snapshot."""
    feed = Feed.of_table(spark, data_dir, LISTING_UPDATES)
    snapshot = read_table(spark, data_dir, LISTINGS)
    return live_prices(
        spark, feed, snapshot, output_dir or create_scratch_dir(spark)
    ).catch_up()
