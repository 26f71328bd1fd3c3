"""Streaming standings and rematch counts for the finals circuit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rallynest.finals.reports import with_player_pair
from rallynest.sources.schemas import FINALS_MATCHES
from rallynest.sources.store import MergeRule
from rallynest.streaming.live import (
    Feed,
    LiveTable,
    merge_batches,
    merge_feed,
    open_merged_table,
)


def live_standings(
    spark: SparkSession, feed: Feed, players: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain running ``wins`` and ``total_points`` for every player.

    All players start at zero and each micro-batch adds its own totals, so the stored table is the only state.
    """
    players = players.select("id", "name")
    merge_rule = MergeRule(["id", "name"], sums=["wins", "total_points"])

    def compute_batch_totals(matches: DataFrame) -> DataFrame:
        by_winner = matches.groupBy(col("src").alias("id"))
        return players.join(
            by_winner.agg(
                count("*").alias("wins"), F.sum("points").alias("total_points")
            ),
            "id",
        )

    standings = open_merged_table(spark, output_dir, merge_rule)
    if not standings.exists():
        standings.replace(players.selectExpr("*", "0L AS wins", "0L AS total_points"))
    return merge_feed(
        spark, feed, FINALS_MATCHES, output_dir, merge_rule, compute_batch_totals
    )


def live_rematches(spark: SparkSession, feed: Feed, output_dir: str) -> LiveTable:
    """Maintain the ``matches`` count for each pair of players who met more than once, regardless of the winner.

    A rematch can occur at any time, so pairs are never evicted from the streaming state. Each micro-batch writes only
    the pairs it updated.
    """
    pair_keys = ["player_a", "player_b"]
    matches = with_player_pair(feed.stream(spark, FINALS_MATCHES))
    counts = (
        matches.groupBy(*pair_keys)
        .agg(count("*").alias("matches"))
        .filter("matches > 1")
    )
    return merge_batches(counts, output_dir, MergeRule(pair_keys, maxima=["matches"]))
