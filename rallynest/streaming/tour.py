"""Live tables over the tour's result feed, which can contain late, duplicate and corrected records.

When the players or editions table is too large to broadcast, hot keys are detected per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    struct,
)

from rallynest.operators.joins import with_salt
from rallynest.sources.schemas import MATCH_SCORES
from rallynest.sources.scratch import is_broadcastable, materialize
from rallynest.sources.store import MergeRule
from rallynest.streaming.live import (
    Feed,
    LiveTable,
    current_batch_id,
    merge_batches,
    merge_feed,
)
from rallynest.tour.results import with_player_names
from rallynest.tour.tables import attach_editions, prepare_matches

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def live_edges(
    spark: SparkSession,
    feed: Feed,
    players: DataFrame,
    editions: DataFrame,
    output_dir: str,
) -> LiveTable:
    """Append each incoming result to the edge table, with its season's edition and player names where available."""

    def build_edges(scores: DataFrame) -> DataFrame:
        matches = with_salt(prepare_matches(scores))
        named_matches = with_player_names(matches, players, how="left")
        return attach_editions(
            named_matches, editions, by_season=True, how="left", like=matches
        ).select(
            "match_id",
            "src",
            "dst",
            "winner",
            "loser",
            "tournament",
            "year",
            "tourn_ground",
            "round",
            "score",
        )

    return merge_feed(spark, feed, MATCH_SCORES, output_dir, prepare=build_edges)


def live_results(spark: SparkSession, feed: Feed, output_dir: str) -> LiveTable:
    """Upsert results by ``match_id``, keeping the row with the latest ``loaded_at`` regardless of arrival order."""
    return merge_feed(
        spark,
        feed,
        MATCH_SCORES,
        output_dir,
        MergeRule(["match_id"], latest="loaded_at"),
    )


def live_daily_counts(
    spark: SparkSession, feed: Feed, editions: DataFrame, output_dir: str
) -> LiveTable:
    """Count distinct ``matches``, total ``deliveries`` and ``late_deliveries`` per play date and surface.

    Late data is never dropped, so there is no watermark. For each match and date, the state tracks the editions and
    batches it appeared in; a match is counted for a surface in the first batch that maps it to that surface.
    Deduplication uses an aggregation rather than ``dropDuplicates`` so that duplicates are combined before the shuffle.
    """
    group_keys = ["play_date", "tourn_ground"]
    count_cols = ["deliveries", "late_deliveries"]
    scores = feed.stream(spark, MATCH_SCORES).filter(col("played_at").isNotNull())
    scores = scores.withColumn("play_date", col("played_at").cast("date"))
    grouped_scores = scores.withColumn("batch", current_batch_id()).groupBy(
        "play_date", "match_id"
    )
    occurrences = grouped_scores.agg(
        collect_set(struct("tourn_id", "season", "batch")).alias("sightings")
    )
    is_late = (
        expr(f"loaded_at > played_at + {LATENESS_THRESHOLD}")
        .eqNullSafe(True)
        .alias("is_late")
    )
    combined_df = occurrences.select(
        "play_date", "match_id", inline("sightings")
    ).unionByName(
        scores.select("play_date", "tourn_id", "season", is_late),
        allowMissingColumns=True,
    )

    def compute_batch_counts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Hot key detection rereads the batch, so materialize it to update the state only once.
        batch_df = (
            batch_df if is_broadcastable(editions) else with_salt(materialize(batch_df))
        )
        is_new = col("match_id").isNotNull() & (F.min("batch") == batch_id)
        return (
            attach_editions(batch_df, editions, by_season=True, how="left")
            .groupBy(*group_keys, "match_id")
            .agg(is_new.cast("bigint"), count("is_late"), count_if("is_late"))
            .toDF(*group_keys, "match_id", "matches", *count_cols)
            .drop("match_id")
        )

    return merge_batches(
        combined_df,
        output_dir,
        MergeRule(group_keys, sums=["matches", *count_cols]),
        compute_batch_counts,
    )
