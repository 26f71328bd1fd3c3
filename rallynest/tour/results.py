"""Tournament lists, match results with player names, the title audit and the results archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, when

from rallynest.graph import Graph
from rallynest.operators.joins import estimate_shuffle_partitions
from rallynest.operators.ranking import first_per_key, sort_rows
from rallynest.sources.schemas import MATCH_SCORES, TOURNAMENTS, require_columns
from rallynest.sources.scratch import is_broadcastable, materialize_if_needed
from rallynest.sources.store import YearlyTable
from rallynest.tour.tables import Tour, attach_editions

FINAL_ROUND = "Finals"
ARCHIVE_ORDER = ("year", "tourn_id", "round_order")
ARCHIVE_SCHEMA = (
    "tourn_id bigint, year int, tournament string, match_id bigint, round string, round_order int, "
    "winner string, loser string, score string"
)


def with_player_names(
    matches: DataFrame,
    players: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``winner`` and ``loser`` name columns. See `Graph.triplets` for ``how`` and ``like``."""
    triplets = Graph(players, matches).triplets("name", how=how, like=like, hashed=True)
    return triplets.withColumnsRenamed({"src_name": "winner", "dst_name": "loser"})


def season_tournaments(tour: Tour, year: int) -> DataFrame:
    """Return the distinct names of the editions in ``year`` that join to at least one match."""
    matches = (
        tour.matches.filter(col("season") == year) if tour.by_season else tour.matches
    )
    played_editions = tour.editions.filter(col("year") == year).join(
        matches.select("tourn_id").distinct(), "tourn_id"
    )
    return played_editions.select("tournament").distinct()


def tournament_results(tour: Tour, name: str, year: int) -> DataFrame:
    """Return a tournament's results with player names, sorted by round, final first. Empty for an unknown tournament."""
    results = with_player_names(
        materialize_if_needed(tour.edition(name, year)), tour.players
    )
    return sort_rows(
        results.select("year", "round", "round_order", "winner", "loser", "score"),
        ["round_order"],
    )


def audit_titles(scores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reconcile each edition's winner in the calendar with the winner derived from the raw results.

    Only the latest version of each match is used. If the edition's 'Finals' have one distinct winner, ``status`` is
    'confirmed', 'contradicted' or, when the calendar has no winner, 'results_only'. With multiple winners it is
    'ambiguous'; with none it is 'calendar_only' or 'no_title'.
    """
    require_columns(
        scores.columns, ["match_id", "season", "loaded_at"], MATCH_SCORES.name
    )
    require_columns(calendar.columns, ["winner_id"], TOURNAMENTS.name)
    finals = first_per_key(scores, ["match_id"], [desc("loaded_at")]).filter(
        col("tourn_round") == FINAL_ROUND
    )
    winners = finals.groupBy("tourn_id", col("season").alias("year")).agg(
        count("*").alias("finals"),
        F.min("winner_id").alias("first"),
        F.max("winner_id").alias("last"),
    )
    editions = calendar.selectExpr(
        "tourn_id",
        "tourn_start_year AS year",
        "tourn_name AS tournament",
        "winner_id AS calendar_winner_id",
    )
    calendar_winner = col("calendar_winner_id")
    result_winner = when(col("first") == col("last"), col("first"))
    status = (
        when(col("first") != col("last"), "ambiguous")
        .when(result_winner == calendar_winner, "confirmed")
        .when(result_winner != calendar_winner, "contradicted")
        .when(result_winner.isNotNull(), "results_only")
        .when(calendar_winner.isNotNull(), "calendar_only")
        .otherwise("no_title")
    )
    joined = editions.join(winners, ["tourn_id", "year"], "left").fillna(0, ["finals"])
    return joined.select(
        *editions.columns,
        "finals",
        result_winner.alias("result_winner_id"),
        status.alias("status"),
    )


def open_results_archive(spark: SparkSession, path: str) -> YearlyTable:
    """Open the results archive, which is read and refreshed by season."""
    return YearlyTable(spark, path, "year", ARCHIVE_SCHEMA)


def refresh_archive(
    tour: Tour, path: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Overwrite only the given seasons (all by default) and return the full archive.

    Each match is stored under its own season. Rows within an edition are sorted by round, final first, and an
    edition that is too large for one file spans consecutive files.
    """
    matches = (
        tour.matches
        if years is None
        else tour.matches.filter(col("season").isin(list(years)))
    )
    archive = open_results_archive(tour.spark, path)
    partitioned = _partition_by_edition(tour, matches, archive.schema.names)
    archive.replace(partitioned.sortWithinPartitions(*ARCHIVE_ORDER), years)
    return archive.read()


def _partition_by_edition(
    tour: Tour, matches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add player names and partition the matches by edition, range-partitioning skewed editions by round.

    The shuffle for the edition join already co-locates each edition's matches, so only editions that exceed the
    average row count per partition are shuffled again. There are fewer such editions than partitions, which bounds
    the number of keys collected and broadcast.
    """

    def enrich_and_sort(subset: DataFrame) -> DataFrame:
        enriched = attach_editions(
            with_player_names(subset, tour.players),
            tour.editions,
            by_season=True,
            like=subset,
        )
        return sort_rows(enriched.select(*columns), ARCHIVE_ORDER)

    keys = ["tourn_id", "season"]
    num_partitions = estimate_shuffle_partitions(matches, tour.editions)
    if num_partitions is None or is_broadcastable(tour.editions):
        return enrich_and_sort(matches)
    require_columns(matches.columns, ["season"], "matches linked by season")
    matches = matches.dropna(subset=keys)
    hot_keys = (
        matches.groupBy(*keys)
        .count()
        .filter(col("count") > matches.count() / num_partitions)
        .select(*keys)
        .toArrow()
    )
    hot_keys_df = broadcast(tour.spark.createDataFrame(hot_keys))
    non_skewed = with_player_names(
        matches.join(hot_keys_df, keys, "left_anti"), tour.players
    ).repartition(num_partitions, *keys)
    editions = tour.editions.withColumn("season", col("year")).hint("shuffle_hash")
    joined = non_skewed.join(editions, keys).select(*columns)
    return (
        joined.unionByName(
            enrich_and_sort(matches.join(hot_keys_df, keys, "left_semi"))
        )
        if hot_keys.num_rows
        else joined
    )
