"""Prepared tour tables and the two ways to join matches to the calendar.

An edition is a tournament in one season. Joining *by id* fans a match out to every edition of its tournament, so a
tournament with three editions yields three rows per match; it is the only option for feeds without a ``season``.
Joining *by season* links a match to its own edition only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rallynest.functions.numbers import zero_if_null
from rallynest.functions.text import full_name, parse_date
from rallynest.graph import Graph
from rallynest.operators.joins import skew_aware_join
from rallynest.sources.schemas import (
    MATCH_SCORES,
    PLAYER_OVERVIEWS,
    TOURNAMENTS,
    require_columns,
)
from rallynest.sources.scratch import materialize_if_needed
from rallynest.sources.tables import Inputs, read_table

MOST_IDS_IN_A_FILTER = 100
EDITION_KEYS = ("tourn_id", "year")
EDGE_COLUMNS = (
    "src",
    "dst",
    "tournament",
    "year",
    "round",
    "round_order",
    "score",
    "tourn_ground",
    "start_date",
)
SEASON_EDGE_COLUMNS = (
    "match_id",
    "season",
    "src",
    "dst",
    "tournament",
    "year",
    "round",
    "round_order",
    "score",
    "tourn_type",
    "tourn_ground",
)
MATCH_COLUMN_NAMES = {
    "winner_id": "src",
    "loser_id": "dst",
    "tourn_round": "round",
    "tourn_round_order": "round_order",
    "match_score": "score",
}


def prepare_players(profiles: DataFrame) -> DataFrame:
    """Convert raw player profiles to vertices with a full name and a parsed birth date."""
    return profiles.select(
        col("player_id").alias("id"),
        full_name("first_name", "last_name").alias("name"),
        parse_date(col("birthdate")).alias("birthdate"),
        "birthplace",
        "handedness",
    )


def prepare_editions(calendar: DataFrame) -> DataFrame:
    """Convert the raw calendar to editions. The source has no day, so ``start_date`` is a typed null placeholder."""
    return calendar.select(
        "tourn_id",
        col("tourn_name").alias("tournament"),
        col("tourn_start_year").alias("year"),
        "tourn_type",
        "tourn_ground",
        lit(None).cast("date").alias("start_date"),
    )


def prepare_matches(scores: DataFrame) -> DataFrame:
    """Convert the raw results feed (batch or streaming) to edges from winner to loser."""
    return scores.withColumnsRenamed(MATCH_COLUMN_NAMES)


def attach_editions(
    matches: DataFrame,
    editions: DataFrame,
    by_season: bool,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join prepared matches to ``editions``. See `skew_aware_join` for ``how`` and ``like``."""
    if not by_season:
        return skew_aware_join(matches, editions, ["tourn_id"], how, like, hashed=True)
    require_columns(matches.columns, ["season"], "matches linked by season")
    editions_with_season = editions.withColumn("season", col("year"))
    return skew_aware_join(
        matches, editions_with_season, ["tourn_id", "season"], how, like, hashed=True
    )


@dataclass(frozen=True)
class ReportScope:
    """The season and the two tournaments covered by the single-edition reports."""

    year: int = 2020
    finals: str = "Velmorra Tour Finals"
    showcase: str = "Quillmark Open"


DEFAULT_REPORT_SCOPE = ReportScope()


@dataclass(frozen=True)
class Tour:
    """A tour's three lazily loaded tables and the mode used to join matches to editions.

    Set ``multiline`` to False if no CSV record spans multiple lines, so that Spark can split files across tasks.
    """

    spark: SparkSession
    inputs: Inputs
    by_season: bool = False
    multiline: bool = True

    @cached_property
    def players(self) -> DataFrame:
        """One row per player profile."""
        return prepare_players(
            read_table(self.spark, self.inputs, PLAYER_OVERVIEWS, self.multiline)
        )

    @cached_property
    def names(self) -> DataFrame:
        """Each player's ``id`` and ``name``."""
        return self.players.select("id", "name")

    @cached_property
    def editions(self) -> DataFrame:
        """One row per tournament and year, including editions with no matches."""
        return prepare_editions(
            read_table(self.spark, self.inputs, TOURNAMENTS, self.multiline)
        )

    @cached_property
    def matches(self) -> DataFrame:
        """One row per ingested result, including duplicates and corrections."""
        return prepare_matches(
            read_table(self.spark, self.inputs, MATCH_SCORES, self.multiline)
        )

    def graph(self, *attributes: str) -> Graph:
        """Build the graph of all players and matches with the given vertex attributes, without joining the calendar."""
        return Graph(self.players.select("id", *attributes), self.matches)

    def subgraph(self, matches: DataFrame, scope: Sequence[str] = ()) -> Graph:
        """Build the winner-to-loser graph of ``matches``. Its vertices are the known players involved, with names."""
        return Graph.spanned_by(
            materialize_if_needed(matches.select(*scope, "src", "dst")),
            self.names,
            scope,
        )

    def all_matches(self) -> DataFrame:
        """Left-join all matches to their editions. Edition columns are null for unmatched rows."""
        return attach_editions(self.matches, self.editions, self.by_season, "left")

    def matches_of(self, editions: DataFrame) -> DataFrame:
        """Inner-join the matches to the given editions."""
        return attach_editions(self.matches, editions, self.by_season)

    def edition(self, name: str, year: int) -> DataFrame:
        """Return the matches of the editions with exactly this name and year."""
        editions = materialize_if_needed(
            self.editions.filter((col("tournament") == name) & (col("year") == year))
        )
        # A name usually maps to very few ids. A literal IN filter can be pushed down so the scan skips other tournaments.
        ids = [
            row.tourn_id
            for row in editions.select("tourn_id").take(MOST_IDS_IN_A_FILTER + 1)
        ]
        matches = (
            self.matches.filter(col("tourn_id").isin(ids))
            if len(ids) <= MOST_IDS_IN_A_FILTER
            else self.matches
        )
        return attach_editions(matches, editions, self.by_season).select(*EDGE_COLUMNS)

    def size(self) -> DataFrame:
        """Count the ``players`` and the rows of `all_matches`, pre-aggregating matches by join key."""
        keys = ["tourn_id", "season"] if self.by_season else ["tourn_id"]
        editions = self.editions.select("tourn_id", col("year").alias("season"))
        joined_counts = self.matches.groupBy(*keys).count().join(editions, keys, "left")
        match_count = joined_counts.agg(zero_if_null(F.sum("count"))).scalar()
        return self.players.agg(count("*").alias("players")).withColumn(
            "matches", match_count
        )
