"""Group stage analysis. The feed has no group assignments, so groups are inferred from who played whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, count_if, explode, lit, when

from rallynest.functions.text import matches_ignoring_case
from rallynest.graph import Graph, connected_components
from rallynest.graph.leaders import top_per_component
from rallynest.operators.filters import filter_with_fallback
from rallynest.operators.joins import skew_aware_join
from rallynest.sources.scratch import materialize_if_needed
from rallynest.tour.tables import EDITION_KEYS, Tour

# Matched case-insensitively anywhere in the round label, so 'Barrage' matches but 'Round-Robin' does not.
GROUP_ROUND_PATTERN = "round robin|rr|group"


def is_group_round(pattern: str = GROUP_ROUND_PATTERN) -> Column:
    """Check whether a match's ``round`` belongs to a group stage."""
    return matches_ignoring_case(col("round"), pattern)


def round_labels(matches: DataFrame, pattern: str = GROUP_ROUND_PATTERN) -> DataFrame:
    """Return the distinct round labels with a flag for group rounds."""
    return (
        matches.select("round")
        .distinct()
        .withColumn("is_group", is_group_round(pattern))
    )


def group_stage(
    edition_matches: DataFrame, pattern: str = GROUP_ROUND_PATTERN
) -> DataFrame:
    """Filter one edition's matches to group rounds, falling back to all its matches if there are none."""
    return filter_with_fallback(edition_matches, is_group_round(pattern))


def all_group_stages(tour: Tour, pattern: str = GROUP_ROUND_PATTERN) -> Graph:
    """Return the `group_stage` of every edition as a graph scoped by edition.

    Editions with group rounds are flagged first, so that the matches are joined only once.
    """
    key_cols = (
        ["tourn_id", col("season").alias("year")] if tour.by_season else ["tourn_id"]
    )
    stage_keys = (
        tour.matches.filter(is_group_round(pattern)).select(*key_cols).distinct()
    )
    editions = tour.editions.select(*EDITION_KEYS).join(
        stage_keys.selectExpr("*", "1 AS mark"), stage_keys.columns, "left"
    )
    matches = tour.matches_of(materialize_if_needed(editions)).filter(
        is_group_round(pattern) | col("mark").isNull()
    )
    stage_edges = matches.select(*EDITION_KEYS, "src", "dst")
    return Graph.spanned_by(
        materialize_if_needed(stage_edges), tour.players.select("id"), EDITION_KEYS
    )


def group_stage_sizes(tour: Tour, pattern: str = GROUP_ROUND_PATTERN) -> DataFrame:
    """Count the ``players`` with a profile and the ``matches`` in each edition's `group_stage`.

    Counts are computed for both the group rounds and the whole edition, and the final aggregation selects between
    them. This avoids joining a per-edition flag back to the matches.
    """
    matches = _flag_group_matches(tour, pattern)
    endpoints = matches.select(
        *EDITION_KEYS, "is_group", explode(array("src", "dst")).alias("id")
    )
    participants = endpoints.groupBy(*EDITION_KEYS, "id").agg(
        bool_or("is_group").alias("is_group")
    )
    players = skew_aware_join(
        participants, tour.players, ["id"], "left_semi", like=endpoints
    )
    is_match = col("is_match")
    is_group = col("is_group")
    has_groups = count_if(is_match & is_group) > 0

    def count_in_stage(condition: Column) -> Column:
        return when(has_groups, count_if(condition & is_group)).otherwise(
            count_if(condition)
        )

    return (
        matches.select(*EDITION_KEYS, "is_group", lit(True).alias("is_match"))
        .unionByName(
            players.select(*EDITION_KEYS, "is_group", lit(False).alias("is_match"))
        )
        .groupBy(*EDITION_KEYS)
        .agg(
            has_groups.alias("has_groups"),
            count_in_stage(~is_match).alias("players"),
            count_in_stage(is_match).alias("matches"),
        )
    )


def list_groups(members: DataFrame) -> DataFrame:
    """List players ordered by group, given the `connected_components` of one edition's group stage."""
    return members.select("component", "id", "name").orderBy("component", "id")


def select_qualifiers(members: DataFrame, k: int = 2) -> DataFrame:
    """Select the top ``k`` players per group, given the `connected_components` of one edition's group stage."""
    return top_per_component(members, k).select(
        "component", "place", "id", col("name").alias("player_name"), "wins"
    )


def edition_qualifiers(stages: Graph, k: int = 2) -> DataFrame:
    """Detect the groups in `all_group_stages` and select the top ``k`` players from each."""
    return top_per_component(connected_components(stages), k, EDITION_KEYS).select(
        *EDITION_KEYS,
        "component",
        col("component_size").alias("group_size"),
        "place",
        "id",
        "wins",
    )


def _flag_group_matches(tour: Tour, pattern: str) -> DataFrame:
    """Select each match's edition keys and player ids, with an ``is_group`` flag for group rounds."""
    matches = tour.matches_of(tour.editions)
    return materialize_if_needed(
        matches.select(
            *EDITION_KEYS, "src", "dst", is_group_round(pattern).alias("is_group")
        )
    )
