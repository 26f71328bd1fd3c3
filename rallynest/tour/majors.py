"""Major tournaments and their top players.

Majors are identified *by name* or *by type*. Matching by name misses majors whose name omits their category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rallynest.functions.text import contains_any
from rallynest.graph import Graph, pagerank
from rallynest.graph.leaders import top_by_pagerank
from rallynest.operators.joins import skew_aware_join
from rallynest.sources.scratch import materialize_if_needed
from rallynest.tour.tables import Tour

# Case-sensitive substrings that identify a major tournament.
MAJOR_TERMS = ("Grand Slam", "Masters", "500")
PAGERANK_TOLERANCE = 0.01


def major_names(
    editions: DataFrame, year: int, match_on: str = "tournament"
) -> DataFrame:
    """Return the distinct names of a year's editions whose ``match_on`` column contains any of `MAJOR_TERMS`."""
    is_major = (col("year") == year) & contains_any(col(match_on), MAJOR_TERMS)
    return editions.filter(is_major).select("tournament").distinct()


def matches_by_major_name(tour: Tour, year: int) -> DataFrame:
    """Return the matches of all editions whose name is in that year's `major_names`.

    Joining by id includes editions from any year. Joining by season includes only that year's editions.
    """
    candidates = tour.editions.filter(contains_any(col("tournament"), MAJOR_TERMS))
    if tour.by_season:
        return tour.matches_of(
            materialize_if_needed(candidates.filter(col("year") == year))
        )
    return tour.matches_of(
        materialize_if_needed(
            skew_aware_join(
                candidates,
                major_names(tour.editions, year),
                ["tournament"],
                "left_semi",
            )
        )
    )


def matches_by_major_type(tour: Tour) -> DataFrame:
    """Return the matches of every edition whose type is major."""
    return tour.matches_of(
        materialize_if_needed(
            tour.editions.filter(contains_any(col("tourn_type"), MAJOR_TERMS))
        )
    )


def highest_pagerank(
    graph: Graph, k: int = 10, tolerance: float = PAGERANK_TOLERANCE
) -> DataFrame:
    """Return the top ``k`` players by PageRank within each graph scope.

    Rank flows from winner to loser, so players who lose to many opponents score highest. Reverse the graph to measure
    strength.
    """
    top_players = top_by_pagerank(pagerank(graph, tolerance), k, graph.scope)
    return top_players.select(*graph.scope, "place", "id", "name", "pagerank")
