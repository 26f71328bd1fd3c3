"""Backtest player ranking methods by how well they predict the next season's match winners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_add,
)

from rallynest.graph import Graph, pagerank
from rallynest.graph.leaders import RANK_DECIMALS
from rallynest.sources.scratch import materialize_if_needed
from rallynest.tour.majors import PAGERANK_TOLERANCE

RANKINGS = ("wins", "pagerank")


def backtest_rankings(graph: Graph, tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """Rank each season's players by wins and by PageRank, and evaluate both rankings on the next season's matches.

    Only matches between two distinct ranked players are evaluated. ``hit_rate`` is the fraction won by the
    higher-ranked player. A ranking tie counts as half a hit, so the random baseline is 0.5.
    """
    matches = graph.edges.filter(col("season").isNotNull()).select(
        "season", "src", "dst"
    )
    season_ranks = pagerank(
        Graph.spanned_by(matches, graph.vertices.select("id"), ["season"]).reverse(),
        tolerance,
    )
    prior_ranks = season_ranks.withColumns(
        {
            "season": try_add("season", lit(1)),
            "pagerank": F.round("pagerank", RANK_DECIMALS),
        }
    )
    triplets = Graph(
        materialize_if_needed(prior_ranks), matches.filter("src <> dst"), ("season",)
    ).triplets(*RANKINGS)

    def compute_metrics(ranking: str) -> Column:
        score_diff = col(f"src_{ranking}") - col(f"dst_{ranking}")
        match_count = count("*")
        hits = count_if(score_diff > 0)
        ties = count_if(score_diff == 0)
        return struct(
            lit(ranking).alias("ranking"),
            match_count.alias("matches"),
            hits.alias("hits"),
            ties.alias("ties"),
            ((hits + ties / 2) / match_count).alias("hit_rate"),
        )

    season_metrics = triplets.groupBy("season").agg(
        array(*map(compute_metrics, RANKINGS)).alias("outcomes")
    )
    return season_metrics.select("season", inline("outcomes"))
