"""Top-k rankings over a match graph. Ties are always broken by ascending id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from rallynest.operators.ranking import top_k

# Round scores to this many decimals so that floating-point noise does not break ties.
RANK_DECIMALS = 6


def top_by_wins(
    edges: DataFrame, players: DataFrame, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` known players by ``wins``, overall or ``per`` group of edges, with their ``place``.

    Wins are aggregated before the join to avoid skew: each player contributes only one row per group.
    """
    wins = edges.groupBy(*per, col("src").alias("id")).agg(count("*").alias("wins"))
    top_players = top_k(wins.join(players, "id"), [desc("wins"), "id"], k, per)
    return top_players.select(*per, "place", *players.columns, "wins")


def top_by_pagerank(ranks: DataFrame, k: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` vertices by ``pagerank``, overall or ``per`` graph, with their ``place``."""
    return top_k(ranks, [F.round("pagerank", RANK_DECIMALS).desc(), "id"], k, per)


def top_per_component(
    members: DataFrame, k: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` players by ``wins`` (including zero) in each ``component``, with their ``place``."""
    return top_k(members, [desc("wins"), "id"], k, per=[*scope, "component"])
