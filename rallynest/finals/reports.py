"""Reports on a finals graph.

Vertices have an ``id`` and a ``name``; edges have a stage in ``match_type``, the winner's ``points`` and, for the
per-event reports, a ``finals_id``. Every edge counts as a match, including duplicates, self-loops and wins over
unknown players.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from rallynest.functions.numbers import zero_if_null
from rallynest.functions.text import format_match_description
from rallynest.graph import Graph, connected_components, pagerank
from rallynest.graph.leaders import top_by_pagerank, top_per_component
from rallynest.operators.joins import skew_aware_join
from rallynest.operators.ranking import first_per_key, add_row_numbers

GROUP_STAGES = ("G1", "G2")
FINAL = "F"
KNOCKOUT_STAGES = ("S", FINAL)
PAGERANK_TOLERANCE = 0.001


def match_descriptions(circuit: Graph) -> DataFrame:
    """Return each match between two known players with a one-sentence description."""
    return circuit.triplets("name").select(
        "src",
        "dst",
        col("src_name").alias("winner"),
        col("dst_name").alias("loser"),
        "match_type",
        format_match_description("src_name", "dst_name", "match_type").alias(
            "description"
        ),
    )


def group_standings(circuit: Graph, stages: Sequence[str] = GROUP_STAGES) -> DataFrame:
    """Sum each winner's points per stage, highest first. Players with no wins in a stage are omitted from it."""
    points = (
        _get_stage_wins(circuit, stages)
        .groupBy("match_type", "id")
        .agg(F.sum("points").alias("total_points"))
    )
    return (
        points.join(circuit.vertices, "id")
        .select("match_type", "id", "name", "total_points")
        .orderBy("match_type", desc("total_points"), "id")
    )


def stage_winners(circuit: Graph, stages: Sequence[str] = KNOCKOUT_STAGES) -> DataFrame:
    """Return the winner and points for every match in the given stages, plus ``finals_id`` if the edges have it."""
    event_cols = ["finals_id"] if "finals_id" in circuit.edges.columns else []
    winners = skew_aware_join(
        _get_stage_wins(circuit, stages), circuit.vertices, ["id"]
    )
    return winners.select(*event_cols, "match_type", "id", "name", "points")


def total_points(circuit: Graph) -> DataFrame:
    """Return all players sorted by total points, descending. Players with no points get 0."""
    points = circuit.edges.groupBy(col("src").alias("id")).agg(
        F.sum("points").alias("points")
    )
    return (
        circuit.vertices.join(points, "id", "left")
        .select("id", "name", zero_if_null("points").alias("total_points"))
        .orderBy(desc("total_points"), "id")
    )


def get_champion(totals: DataFrame) -> DataFrame:
    """Return the player with the most points from `total_points`, whether or not they won a final."""
    return totals.orderBy(desc("total_points"), "id").limit(1)


def compute_country_standings(circuit: Graph) -> DataFrame:
    """Rank each vertex ``country`` by its players' total points, with its win-loss record, titles and top player.

    A null country forms its own group and sorts last in a tie. Unknown players' wins and losses are excluded.
    """
    endpoints = circuit.edges.selectExpr(
        "stack(2, src, true, dst, false) AS (id, won)", "points", "match_type"
    )
    won = col("won")
    metrics = {
        "wins": count_if(won),
        "losses": count_if(~won),
        "total_points": F.sum(when(won, col("points"))),
        "titles": count_if(won & (col("match_type") == FINAL)),
    }
    stats = endpoints.groupBy("id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    players = (
        circuit.vertices.select("id", "name", "country")
        .join(stats, "id", "left")
        .fillna(0, list(metrics))
    )
    countries = players.groupBy("country").agg(
        count("*").alias("players"),
        *(F.sum(name).alias(name) for name in metrics),
        F.min(struct(-col("total_points"), "id", "name")).alias("leader"),
    )
    return add_row_numbers(
        countries, [desc("total_points"), asc_nulls_last("country")]
    ).selectExpr(
        "country",
        "int(place) AS place",
        "players",
        *metrics,
        "leader.id AS leader_id",
        "leader.name AS leader_name",
    )


def repeat_pairings(matches: DataFrame) -> DataFrame:
    """Find pairs in which ``src`` beat ``dst`` more than once. See `compute_head_to_head` for unordered pairs."""
    return (
        matches.groupBy("src", "dst")
        .agg(count("*").alias("matches"))
        .filter("matches > 1")
    )


def with_player_pair(matches: DataFrame) -> DataFrame:
    """Add ``player_a`` (the smaller id) and ``player_b`` (the larger id) to each match, regardless of who won."""
    return matches.withColumns(
        {"player_a": least("src", "dst"), "player_b": greatest("src", "dst")}
    )


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of players who met more than once."""
    return (
        with_player_pair(matches)
        .groupBy("player_a", "player_b")
        .agg(
            count("*").alias("matches"),
            count_if(col("src") == col("player_a")).alias("a_wins"),
        )
        .filter("matches > 1")
        .withColumn("b_wins", col("matches") - col("a_wins"))
    )


def win_loss_sets(circuit: Graph) -> DataFrame:
    """Return ``set_name, id`` rows for players with a win, a loss, both, no wins and no losses.

    The last two sets contain only known players, including those with no matches. All five share a single shuffle.
    """
    player_roles = circuit.edges.selectExpr(
        "stack(2, src, 'winner', dst, 'loser') AS (id, role)"
    ).unionByName(circuit.vertices.select("id", lit("player").alias("role")))
    has_win, has_loss, is_known = (
        bool_or(col("role") == role) for role in ("winner", "loser", "player")
    )
    set_conditions = {
        "with_win": has_win,
        "with_loss": has_loss,
        "with_both": has_win & has_loss,
        "winless": is_known & ~has_win,
        "unbeaten": is_known & ~has_loss,
    }
    set_names = array_compact(
        array(*(when(condition, name) for name, condition in set_conditions.items()))
    )
    return (
        player_roles.groupBy("id")
        .agg(set_names.alias("sets"))
        .select(explode("sets").alias("set_name"), "id")
    )


def compute_player_pagerank(
    circuit: Graph, tolerance: float = PAGERANK_TOLERANCE
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, so wins against strong players carry more weight."""
    return pagerank(circuit.reverse(), tolerance)


def strongest_players(
    scores: DataFrame, k: int = 3, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` players by `compute_player_pagerank` score, overall or grouped by the ``per`` columns."""
    return top_by_pagerank(scores, k, per).select(
        *per, "place", "id", "name", "pagerank"
    )


def split_by_event(circuit: Graph) -> Graph:
    """Split the circuit into one subgraph per event, each containing the known players who took part."""
    return Graph.spanned_by(
        circuit.edges, circuit.vertices.select("id", "name"), ["finals_id"]
    )


def get_event_champions(circuit: Graph) -> DataFrame:
    """Return the known player with the most points in each event and whether they also won its final."""
    endpoints = circuit.edges.selectExpr(
        "finals_id",
        "stack(2, src, points, match_type, dst, 0, NULL) AS (id, points, won)",
    )
    event_totals = endpoints.groupBy("finals_id", "id").agg(
        F.sum("points").alias("total_points"),
        bool_or(col("won").eqNullSafe(FINAL)).alias("won_final"),
    )
    known_player_totals = skew_aware_join(
        event_totals, circuit.vertices, ["id"], like=endpoints
    )
    champions = first_per_key(
        known_player_totals, ["finals_id"], [desc("total_points"), "id"]
    )
    return champions.select("finals_id", "id", "name", "total_points", "won_final")


def get_event_qualifiers(
    circuit: Graph, stages: Sequence[str] = GROUP_STAGES, k: int = 2
) -> DataFrame:
    """Return the top ``k`` players per group. Groups are the connected components of an event's group-stage matches."""
    event_graphs = split_by_event(circuit.filter_edges(col("match_type").isin(*stages)))
    qualifiers = top_per_component(
        connected_components(event_graphs), k, event_graphs.scope
    )
    return qualifiers.select("finals_id", "component", "place", "id", "name", "wins")


def _get_stage_wins(circuit: Graph, stages: Sequence[str]) -> DataFrame:
    return circuit.edges.filter(col("match_type").isin(*stages)).withColumnRenamed(
        "src", "id"
    )
