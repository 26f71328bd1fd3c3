"""Finals report queries over a directory containing the ``finals_players`` and ``finals_matches`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallynest.finals import reports
from rallynest.graph import Graph, connected_components
from rallynest.sources.schemas import FINALS_MATCHES, FINALS_PLAYERS
from rallynest.sources.tables import read_table


def read_circuit(spark: SparkSession, data_dir: str) -> Graph:
    """Read the circuit's players and matches as a single graph. A missing ``country`` defaults to null."""
    return Graph(
        FINALS_PLAYERS.complete(read_table(spark, data_dir, FINALS_PLAYERS)),
        all_matches(spark, data_dir),
    )


def all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all matches and their attributes, validated and cast to the table schema."""
    return read_table(spark, data_dir, FINALS_MATCHES)


def match_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match between known players, with their names and a description."""
    return reports.match_descriptions(read_circuit(spark, data_dir))


def group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total points per winner for each of the two group stages."""
    return reports.group_standings(read_circuit(spark, data_dir))


def stage_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner and points for every semi-final and final."""
    return reports.stage_winners(read_circuit(spark, data_dir))


def total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players sorted by total points, descending."""
    return reports.total_points(read_circuit(spark, data_dir))


def champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player with the most points across the circuit."""
    return reports.get_champion(total_points(spark, data_dir))


def country_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their players' total points, with each country's win-loss record, titles and top player."""
    return reports.compute_country_standings(read_circuit(spark, data_dir))


def repeat_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in which one player beat the other more than once."""
    return reports.repeat_pairings(all_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of players who met more than once, regardless of who won."""
    return reports.compute_head_to_head(all_matches(spark, data_dir))


def win_loss_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of players with a win, a loss, both, no wins and no losses."""
    return reports.win_loss_sets(read_circuit(spark, data_dir))


def strongest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the circuit's top three players by PageRank over loser-to-winner edges."""
    return reports.strongest_players(
        reports.compute_player_pagerank(read_circuit(spark, data_dir))
    )


def event_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's points champion and whether they won its final."""
    return reports.get_event_champions(read_circuit(spark, data_dir))


def event_strongest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's top three players by PageRank, using only that event's matches."""
    event_graphs = reports.split_by_event(read_circuit(spark, data_dir))
    return reports.strongest_players(
        reports.compute_player_pagerank(event_graphs), per=event_graphs.scope
    )


def event_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two players with the most wins in each detected group of every event."""
    return reports.get_event_qualifiers(read_circuit(spark, data_dir))


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's connected component in the circuit graph, and its size."""
    circuit = read_circuit(spark, data_dir)
    return connected_components(Graph(circuit.vertices.select("id"), circuit.edges))
