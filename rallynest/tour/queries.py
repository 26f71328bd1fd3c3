"""Tour reports over a directory containing ``player_overviews``, ``tournaments`` and ``match_scores``.

Queries that persist tables write them under ``output_dir``, or to a scratch directory if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rallynest.graph import (
    Graph,
    connected_components,
    converged_pagerank,
    store_subgraph,
)
from rallynest.graph.leaders import top_by_wins
from rallynest.sources.schemas import MATCH_SCORES, PLAYER_OVERVIEWS, TOURNAMENTS
from rallynest.sources.scratch import create_scratch_dir
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import read_table
from rallynest.tour import backtest, groups, intake, majors, players, results
from rallynest.tour.tables import (
    DEFAULT_REPORT_SCOPE,
    EDGE_COLUMNS,
    SEASON_EDGE_COLUMNS,
    ReportScope,
    Tour,
)


def prepared_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's vertices: one row per profile, with a full name and a parsed birth date."""
    return Tour(spark, data_dir).players


def prepared_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per edition in the calendar, including suspended and cancelled editions."""
    return Tour(spark, data_dir).editions


def matches_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's edges: each match left-joined to every edition of its tournament."""
    return Tour(spark, data_dir).all_matches().select(*EDGE_COLUMNS)


def matches_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the edge table, with each match joined only to its own season's edition."""
    edges = (
        Tour(spark, data_dir, by_season=True).all_matches().select(*SEASON_EDGE_COLUMNS)
    )
    return StoredTable(spark, output_dir or create_scratch_dir(spark)).replace(
        edges, partition_by=["season"]
    )


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player count, and the match count after joining to editions by id."""
    return Tour(spark, data_dir).size()


def season_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and approximate distinct player count per season and tournament type."""
    tour = Tour(spark, data_dir, by_season=True)
    return players.estimate_field_sizes(
        tour.matches_of(tour.editions), ["year", "tourn_type"]
    )


def edge_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid and quarantined matches, and return the ids and validation states of the quarantined ones."""
    scores, profiles = (
        read_table(spark, data_dir, spec) for spec in (MATCH_SCORES, PLAYER_OVERVIEWS)
    )
    stored_tables = intake.validate_edges(
        scores, profiles, output_dir or create_scratch_dir(spark)
    )
    return stored_tables["quarantine"].select(
        "match_id", "winner_id", "loser_id", "winner_state", "loser_state"
    )


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tournament's fan-out from joining on id alone, and its matches with no edition for their season."""
    tour = Tour(spark, data_dir)
    return intake.audit_edition_links(tour.matches, tour.editions)


def season_tournaments(
    spark: SparkSession, data_dir: str, focus: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the tournament names in the graph's edges for ``focus.year``."""
    return results.season_tournaments(Tour(spark, data_dir), focus.year)


def tournament_results(
    spark: SparkSession, data_dir: str, focus: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the showcase tournament's results with player names, starting with the final."""
    return results.tournament_results(Tour(spark, data_dir), focus.showcase, focus.year)


def title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each edition's champion in the corrected results with the title holder in the calendar."""
    return results.audit_titles(
        read_table(spark, data_dir, MATCH_SCORES),
        read_table(spark, data_dir, TOURNAMENTS),
    )


def results_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every edition's results with player names, partitioned by season, and return the archive."""
    return results.refresh_archive(
        Tour(spark, data_dir), output_dir or create_scratch_dir(spark)
    )


def tournament_rounds(
    spark: SparkSession, data_dir: str, focus: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the round labels of the tour finals with a flag for group rounds."""
    return groups.round_labels(Tour(spark, data_dir).edition(focus.finals, focus.year))


def group_stage_subgraph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    focus: ReportScope = DEFAULT_REPORT_SCOPE,
) -> DataFrame:
    """Write the vertices and edges of the tour finals' group stage, and return its players' records."""
    tour = Tour(spark, data_dir)
    edges = groups.group_stage(tour.edition(focus.finals, focus.year))
    return _records_with_size(
        store_subgraph(edges, tour.names, output_dir or create_scratch_dir(spark))
    )


def group_detection(
    spark: SparkSession, data_dir: str, focus: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the tour finals groups, inferred from the connected components of the group stage."""
    return groups.list_groups(_finals_groups(spark, data_dir, focus))


def group_qualifiers(
    spark: SparkSession, data_dir: str, focus: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the top two players by wins in each group of the tour finals."""
    return groups.select_qualifiers(_finals_groups(spark, data_dir, focus))


def edition_group_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each edition's group stage, or of the whole edition if it has none."""
    return groups.group_stage_sizes(Tour(spark, data_dir, by_season=True))


def edition_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two players by wins in each group of every edition."""
    return groups.edition_qualifiers(
        groups.all_group_stages(Tour(spark, data_dir, by_season=True))
    )


def major_tournaments(
    spark: SparkSession, data_dir: str, focus: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the major tournaments of ``focus.year``, identified by name."""
    return majors.major_names(Tour(spark, data_dir).editions, focus.year)


def major_subgraph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    focus: ReportScope = DEFAULT_REPORT_SCOPE,
) -> DataFrame:
    """Write the vertices and edges of majors identified by name, and return their players' records."""
    tour = Tour(spark, data_dir)
    edges = majors.matches_by_major_name(tour, focus.year).select(*EDGE_COLUMNS)
    return _records_with_size(
        store_subgraph(edges, tour.names, output_dir or create_scratch_dir(spark))
    )


def major_top_wins(
    spark: SparkSession, data_dir: str, focus: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the top ten players by wins in majors identified by name."""
    tour = Tour(spark, data_dir)
    return top_by_wins(majors.matches_by_major_name(tour, focus.year), tour.names, 10)


def major_top_pagerank(
    spark: SparkSession, data_dir: str, focus: ReportScope = DEFAULT_REPORT_SCOPE
) -> DataFrame:
    """Return the top ten players by winner-to-loser PageRank in majors identified by name."""
    tour = Tour(spark, data_dir)
    return majors.highest_pagerank(
        tour.subgraph(majors.matches_by_major_name(tour, focus.year))
    )


def season_major_top_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players by wins in majors identified by type."""
    tour = Tour(spark, data_dir, by_season=True)
    return top_by_wins(majors.matches_by_major_type(tour), tour.names, 10, per=["year"])


def season_major_top_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players by loser-to-winner PageRank in majors identified by type."""
    tour = Tour(spark, data_dir, by_season=True)
    season_graphs = tour.subgraph(majors.matches_by_major_type(tour), ["year"])
    return majors.highest_pagerank(season_graphs.reverse()).drop("name")


def surface_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two players by wins per season and surface."""
    tour = Tour(spark, data_dir, by_season=True)
    return top_by_wins(
        tour.matches_of(tour.editions), tour.names, 2, per=["year", "tourn_ground"]
    )


def win_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's overall rank by wins."""
    return players.win_ranking(Tour(spark, data_dir).graph("name"))


def player_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players who stayed, joined or left between consecutive seasons."""
    return players.season_turnover(Tour(spark, data_dir).graph())


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's loser-to-winner PageRank over all matches, within 0.1% of the exact solution."""
    return converged_pagerank(Tour(spark, data_dir).graph("name").reverse())


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the previous season's wins and PageRank each predict the match winner."""
    return backtest.backtest_rankings(Tour(spark, data_dir).graph())


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's connected component in the tour graph, and its size."""
    return connected_components(Tour(spark, data_dir).graph())


def components_by_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored connected components by load year, and return all yearly snapshots."""
    history = players.ComponentHistory(spark, output_dir or create_scratch_dir(spark))
    return history.catch_up(Tour(spark, data_dir).graph())


def _finals_groups(spark: SparkSession, data_dir: str, focus: ReportScope) -> DataFrame:
    tour = Tour(spark, data_dir)
    return connected_components(
        tour.subgraph(groups.group_stage(tour.edition(focus.finals, focus.year)))
    )


def _records_with_size(graph: Graph) -> DataFrame:
    tables = {"graph_players": graph.vertices, "graph_matches": graph.edges}
    return graph.vertices.withColumns(
        {name: df.agg(count("*")).scalar() for name, df in tables.items()}
    )
