"""The tour job."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from rallynest.graph import Graph, connected_components
from rallynest.graph.leaders import top_by_wins
from rallynest.session import run_concurrently
from rallynest.sources.scratch import materialize_if_needed
from rallynest.sources.store import write_tables
from rallynest.sources.tables import Inputs
from rallynest.tour import groups, majors, results
from rallynest.tour.tables import DEFAULT_REPORT_SCOPE, EDGE_COLUMNS, ReportScope, Tour

log = logging.getLogger(__name__)

Reports = dict[str, DataFrame]


def run_tour_job(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str,
    focus: ReportScope = DEFAULT_REPORT_SCOPE,
    by_season: bool = False,
    multiline: bool = True,
) -> Reports:
    """Write all reports on ``player_overviews``, ``tournaments`` and ``match_scores``, and return them by name.

    Matches are joined to editions by ID unless ``by_season`` is set. A tournament or year without matches produces
    empty reports. Set ``multiline=False`` if every CSV record is a single line, so that files can be split across
    tasks.
    """
    tour = Tour(spark, inputs, by_season, multiline)
    full_graph = Graph(tour.players, tour.all_matches().select(*EDGE_COLUMNS))
    finals_df = materialize_if_needed(tour.edition(focus.finals, focus.year))
    group_graph = tour.subgraph(groups.group_stage(finals_df))
    majors_graph = tour.subgraph(majors.matches_by_major_name(tour, focus.year))

    report_sets = run_concurrently(
        spark,
        [
            lambda: _write_tables(tour, full_graph, focus, output_dir),
            lambda: _write_group_reports(finals_df, group_graph, focus, output_dir),
            lambda: _write_major_reports(tour, majors_graph, output_dir),
        ],
    )
    outputs = {
        name: report
        for report_set in report_sets
        for name, report in report_set.items()
    }
    graphs = {
        "full": Graph(outputs["players"], outputs["matches"]),
        "group_stage": group_graph,
        "majors": majors_graph,
    }
    summary = reduce(
        DataFrame.unionByName,
        (_summarize_graph(tour, name, graph) for name, graph in graphs.items()),
    )
    return outputs | write_tables(spark, output_dir, {"graph_summary": summary})


def _write_tables(
    tour: Tour, full_graph: Graph, focus: ReportScope, output_dir: str
) -> Reports:
    return write_tables(
        tour.spark,
        output_dir,
        {
            "players": full_graph.vertices,
            "tournaments": tour.editions,
            "matches": full_graph.edges,
            "season_tournaments": results.season_tournaments(tour, focus.year),
            "showcase_results": lambda: results.tournament_results(
                tour, focus.showcase, focus.year
            ),
        },
    )


def _write_group_reports(
    finals_df: DataFrame, group_graph: Graph, focus: ReportScope, output_dir: str
) -> Reports:
    group_members = materialize_if_needed(connected_components(group_graph))
    outputs = write_tables(
        finals_df.sparkSession,
        output_dir,
        {
            "finals_rounds": groups.round_labels(finals_df),
            "groups": groups.list_groups(group_members),
            "qualifiers": groups.select_qualifiers(group_members),
        },
    )
    if outputs["finals_rounds"].filter("is_group").isEmpty():
        log.warning(
            "%s %d has no group round; all its matches stand in, so groups may merge",
            focus.finals,
            focus.year,
        )
    return outputs


def _write_major_reports(tour: Tour, majors_graph: Graph, output_dir: str) -> Reports:
    return write_tables(
        tour.spark,
        output_dir,
        {
            "major_top_wins": top_by_wins(majors_graph.edges, tour.names, 10),
            "major_top_pagerank": lambda: majors.highest_pagerank(majors_graph),
        },
    )


def _summarize_graph(tour: Tour, name: str, graph: Graph) -> DataFrame:
    """Return one row with the graph's size and the player with the most wins (null if no vertex has a win)."""
    leader = (
        top_by_wins(graph.edges, tour.names, 1)
        .select(struct("id", "name", "wins"))
        .scalar()
    )
    return (
        graph.size()
        .withColumn("leader", leader)
        .select(
            lit(name).alias("graph"),
            "players",
            "matches",
            *(
                col(f"leader.{field}").alias(f"leader_{field}")
                for field in ("id", "name", "wins")
            ),
        )
    )
