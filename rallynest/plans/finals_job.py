"""The finals job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rallynest.finals import reports
from rallynest.graph import Graph
from rallynest.sources.schemas import FINALS_MATCHES, FINALS_PLAYERS
from rallynest.sources.store import write_tables
from rallynest.sources.tables import Inputs, read_table


def run_finals_job(
    spark: SparkSession, inputs: Inputs, output_dir: str, multiline: bool = True
) -> dict[str, DataFrame]:
    """Write all reports on ``finals_players`` and ``finals_matches``, and return them by name.

    Set ``multiline=False`` if every CSV record is a single line, so that files can be split across tasks.
    """
    players = FINALS_PLAYERS.complete(
        read_table(spark, inputs, FINALS_PLAYERS, multiline)
    )
    graph = Graph(players, read_table(spark, inputs, FINALS_MATCHES, multiline))
    outputs = write_tables(
        spark,
        output_dir,
        {
            "strength": lambda: reports.compute_player_pagerank(graph),
            "matches": graph.edges,
            "match_descriptions": lambda: reports.match_descriptions(graph),
            "group_standings": reports.group_standings(graph),
            "stage_winners": lambda: reports.stage_winners(graph),
            "total_points": reports.total_points(graph),
            "country_standings": lambda: reports.compute_country_standings(graph),
            "repeat_pairings": reports.repeat_pairings(graph.edges),
            "win_loss_sets": reports.win_loss_sets(graph),
        },
    )

    champion = reports.get_champion(outputs["total_points"])
    summary = (
        outputs["total_points"]
        .join(graph.records().drop("name", "country"), "id")
        .withColumn("is_champion", col("id") == champion.select("id").scalar())
        .join(outputs["strength"].drop("name", "country"), "id")
    )
    derived_reports = {
        "champion": champion,
        "strongest_players": reports.strongest_players(outputs["strength"]),
    }
    return outputs | write_tables(
        spark, output_dir, {**derived_reports, "player_summary": summary}
    )
