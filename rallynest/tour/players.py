"""Tour-wide player analytics: ranking, turnover and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    lit,
    make_date,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_add,
    when,
    xxhash64,
)

from rallynest.graph import Graph, connected_components, extend_components
from rallynest.operators.joins import skew_aware_join
from rallynest.operators.ranking import add_row_numbers
from rallynest.sources.scratch import frees_scratch, materialize_if_needed
from rallynest.sources.store import YearlyTable

# A sketch keeps 2 ** 14 hashes: exact up to that many players, and with a standard error of 0.8% beyond.
SKETCH_BITS = 14
MERGE_BRANCHES = 512


def estimate_field_sizes(matches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count ``matches`` and estimate distinct ``players`` per group, including players without a profile.

    Only fixed-size sketches are shuffled, and they are merged in two stages so that no task receives one from
    every input partition. Unlike a HyperLogLog sketch, a theta sketch gives the same estimate regardless of row
    order, partitioning or duplicates.
    """
    endpoints = matches.select(
        *group_keys, posexplode(array("src", "dst")).alias("end", "id")
    )
    # Hash the ids first because the sketch ignores empty strings, which are valid ids.
    sketch = theta_sketch_agg(when(col("id").isNotNull(), xxhash64("id")), SKETCH_BITS)
    merged_sketch = theta_union_agg("sketch", SKETCH_BITS)
    return (
        endpoints.withColumn("branch", spark_partition_id() % MERGE_BRANCHES)
        .groupBy(*group_keys, "branch")
        .agg(count_if(col("end") == 0).alias("matches"), sketch.alias("sketch"))
        .groupBy(*group_keys)
        .agg(
            F.sum("matches").alias("matches"),
            theta_sketch_estimate(merged_sketch).alias("players"),
        )
    )


def win_ranking(graph: Graph) -> DataFrame:
    """Rank players by wins descending, then id. ``place`` starts at 1 and has no gaps or ties."""
    return add_row_numbers(graph.records(), [desc("wins"), "id"])


def season_turnover(graph: Graph) -> DataFrame:
    """Classify players as 'stayed', 'joined' or 'left' for each season whose previous season also has matches."""
    matches = graph.edges.filter(col("season").isNotNull())
    next_season = try_add("season", lit(1))
    seasons = materialize_if_needed(matches.select("season").distinct())
    comparable_seasons = seasons.intersect(seasons.select(next_season))

    # Emit each appearance for its own season (years_ago = 0) and for the next season (years_ago = 1).
    appearances = matches.select(
        "season", explode(array("src", "dst")).alias("id")
    ).select(
        "id", posexplode(array("season", next_season)).alias("years_ago", "season")
    )
    status = (
        when(F.max("years_ago") == 0, "joined")
        .when(F.min("years_ago") == 1, "left")
        .otherwise("stayed")
    )
    comparable_appearances = skew_aware_join(
        appearances, comparable_seasons, ["season"], "left_semi"
    )
    statuses = comparable_appearances.groupBy("season", "id").agg(
        status.alias("status")
    )
    return statuses.join(graph.vertices, "id").select("season", "id", "status")


class ComponentHistory:
    """Snapshots of the player graph's connected components after each yearly load of matches.

    Edges are never deleted, so components can only merge. Each load can therefore be applied incrementally to the
    latest snapshot without rereading earlier matches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = YearlyTable(
            spark, path, "load_year", "load_year int, id string, component string"
        )

    @frees_scratch
    def apply_load(self, year: int, graph: Graph) -> None:
        """Merge one load into the latest snapshot and write the result to that year's partition.

        The latest load can be reapplied, with or without additional matches. Reapplying an older load is a no-op, and
        an older load that was never applied raises ``ValueError``.
        """
        stored_years = self.table.years()
        if stored_years and year < stored_years[-1]:
            if year not in stored_years:
                raise ValueError(
                    f"load {year} comes too late: load {stored_years[-1]} is already applied"
                )
            return
        components = (
            extend_components(self.table.read(stored_years[-1]), graph)
            if stored_years
            else connected_components(graph)
        )
        self.table.replace(components.withColumn("load_year", lit(year)), [year])

    def catch_up(self, graph: Graph) -> DataFrame:
        """Apply each calendar year of ``loaded_at``, starting with the latest stored year, and return the full history.

        The latest stored year is reprocessed because more data may have arrived since it was written.
        """
        stored_years = self.table.years()
        pending_edges = (
            graph.edges.filter(col("loaded_at") >= _year_start(stored_years[-1]))
            if stored_years
            else graph.edges
        )
        for (year,) in sorted(
            pending_edges.select(F.year("loaded_at")).distinct().dropna().collect()
        ):
            in_year = (col("loaded_at") >= _year_start(year)) & (
                col("loaded_at") < _year_start(year + 1)
            )
            self.apply_load(year, graph.filter_edges(in_year))
        return self.table.read()


def _year_start(year: int) -> Column:
    """Return the start of a year as a constant timestamp, so that filters can be pushed down to skip files."""
    return make_date(lit(year), lit(1), lit(1)).cast("timestamp_ntz")
