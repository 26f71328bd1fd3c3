"""Ingestion and data quality checks for the raw tour files, run before any graph is built."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from rallynest.functions.numbers import zero_if_null
from rallynest.operators.joins import skew_aware_join
from rallynest.operators.profiling import compute_column_counts
from rallynest.sources.csv_files import read_csv
from rallynest.sources.schemas import (
    MATCH_SCORES,
    PLAYER_OVERVIEWS,
    TOURNAMENTS,
    TableSpec,
    require_columns,
)
from rallynest.sources.scratch import materialize_if_needed
from rallynest.sources.store import StoredTable, write_tables
from rallynest.sources.tables import find_table_path

TOUR_TABLES = (PLAYER_OVERVIEWS, TOURNAMENTS, MATCH_SCORES)


def load_csv_files(
    spark: SparkSession, csv_dir: str, output_dir: str, multiline: bool = True
) -> DataFrame:
    """Load the tour's three CSV files or directories into typed tables, and return `compute_column_counts` for each.

    All three headers are checked for every declared column before anything is written. ``multiline`` is passed to
    `read_csv`.
    """
    tables = {
        spec.name: _read_csv_strict(
            spark, find_table_path(spark, csv_dir, spec), spec, multiline
        )
        for spec in TOUR_TABLES
    }
    stored_tables = write_tables(spark, output_dir, tables)
    reports = (
        compute_column_counts(df).select(lit(name).alias("table_name"), "*")
        for name, df in stored_tables.items()
    )
    return reduce(DataFrame.unionByName, reports)


def import_results(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Overwrite a typed table with a CSV export of match results, and return the table.

    The export must have one record per line, so that large files can be split across tasks. Raises an error if a
    declared column is missing from the header.
    """
    return StoredTable(spark, output_dir).replace(
        _read_csv_strict(spark, csv_path, MATCH_SCORES, multiline=False)
    )


def check_player_references(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``winner_state`` and ``loser_state`` to raw results: 'ok', 'missing' (null id) or 'unknown' (no profile).

    Only distinct ids are checked against the profiles. The results themselves are shuffled only if the set of unknown
    ids is too large to broadcast.
    """
    require_columns(scores.columns, ["winner_id", "loser_id"], MATCH_SCORES.name)
    require_columns(profiles.columns, ["player_id"], PLAYER_OVERVIEWS.name)
    player_ids = (
        scores.select(explode(array("winner_id", "loser_id")).alias("player_id"))
        .dropna()
        .distinct()
    )
    unknown_ids = materialize_if_needed(
        player_ids.join(profiles.select("player_id"), "player_id", "left_anti")
    )
    checked_df = scores
    for role in ("winner", "loser"):
        join_key = f"{role}_id"
        state_col = f"{role}_state"
        unknown_df = unknown_ids.select(
            col("player_id").alias(join_key), lit("unknown").alias(state_col)
        )
        default_state = when(col(join_key).isNull(), "missing").otherwise("ok")
        checked_df = skew_aware_join(
            checked_df, unknown_df, [join_key], "left", like=scores
        ).withColumn(state_col, coalesce(state_col, default_state))
    return checked_df.select(*scores.columns, "winner_state", "loser_state")


def validate_edges(
    scores: DataFrame, profiles: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write raw results to the ``edges`` table if both players have a profile, and to ``quarantine`` otherwise."""
    checked_df = materialize_if_needed(check_player_references(scores, profiles))
    is_valid = (col("winner_state") == "ok") & (col("loser_state") == "ok")
    tables = {
        "edges": checked_df.filter(is_valid).select(*scores.columns),
        "quarantine": checked_df.filter(~is_valid),
    }
    return write_tables(scores.sparkSession, output_dir, tables)


def audit_edition_links(matches: DataFrame, editions: DataFrame) -> DataFrame:
    """Report each tournament's fan-out from joining on id alone, and its matches with no edition for their season.

    Both tables are counted per tournament and season, so the fan-out join itself is never executed.
    """
    combined_df = matches.select(
        "tourn_id", "season", lit(True).alias("is_match")
    ).unionByName(
        editions.select(
            "tourn_id", col("year").alias("season"), lit(False).alias("is_match")
        )
    )
    season_counts = combined_df.groupBy("tourn_id", "season").agg(
        count_if("is_match").alias("played"), count_if(~col("is_match")).alias("held")
    )
    match_count = F.sum("played")
    edition_count = F.sum("held")
    return (
        season_counts.groupBy("tourn_id")
        .agg(
            match_count.alias("match_rows"),
            edition_count.alias("editions"),
            (match_count * greatest(edition_count, lit(1))).alias("edges_by_id"),
            zero_if_null(F.sum(when(col("held") == 0, col("played")))).alias(
                "without_edition"
            ),
        )
        .filter("match_rows > 0")
    )


def _read_csv_strict(
    spark: SparkSession, path: str, spec: TableSpec, multiline: bool
) -> DataFrame:
    """Read CSV data, requiring every declared column in the header."""
    return read_csv(
        spark, path, replace(spec, required=tuple(spec.types)), multiline
    ).select(*spec.types)
