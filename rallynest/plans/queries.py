"""Entry points that run each job on a directory of input tables and return its summary.

Reports are written under ``output_dir``, or to a scratch directory if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallynest.plans.finals_job import run_finals_job
from rallynest.plans.pricing_job import run_pricing_job
from rallynest.plans.refresh_job import run_refresh_job
from rallynest.plans.run_all import run_jobs
from rallynest.plans.tour_job import run_tour_job
from rallynest.sources.scratch import create_scratch_dir


def finals_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the finals job and return each player's points, win-loss record and PageRank, with the champion flagged."""
    return run_finals_job(spark, data_dir, output_dir or create_scratch_dir(spark))[
        "player_summary"
    ]


def tour_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the tour job and return the size and the leader of the full graph, the group stage and the majors."""
    return run_tour_job(spark, data_dir, output_dir or create_scratch_dir(spark))[
        "graph_summary"
    ]


def tour_analysis_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like `tour_analysis`, with each match counted once and only for the edition of its own season."""
    return run_tour_job(
        spark, data_dir, output_dir or create_scratch_dir(spark), by_season=True
    )["graph_summary"]


def price_estimation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pricing job and return every cleaned listing, with predictions for the test set."""
    return run_pricing_job(spark, data_dir, output_dir or create_scratch_dir(spark))[
        "predictions"
    ]


def price_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the refresh job and return the test errors of the previous and refreshed models, flagging the live one."""
    return run_refresh_job(spark, data_dir, output_dir or create_scratch_dir(spark))[
        "comparison"
    ]


def all_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume all three jobs and return their input and output row counts."""
    return run_jobs(spark, data_dir, output_dir or create_scratch_dir(spark))
