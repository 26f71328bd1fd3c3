"""The pricing job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rallynest.listings import cleaning
from rallynest.operators.profiling import profile_columns
from rallynest.pricing.model import TreeSettings
from rallynest.pricing.tuning import PARAM_GRID, tune
from rallynest.sources.schemas import LISTINGS
from rallynest.sources.store import write_tables
from rallynest.sources.tables import Inputs, read_table

log = logging.getLogger(__name__)


def run_pricing_job(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str,
    grid: Sequence[TreeSettings] = PARAM_GRID,
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Profile and clean ``listings``, then tune and evaluate a price model. Write all reports and return them by name.

    The tuned model is saved alongside them under ``model``. Set ``multiline=False`` if every CSV record is a single
    line, so that files can be split across tasks.
    """
    raw_df = read_table(spark, inputs, LISTINGS, multiline)
    outputs = write_tables(
        spark,
        output_dir,
        {
            "profile": profile_columns(raw_df),
            "price_cutoff": cleaning.build_cutoff_report(raw_df),
        },
    )
    cutoff_row = outputs["price_cutoff"].first()
    log.info(
        "price cutoff %s keeps %d listings",
        cutoff_row["price_cutoff"],
        cutoff_row["kept_rows"],
    )
    outputs |= write_tables(
        spark,
        output_dir,
        {"clean_listings": cleaning.clean(raw_df, cutoff_row["price_cutoff"])},
    )

    result = tune(outputs["clean_listings"], grid)
    log.info(
        "best of %d candidates is %s, with validation RMSE %.4f",
        len(grid),
        result.best,
        result.cv_rmse[result.best],
    )
    result.model.save(spark, f"{output_dir}/model")
    return outputs | write_tables(
        spark,
        output_dir,
        {
            "cv_report": result.cv_report,
            "predictions": result.predictions,
            "metrics": result.metrics,
            "sample_predictions": result.sample,
        },
    )
