"""The refresh job: retrain the price model on current listings and promote it only if its test error is lower."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rallynest.functions.metrics import rmse
from rallynest.listings import cleaning
from rallynest.pricing.model import (
    DEFAULT_SETTINGS,
    PriceModel,
    TreeSettings,
    choose_fit_parallelism,
    materialize_model_input,
)
from rallynest.pricing.split import assign_split
from rallynest.session import create_literal_df, run_concurrently
from rallynest.sources.schemas import LISTING_UPDATES, LISTINGS
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import Inputs, read_table

log = logging.getLogger(__name__)

COMPARISON_SCHEMA = "model string, price_cutoff double, clean_rows bigint, test_rows bigint, log_rmse double, is_live boolean"


def run_refresh_job(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Compare a 'previous' model trained on ``listings`` with a 'refreshed' one with ``listing_updates`` upserted.

    Both are evaluated on the same test split of the current listings, and every version of those listings is excluded
    from training. Both are saved under ``models``. The one with the lower error (the previous one on a tie) is also
    saved under ``model``, where `PriceModel.load` and a live price table pick it up once the write completes. Writes
    and returns the test set ``predictions`` and the ``comparison``. See `read_table` for ``multiline``.
    """
    snapshot, updates = (
        read_table(spark, inputs, spec, multiline)
        for spec in (LISTINGS, LISTING_UPDATES)
    )
    merged_df = updates.unionByName(
        snapshot.join(updates.select("id"), "id", "left_anti"), allowMissingColumns=True
    )
    raw_dfs = {"previous": snapshot, "refreshed": merged_df}
    cutoffs = {name: cleaning.price_cutoff(df) for name, df in raw_dfs.items()}
    clean_dfs = {
        name: materialize_model_input(cleaning.clean(df, cutoffs[name]))
        for name, df in raw_dfs.items()
    }
    scored_df = test_df = assign_split(clean_dfs["refreshed"]).filter("is_test")

    train_dfs = (
        materialize_model_input(df.join(test_df, "listing_id", "left_anti"))
        for df in clean_dfs.values()
    )
    fit_tasks = (partial(PriceModel.fit, df, settings) for df in train_dfs)
    models = dict(
        zip(
            clean_dfs,
            run_concurrently(
                spark, fit_tasks, choose_fit_parallelism(clean_dfs["refreshed"])
            ),
        )
    )
    for name, model in models.items():
        model.save(spark, f"{output_dir}/models/{name}")
        scored_df = (
            model.score(scored_df)
            .drop("prediction")
            .withColumnRenamed("predicted_price", f"{name}_price")
        )
    columns = ["listing_id", "price", *(f"{name}_price" for name in models)]
    predictions = StoredTable(spark, f"{output_dir}/predictions").replace(
        scored_df.select(*columns)
    )

    rmse_exprs = (
        rmse(F.log("price"), F.log(f"{name}_price")).alias(name) for name in models
    )
    metrics = predictions.agg(count("*").alias("tested"), *rmse_exprs).first()
    live_name = (
        "refreshed"
        if metrics.tested and metrics.refreshed < metrics.previous
        else "previous"
    )
    log.info(
        "the %s model goes live after a test on %d listings", live_name, metrics.tested
    )
    models[live_name].save(spark, f"{output_dir}/model")
    rows = [
        (
            name,
            cutoffs[name],
            clean_dfs[name].count(),
            metrics.tested,
            metrics[name],
            name == live_name,
        )
        for name in models
    ]
    comparison = StoredTable(spark, f"{output_dir}/comparison").replace(
        create_literal_df(spark, rows, COMPARISON_SCHEMA)
    )
    return {"predictions": predictions, "comparison": comparison}
