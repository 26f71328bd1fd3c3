"""Streaming jobs that clean listings and predict their prices.

The price cutoff and model fitted on the snapshot are saved on the first run and reloaded on restart, so all rows of a
table are processed consistently even if the snapshot changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallynest.listings import cleaning
from rallynest.operators.joins import with_salt
from rallynest.pricing.model import (
    DEFAULT_SETTINGS,
    MODEL_COLUMNS,
    PriceModel,
    TreeSettings,
    materialize_model_input,
)
from rallynest.sources.schemas import LISTING_UPDATES
from rallynest.sources.store import StoredTable, VersionedFolder
from rallynest.streaming.live import Feed, LiveTable, merge_feed


def live_clean_listings(
    spark: SparkSession, feed: Feed, snapshot: DataFrame, output_dir: str
) -> LiveTable:
    """Append the updates that pass cleaning, using the price cutoff computed from the raw ``snapshot``."""
    cutoff_table = StoredTable(spark, f"{output_dir}/price_cutoff")
    cutoff_df = (
        cutoff_table.read()
        if cutoff_table.exists()
        else cutoff_table.replace(cleaning.build_cutoff_report(snapshot))
    )
    cutoff = cutoff_df.first()["price_cutoff"]

    def clean_updates(updates: DataFrame) -> DataFrame:
        return cleaning.clean(updates, cutoff).select(*MODEL_COLUMNS)

    return merge_feed(spark, feed, LISTING_UPDATES, output_dir, prepare=clean_updates)


def live_prices(
    spark: SparkSession,
    feed: Feed,
    snapshot: DataFrame,
    output_dir: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Append a ``predicted_price`` for every update, including those that would fail cleaning.

    Uses the model saved under ``output_dir/model``, training one on the raw ``snapshot`` if none exists.
    """
    model_dir = f"{output_dir}/model"
    if not VersionedFolder(spark, model_dir).current():
        PriceModel.fit(
            materialize_model_input(cleaning.clean_snapshot(snapshot)), settings
        ).save(spark, model_dir)
    model = PriceModel.load(spark, model_dir)

    def predict_prices(updates: DataFrame) -> DataFrame:
        return model.score(cleaning.parse_listings(with_salt(updates))).select(
            "listing_id", "predicted_price"
        )

    return merge_feed(spark, feed, LISTING_UPDATES, output_dir, prepare=predict_prices)
