"""Feature, model and evaluation queries, fitted on a directory's ``listings`` and applied to its ``listing_updates``.

Queries that persist output write to ``output_dir``, or to a scratch directory if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallynest.listings import cleaning
from rallynest.listings.cleaning import CATEGORY_COLUMNS
from rallynest.pricing import evaluation
from rallynest.pricing.features import (
    NUMERIC_FEATURES,
    FeatureSpace,
    LabelCodes,
    impute_missing_values,
    fit_numeric_slots,
)
from rallynest.pricing.model import PriceModel, materialize_model_input
from rallynest.pricing.split import assign_split
from rallynest.pricing.tuning import tune
from rallynest.sources.schemas import LISTING_UPDATES, LISTINGS
from rallynest.sources.scratch import create_scratch_dir
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import read_table


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each update's neighbourhood and room type using codes fitted on the clean snapshot."""
    encoded_df = LabelCodes.learn(_clean_snapshot(spark, data_dir)).index(
        _all_updates(spark, data_dir)
    )
    return encoded_df.select(
        "listing_id", *CATEGORY_COLUMNS, "neighbourhood_idx", "room_type_idx"
    )


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's numeric features, with nulls imputed from the clean snapshot's means."""
    numeric_slots = fit_numeric_slots(_clean_snapshot(spark, data_dir))
    return impute_missing_values(_all_updates(spark, data_dir), numeric_slots).select(
        "listing_id", *NUMERIC_FEATURES
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each update's neighbourhood and room type using codes fitted on the clean snapshot."""
    encoded_df = LabelCodes.learn(_clean_snapshot(spark, data_dir)).one_hot(
        _all_updates(spark, data_dir)
    )
    return encoded_df.select("listing_id", "neighbourhood_vec", "room_type_vec")


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector slot's feature, label and mean, and the standard deviation used to scale it."""
    return FeatureSpace.learn(_clean_snapshot(spark, data_dir)).describe()


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each clean listing's scaled feature vector."""
    clean_df = _clean_snapshot(spark, data_dir)
    return FeatureSpace.learn(clean_df).scaled_entries(clean_df)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean listing to the test set or to one of the three validation folds."""
    return assign_split(_clean_snapshot(spark, data_dir)).select(
        "listing_id", "price", "is_test", "fold"
    )


def model_fit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit a default model on all clean listings, save it to ``model_dir`` if given, and return its fitted values."""
    train_df = materialize_model_input(_clean_snapshot(spark, data_dir))
    model = PriceModel.fit(train_df)
    if model_dir:
        model.save(spark, model_dir)
    return model.score(train_df).select(
        "listing_id", "log_price", "prediction", "predicted_price"
    )


def cv_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the eight candidates' cross-validation errors. Refit the best and save it to ``model_dir`` if given."""
    tuning_result = tune(_clean_snapshot(spark, data_dir))
    if model_dir:
        tuning_result.model.save(spark, model_dir)
    return tuning_result.cv_report()


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's validation error, and its test set RMSE and MAE on the original price scale."""
    return tune(_clean_snapshot(spark, data_dir)).metrics()


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten test listings with their actual prices and the tuned model's predictions."""
    return tune(_clean_snapshot(spark, data_dir)).sample()


def batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the snapshot, save and reload the ``model``, score all updates, and write the ``predictions``."""
    output_dir = output_dir or create_scratch_dir(spark)
    PriceModel.fit(materialize_model_input(_clean_snapshot(spark, data_dir))).save(
        spark, f"{output_dir}/model"
    )
    scored_df = PriceModel.load(spark, f"{output_dir}/model").score(
        _all_updates(spark, data_dir)
    )
    return StoredTable(spark, f"{output_dir}/predictions").replace(
        scored_df.select("listing_id", "predicted_price")
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the snapshot's overall and per-segment mean baselines on the updates."""
    return evaluation.baseline_errors(*_clean_snapshot_and_updates(spark, data_dir))


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the snapshot and return error metrics for the updates, by neighbourhood and room type."""
    snapshot_df, updates_df = _clean_snapshot_and_updates(spark, data_dir)
    return evaluation.errors_by_segment(
        PriceModel.fit(materialize_model_input(snapshot_df)).score(updates_df)
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each feature and label in a model trained on the snapshot."""
    return evaluation.feature_importances(_clean_snapshot(spark, data_dir))


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings per neighbourhood priced furthest below their out-of-fold predictions."""
    return evaluation.find_underpriced_listings(
        evaluation.score_out_of_fold(_clean_snapshot(spark, data_dir))
    )


def _clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_snapshot(read_table(spark, data_dir, LISTINGS))


def _all_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_listings(read_table(spark, data_dir, LISTING_UPDATES))


def _clean_snapshot_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Clean both tables using the snapshot's price cutoff."""
    snapshot_df, updates_df = (
        read_table(spark, data_dir, spec) for spec in (LISTINGS, LISTING_UPDATES)
    )
    cutoff = cleaning.price_cutoff(snapshot_df)
    return cleaning.clean(snapshot_df, cutoff), cleaning.clean(updates_df, cutoff)
