"""Model evaluation: baseline and per-segment error metrics, feature importances and underpriced listing detection."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    inline,
    lit,
    struct,
)

from rallynest.functions.metrics import mae, rmse
from rallynest.listings.cleaning import CATEGORY_COLUMNS
from rallynest.operators.joins import skew_aware_join
from rallynest.operators.ranking import top_k
from rallynest.pricing.model import (
    DEFAULT_SETTINGS,
    PriceModel,
    TreeSettings,
    choose_fit_parallelism,
    materialize_model_input,
)
from rallynest.pricing.split import FOLDS, fold_number
from rallynest.pricing.tuning import get_non_empty_folds
from rallynest.session import create_literal_df, run_concurrently
from rallynest.sources.scratch import materialize_if_needed


def baseline_errors(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Fit two baselines on clean training listings and compute their error metrics on a separate clean dataset.

    'overall' predicts the mean log price. 'segment' predicts the mean log price for the listing's neighbourhood and
    room type, falling back to the overall mean for segments not seen in training.
    """
    segment_stats_df = materialize_if_needed(
        train_df.groupBy(*CATEGORY_COLUMNS).agg(
            F.sum("log_price").alias("total"), count("*").alias("n")
        )
    )
    overall_mean = segment_stats_df.agg(F.sum("total") / F.sum("n")).scalar()
    scored_df = skew_aware_join(
        eval_df, segment_stats_df, CATEGORY_COLUMNS, "left"
    ).withColumn("overall", overall_mean)

    def build_metrics(baseline: str, prediction: Column) -> Column:
        return struct(
            lit(baseline).alias("baseline"),
            count("*").alias("scored_rows"),
            rmse(col("log_price"), prediction).alias("log_rmse"),
            *_price_errors(exp(prediction)),
        )

    segment_mean = coalesce(col("total") / col("n"), "overall")
    baseline_metrics = array(
        build_metrics("overall", col("overall")), build_metrics("segment", segment_mean)
    )
    return scored_df.agg(baseline_metrics.alias("baselines")).select(
        inline("baselines")
    )


def errors_by_segment(scored_df: DataFrame) -> DataFrame:
    """Aggregate prediction errors by neighbourhood and room type."""
    return scored_df.groupBy(*CATEGORY_COLUMNS).agg(
        count("*").alias("scored_rows"),
        avg("price").alias("mean_price"),
        *_price_errors(col("predicted_price")),
    )


def feature_importances(
    clean_df: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on clean listings and return each slot's importance: its share of the error reduction from tree splits."""
    model = PriceModel.fit(materialize_model_input(clean_df), settings)
    importances = model.trees.featureImportances
    importances_df = create_literal_df(
        clean_df.sparkSession,
        zip(importances.indices, importances.values),
        "slot int, importance double",
    )
    slots_df = model.space.describe().select("slot", "feature", "label")
    return slots_df.join(importances_df, "slot", "left").fillna(0.0, ["importance"])


def score_out_of_fold(
    clean_df: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS, folds: int = FOLDS
) -> DataFrame:
    """Score each clean listing with a model trained on the other folds to avoid target leakage."""
    input_df = materialize_model_input(clean_df).withColumn("fold", fold_number(folds))

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return PriceModel.fit(input_df.filter(~is_held_out), settings).score(
            input_df.filter(is_held_out)
        )

    tasks = (partial(score_fold, fold) for fold in get_non_empty_folds(input_df))
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            clean_df.sparkSession, tasks, choose_fit_parallelism(input_df)
        ),
    )


def find_underpriced_listings(scored_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` underpriced listings per neighbourhood, ranked by predicted price minus actual price."""
    price_gaps_df = scored_df.withColumn(
        "price_gap", col("predicted_price") - col("price")
    )
    ranked_df = top_k(
        price_gaps_df, [desc("price_gap"), "listing_id"], k, per=["neighbourhood"]
    )
    # Filter after ranking; otherwise Spark pushes the predicate below the model and scores the listings twice.
    return ranked_df.filter("price_gap > 0").select(
        "neighbourhood",
        "place",
        "listing_id",
        "room_type",
        "price",
        "predicted_price",
        "price_gap",
    )


def _price_errors(predicted_price: Column) -> list[Column]:
    price = col("price")
    return [
        rmse(price, predicted_price).alias("price_rmse"),
        mae(price, predicted_price).alias("price_mae"),
    ]
