"""Hyperparameter tuning for gradient-boosted trees using cross-validation.

Produces the same scores as a plain grid search for about half the work. Features are fitted once per fold rather than
once per candidate. Since boosting only appends trees, candidates that differ only in ``max_iter`` are all evaluated
from the model with the most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from rallynest.functions.metrics import mae, rmse
from rallynest.pricing.model import (
    PriceModel,
    TooFewListingsError,
    TreeSettings,
    choose_fit_parallelism,
    materialize_model_input,
    training_set,
)
from rallynest.pricing.split import assign_split
from rallynest.session import create_literal_df, run_concurrently

PARAM_GRID = tuple(
    TreeSettings(*values) for values in product((30, 50), (5, 7), (0.05, 0.1))
)


@dataclass(frozen=True)
class TunedModel:
    """The best model refitted on the full training set, each candidate's validation RMSE, and the split dataset."""

    model: PriceModel
    best: TreeSettings
    cv_rmse: dict[TreeSettings, float]
    rows: DataFrame

    def cv_report(self) -> DataFrame:
        """Return each candidate's mean validation RMSE on the log scale, flagging the best."""
        return create_literal_df(
            self.rows.sparkSession,
            [
                (*astuple(settings), error, settings == self.best)
                for settings, error in self.cv_rmse.items()
            ],
            "max_iter int, max_depth int, step_size double, cv_rmse double, is_best boolean",
        )

    def predictions(self) -> DataFrame:
        """Return every clean listing's price, with a ``predicted_price`` for the test rows only."""
        columns = ["listing_id", "price", "is_test"]
        test_df = self.model.score(self.rows.filter("is_test")).select(
            *columns, "predicted_price"
        )
        return test_df.unionByName(
            self.rows.filter("NOT is_test").select(*columns), allowMissingColumns=True
        )

    def metrics(self) -> DataFrame:
        """Return one row with row counts, the best log-scale validation RMSE, and test errors in currency units."""
        price = col("price")
        predicted = col("predicted_price")
        return self.predictions().agg(
            count("*").alias("clean_rows"),
            count_if("is_test").alias("test_rows"),
            lit(self.cv_rmse[self.best]).alias("best_cv_rmse"),
            rmse(price, predicted).alias("test_rmse"),
            mae(price, predicted).alias("test_mae"),
        )

    def sample(self, size: int = 10) -> DataFrame:
        """Return the test listings with the smallest IDs, with their price and ``prediction`` in currency units."""
        sample_df = self.rows.filter("is_test").orderBy("listing_id").limit(size)
        return self.model.score(sample_df).select(
            "listing_id", "price", col("predicted_price").alias("prediction")
        )


def tune(clean_df: DataFrame, grid: Sequence[TreeSettings] = PARAM_GRID) -> TunedModel:
    """Hold out a test set, cross-validate the candidates and refit the best, using only the training rows."""
    split_df = assign_split(materialize_model_input(clean_df))
    training = split_df.filter(~col("is_test"))
    cv_rmse = cross_validate(training, grid)
    best_settings = min(cv_rmse, key=cv_rmse.get)
    return TunedModel(
        PriceModel.fit(training, best_settings), best_settings, cv_rmse, split_df
    )


def cross_validate(
    training: DataFrame, grid: Sequence[TreeSettings]
) -> dict[TreeSettings, float]:
    """Return each candidate's log-scale validation RMSE, averaged over the folds in the ``fold`` column."""
    fold_jobs = (
        partial(_validate_fold, training, fold, grid)
        for fold in get_non_empty_folds(training)
    )
    fold_errors = run_concurrently(
        training.sparkSession, fold_jobs, choose_fit_parallelism(training)
    )
    return {
        settings: fmean(errors[settings] for errors in fold_errors) for settings in grid
    }


def get_non_empty_folds(df: DataFrame) -> list[int]:
    """Return the non-empty folds. At least two are required: one for training and one for validation."""
    folds = sorted(df.agg(collect_set("fold")).first()[0])
    if len(folds) < 2:
        raise TooFewListingsError("there are too few clean listings to hold any out")
    return folds


def _validate_fold(
    training: DataFrame, fold: int, grid: Sequence[TreeSettings]
) -> dict[TreeSettings, float]:
    """Evaluate all candidates on one fold, fitting features and trees on the other folds."""

    def with_highest_max_iter(settings: TreeSettings) -> TreeSettings:
        return max(
            other
            for other in grid
            if replace(other, max_iter=settings.max_iter) == settings
        )

    settings_to_fit = sorted({with_highest_max_iter(settings) for settings in grid})
    with training_set(training.filter(col("fold") != fold)) as train_set:
        mse_curves = dict(
            zip(
                settings_to_fit,
                train_set.validate(
                    settings_to_fit, training.filter(col("fold") == fold)
                ),
            )
        )
    return {
        settings: math.sqrt(
            mse_curves[with_highest_max_iter(settings)][settings.max_iter - 1]
        )
        for settings in grid
    }
