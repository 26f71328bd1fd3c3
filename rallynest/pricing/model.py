"""The price model: fitted feature preprocessing combined with gradient-boosted trees on the log price."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, exp

from rallynest.listings.cleaning import CATEGORY_COLUMNS
from rallynest.pricing.boosting import (
    CandidateSplits,
    draw_sample,
    fit_with_shared_passes,
    validate_with_shared_passes,
)
from rallynest.pricing.features import NUMERIC_FEATURES, FeatureSpace
from rallynest.pricing.split import SEED
from rallynest.session import run_concurrently
from rallynest.sources.scratch import materialize, ensure_checkpoint_dir
from rallynest.sources.store import VersionedFolder

MODEL_COLUMNS = (
    "listing_id",
    *CATEGORY_COLUMNS,
    "price",
    "log_price",
    *NUMERIC_FEATURES,
)

FEWEST_ROWS_PER_TASK = 3_000
MAX_ROWS_PER_TASK = 1_000_000
# On smaller inputs, job startup overhead dominates and MLlib is faster. MLlib also batches very wide tree levels.
FEWEST_ROWS_FOR_SHARED_PASSES = 100_000
MAX_LEVELS_FOR_SHARED_PASSES = 12


class TooFewListingsError(ValueError):
    """Raised when there are not enough clean listings to train or validate a model."""


@dataclass(frozen=True, order=True)
class TreeSettings:
    """GBT hyperparameters: number of trees, maximum depth and learning rate (applied to each tree after the first)."""

    max_iter: int = 50
    max_depth: int = 5
    step_size: float = 0.1

    def estimator(self, seed: int = SEED) -> GBTRegressor:
        """Build a GBT regressor with squared loss on the log price."""
        return GBTRegressor(
            labelCol="log_price",
            maxIter=self.max_iter,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            seed=seed,
        )


DEFAULT_SETTINGS = TreeSettings()


def materialize_model_input(clean_df: DataFrame) -> DataFrame:
    """Materialize only the model columns to avoid re-parsing the source text on every pass."""
    return materialize(clean_df.select(*MODEL_COLUMNS))


def choose_fit_parallelism(rows: DataFrame) -> int:
    """Return the number of fits to run concurrently. If one saturates the cluster, more only add cache pressure."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return 1 if rows.count() >= cores * MAX_ROWS_PER_TASK else 4


def choose_training_partitions(rows: int) -> int:
    """Derive the partition count from the row count alone, because MLlib samples split points per partition.

    Each tree level runs as a Spark job, so the count grows with the square root of the row count until tasks reach
    `MAX_ROWS_PER_TASK`.
    """
    return max(
        math.isqrt(rows // FEWEST_ROWS_PER_TASK), math.ceil(rows / MAX_ROWS_PER_TASK)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data and the feature preprocessing fitted on that data only.

    MLlib reads ``vectors``, which are lazily built, sorted and cached. Shared-pass training reads ``rows``.
    """

    space: FeatureSpace
    vectors: DataFrame
    rows: DataFrame

    def grow_trees(
        self, candidates: Sequence[TreeSettings], seed: int = SEED
    ) -> list[GBTRegressionModel]:
        """Fit a GBT model with squared loss per candidate. On large inputs, candidates share passes over the data."""
        estimators = [settings.estimator(seed) for settings in candidates]
        if self._shares_passes(candidates):
            return fit_with_shared_passes(
                self._cells(self.rows), self._splits(seed), estimators
            )
        return run_concurrently(
            self.vectors.sparkSession,
            (partial(estimator.fit, self.vectors) for estimator in estimators),
            at_once=4,
        )

    def validate(
        self, candidates: Sequence[TreeSettings], validation_df: DataFrame
    ) -> list[list[float]]:
        """Fit each candidate and return its per-iteration MSE on the clean listings in ``validation_df``."""
        if self._shares_passes(candidates):
            estimators = [settings.estimator() for settings in candidates]
            return validate_with_shared_passes(
                self._cells(self.rows),
                self._splits(SEED),
                estimators,
                self._cells(validation_df),
            )
        models = self.grow_trees(candidates)
        vectors_df = (
            self.space.vectors(validation_df).select("features", "log_price").persist()
        )
        try:
            return [
                model.evaluateEachIteration(vectors_df, "squared") for model in models
            ]
        finally:
            vectors_df.unpersist()

    def _cells(self, listings: DataFrame) -> DataFrame:
        return self.space.with_labels(listings).select(
            "listing_id", *self.space.cells(), "log_price"
        )

    def _splits(self, seed: int) -> CandidateSplits:
        """Find candidate splits in the sample that MLlib would draw from ``vectors``, sorting only IDs if possible."""
        row_count = self.space.labels.rows
        sampled_ids = draw_sample(
            _repartition_for_training(self.rows.select("listing_id"), row_count),
            row_count,
            seed,
        ).toArrow()
        sampled_df = self.rows.join(
            broadcast(self.rows.sparkSession.createDataFrame(sampled_ids)),
            "listing_id",
            "left_semi",
        )
        sample = self._cells(sampled_df).limit(len(sampled_ids) + 1).toArrow()
        if Counter(sample["listing_id"].to_pylist()) != Counter(
            sampled_ids["listing_id"].to_pylist()
        ):
            # Null or duplicate IDs cannot identify the sampled rows, so fall back to sorting full rows.
            sorted_df = _repartition_for_training(
                self.space.with_labels(self.rows), row_count
            )
            sample = draw_sample(
                sorted_df.select(*self.space.cells()), row_count, seed
            ).toArrow()
        return CandidateSplits(sample.to_pylist(), self.space)

    def _shares_passes(self, candidates: Sequence[TreeSettings]) -> bool:
        max_depth = max(settings.max_depth for settings in candidates)
        return (
            self.space.labels.rows >= FEWEST_ROWS_FOR_SHARED_PASSES
            and max_depth <= MAX_LEVELS_FOR_SHARED_PASSES
        )


@contextmanager
def training_set(training: DataFrame) -> Iterator[TrainingSet]:
    """Yield a reusable `TrainingSet` built from clean listings, and unpersist its vectors on exit."""
    spark = training.sparkSession
    ensure_checkpoint_dir(spark)
    feature_space = FeatureSpace.learn(training)
    if not feature_space.labels.rows:
        raise TooFewListingsError("there are no clean listings to train on")
    sorted_df = _repartition_for_training(
        feature_space.with_labels(training), feature_space.labels.rows
    )
    vectors_df = sorted_df.select(
        feature_space.sparse_vector().alias("features"), "log_price"
    ).persist()
    try:
        yield TrainingSet(feature_space, vectors_df, training)
    finally:
        vectors_df.unpersist()


def _repartition_for_training(rows: DataFrame, count: int) -> DataFrame:
    """Repartition ``count`` rows by listing ID and sort within partitions, with the ID as the leading sort key.

    MLlib pairs rows with their errors by position, so a partition recomputed after executor loss must have the same
    row order. This also makes training reproducible.
    """
    input_columns = rows.columns
    partitioned_df = rows.repartition(choose_training_partitions(count), "listing_id")
    return partitioned_df.sortWithinPartitions(
        *(name for name in MODEL_COLUMNS if name in input_columns)
    )


@dataclass(frozen=True)
class PriceModel:
    """Label codes, fill values and scaling factors, and the GBT model trained with them. Each label has a slot."""

    space: FeatureSpace
    trees: GBTRegressionModel

    @classmethod
    def fit(
        cls, training: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
    ) -> PriceModel:
        """Fit the feature preprocessing and the GBT model on clean listings."""
        with training_set(training) as train_set:
            return cls(train_set.space, *train_set.grow_trees([settings]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load the latest committed model version under ``path``."""
        versions = VersionedFolder(spark, path).current()
        if not versions:
            raise FileNotFoundError(f"no finished model at {path}")
        version_path = f"{path}/{versions[-1].name}"
        return cls(
            FeatureSpace.load(spark, f"{version_path}/features"),
            GBTRegressionModel.load(f"{version_path}/trees"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``. Until it is committed, `load` returns the previous one."""
        folder = VersionedFolder(spark, path)
        version = folder.next_version()
        self.space.save(f"{path}/{version.name}/features")
        self.trees.save(f"{path}/{version.name}/trees")
        folder.finish(version)

    def score(self, listings: DataFrame) -> DataFrame:
        """Add the log-scale ``prediction`` and the ``predicted_price`` to parsed listings.

        Missing values and unseen labels are supported. A listing's actual price is never used.
        """
        scored_df = self.trees.transform(self.space.vectors(listings))
        return scored_df.select(
            *listings.columns, "prediction", exp("prediction").alias("predicted_price")
        )
