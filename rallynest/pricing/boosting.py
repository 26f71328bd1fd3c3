"""Histogram-based gradient boosting for large training sets, aggregated by Spark over cached blocks of rows.

`GBTRegressor` stores and scans every one-hot slot of every row, for each level of each tree of each candidate. Here a
row has one bin per categorical feature, regardless of cardinality, and all candidates share each pass. Split points,
loss and gain match `GBTRegressor`, so the trees do too, except that ties always resolve to the first split.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from rallynest.listings.cleaning import CATEGORY_COLUMNS
from rallynest.pricing import histograms
from rallynest.pricing.features import NUMERIC_FEATURES, FeatureSpace
from rallynest.session import create_literal_df, choose_task_count
from rallynest.sources.files import Folder
from rallynest.sources.scratch import materialize, release, create_scratch_dir

# `GBTRegressor` defaults. Sampling is only used to find split points; training uses every row.
MAX_BINS = 32
SPLIT_SAMPLE_ROWS = 10_000

# Below this row count, task startup takes longer than the pass itself.
FEWEST_ROWS_PER_TASK = 750_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_HISTOGRAMS_TO_COLLECT = 64
TREES_PER_CHECKPOINT = 25
# Gains, and relative differences between gains, below these thresholds are rounding errors.
MIN_GAIN = 1e-15
TIE_TOLERANCE = 1e-10

NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class CandidateSplits:
    """Candidate splits, each stored as a ``slot, threshold`` test on a feature vector and as a rule on a row's bins.

    ``sample`` holds the `FeatureSpace.cells` of the training rows selected by `draw_sample`.
    """

    def __init__(self, sample: Iterable[Mapping[str, float]], space: FeatureSpace):
        num_numeric = len(space.numbers)
        self.sizes = list(space.labels.sizes.values())
        self.rows = space.labels.rows
        self.slots = num_numeric + sum(self.sizes)
        counts = _count_values(sample)
        split_points = [
            _find_split_points(counts[slot], _sample_fraction(self.rows) * self.rows)
            for slot in range(self.slots)
        ]
        self.borders = [
            np.array(thresholds) for thresholds in split_points[:num_numeric]
        ]
        self.widths = [bins + 1 for bins in (*map(len, self.borders), *self.sizes)]
        self.tests = [
            (slot, threshold)
            for slot, thresholds in enumerate(split_points)
            for threshold in thresholds
        ]

        rules = [
            (i, low, width - low)
            for i, width in enumerate(self.widths[:num_numeric])
            for low in range(1, width)
        ]
        category_rules = (
            (i, code, 1)
            for i, size in enumerate(self.sizes, num_numeric)
            for code in range(size)
        )
        rules += (
            rule
            for rule, thresholds in zip(category_rules, split_points[num_numeric:])
            if thresholds
        )
        # Append a no-op rule that sends every row left, so that a rule exists even if all features are constant.
        self.rules = np.array([*rules, (0, 0, 0)])

    def pack(self, features_df: DataFrame) -> DataFrame:
        """Convert rows to binned blocks with `histograms.bin_rows`."""
        df = features_df.select(
            *NUMERIC_FEATURES,
            *(f"{name}_slot" for name in CATEGORY_COLUMNS),
            "log_price",
        )
        return df.mapInArrow(
            partial(histograms.bin_rows, borders=self.borders, sizes=self.sizes),
            "block binary",
        )

    def sides(self, bin_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate the counts and sums per node and bin into left and right totals for each split."""
        cumulative = np.pad(bin_stats, ((0, 0), (0, 0), (1, 0))).cumsum(axis=2)
        start_bins = np.cumsum([0, *self.widths])[self.rules[:, 0]] + self.rules[:, 1]
        right_stats = (
            cumulative[:, :, start_bins + self.rules[:, 2]]
            - cumulative[:, :, start_bins]
        )
        return cumulative[:, :, self.widths[:1]] - right_stats, right_stats


class Tree:
    """A regression tree on residuals, grown level by level. The children of node n are 2n and 2n + 1.

    Uses histogram subtraction: only the smaller child of each split, listed in ``wanted``, is aggregated on the
    cluster. Its sibling's histogram is derived by subtracting it from the parent's.
    """

    def __init__(self, splits: CandidateSplits, max_depth: int):
        self.splits = splits
        self.max_depth = max_depth
        self.depth = 0
        self.rows, self.mean, self.gain = np.zeros((3, 2 << max_depth))
        self.choice = np.full(2 << max_depth, -1)
        self.wanted = np.array([1])
        self._parents: np.ndarray | None = None

    @property
    def rules(self) -> np.ndarray:
        """The split rule of every node processed so far."""
        return self.splits.rules[self.choice[: 1 << self.depth]]

    def grow(self, bin_stats: np.ndarray) -> None:
        """Split the deepest level's nodes to maximize variance reduction, given the ``wanted`` nodes' histograms."""
        nodes = self.wanted
        if self._parents is not None:
            nodes = np.append(nodes, nodes ^ 1)
            bin_stats = np.append(bin_stats, self._parents - bin_stats, axis=1)
        counts, sums = np.stack(self.splits.sides(bin_stats), axis=1)
        if not self.depth:
            self.rows[1], self.mean[1] = (
                counts[0, 0, -1],
                sums[0, 0, -1] / counts[0, 0, -1],
            )
        self.wanted, self._parents = nodes[:0], None
        if not self.max_depth:
            return

        means = sums / np.maximum(counts, 1)
        gains = counts.prod(axis=0) * ((means[0] - means[1]) / counts.sum(axis=0)) ** 2
        splittable = np.flatnonzero(gains.max(axis=1) > MIN_GAIN)
        best_splits = (
            gains >= gains.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE)
        ).argmax(axis=1)[splittable]
        nodes = nodes[splittable]
        level_nodes = np.arange(1 << self.depth, 2 << self.depth)
        children = np.stack([2 * nodes, 2 * nodes + 1])
        self.choice[nodes], self.gain[nodes] = (
            best_splits,
            gains[splittable, best_splits],
        )
        self.mean[2 * level_nodes] = self.mean[level_nodes]
        self.rows[children], self.mean[children] = (
            counts[:, splittable, best_splits],
            means[:, splittable, best_splits],
        )
        self.depth += 1
        if self.depth < self.max_depth and len(nodes):
            self.wanted, self._parents = (
                2 * nodes + self.rows[children].argmin(axis=0),
                bin_stats[:, splittable],
            )

    def nodes(self, scale: float) -> Iterator[tuple]:
        """Yield nodes in `NODE_SCHEMA` format, scaling residuals by ``scale``. Impurity is unused and set to NaN."""
        node_ids = {
            node: node_id for node_id, node in enumerate(np.flatnonzero(self.rows))
        }
        for node, node_id in node_ids.items():
            count = self.rows[node]
            mean = scale * self.mean[node]
            gain = scale**2 * self.gain[node]
            node_stats = (
                node_id,
                mean,
                math.nan,
                [count, count * mean, math.nan],
                int(count),
            )
            if self.choice[node] < 0:
                yield (*node_stats, -1.0, -1, -1, (-1, [], -1))
            else:
                slot, threshold = self.splits.tests[self.choice[node]]
                yield (
                    *node_stats,
                    gain,
                    node_ids[2 * node],
                    node_ids[2 * node + 1],
                    (slot, [threshold], -1),
                )


def draw_sample(train_df: DataFrame, rows: int, seed: int) -> DataFrame:
    """Draw the same sample as `GBTRegressor` for a training set of size ``rows``. This requires the JVM sampler.

    Rows are selected by partition and position within it, independently of their columns.
    """
    spark = train_df.sparkSession
    if (fraction := _sample_fraction(rows)) == 1:
        return train_df
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sampled_rdd = train_df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, train_df._jdf.schema()), spark
    )


def fit_with_shared_passes(
    train_df: DataFrame, splits: CandidateSplits, fits: Sequence[GBTRegressor]
) -> list[GBTRegressionModel]:
    """Fit estimators that differ only in number of trees, depth and step size to `FeatureSpace.cells` and log price."""
    nodes, _ = _boost(train_df, splits, fits)
    return [
        _to_mllib_model(train_df.sparkSession, fit, fit_nodes, splits.slots)
        for fit, fit_nodes in zip(fits, nodes)
    ]


def validate_with_shared_passes(
    train_df: DataFrame,
    splits: CandidateSplits,
    fits: Sequence[GBTRegressor],
    validation_df: DataFrame,
) -> list[list[float]]:
    """Train as in `fit_with_shared_passes` and return each estimator's validation MSE after each tree.

    All errors are computed in a single pass over ``validation_df``.
    """
    _, rounds = _boost(train_df, splits, fits)
    blocks = splits.pack(validation_df).rdd.mapPartitions(
        partial(histograms.open_blocks, fits=len(fits))
    )
    totals = blocks.map(partial(histograms.squared_errors, rounds=rounds)).reduce(
        np.add
    )
    return [
        (total[1 : fit.getMaxIter() + 1] / total[0]).tolist()
        for fit, total in zip(fits, totals)
    ]


def _boost(
    train_df: DataFrame, splits: CandidateSplits, fits: Sequence[GBTRegressor]
) -> tuple[list[list[tuple]], list[histograms.BoostingRound]]:
    """Run all boosting rounds. Return each estimator's nodes for MLlib, and each round's trees as rules on bins."""
    num_tasks = choose_task_count(
        train_df.sparkSession, splits.rows, FEWEST_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    # Row order is nondeterministic. Materialize the blocks so that a retried shuffle distributes the same ones.
    packed_df = materialize(splits.pack(train_df))
    # Repartitioning balances the tasks and avoids shipping the upstream read plan with every pass.
    blocks = packed_df.repartition(num_tasks).rdd.mapPartitions(
        partial(histograms.open_blocks, fits=len(fits))
    )
    nodes = [[] for _ in fits]
    rounds = []
    cached_rdds = []
    try:
        for iteration in range(max(fit.getMaxIter() for fit in fits)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if iteration and iteration % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            trees = {
                i: Tree(splits, fit.getMaxDepth())
                for i, fit in enumerate(fits)
                if iteration < fit.getMaxIter()
            }
            _grow(blocks, trees, splits.widths)
            if iteration:
                cached_rdds.pop(0).unpersist()
            round_trees = {}
            for i, tree in trees.items():
                # The first tree fits the label; later trees fit the negative squared-error gradient (2 * residual).
                scale, weight = (
                    (2.0, fits[i].getStepSize()) if iteration else (1.0, 1.0)
                )
                nodes[i] += ((iteration, node) for node in tree.nodes(scale))
                round_trees[i] = tree.rules, tree.depth, weight * scale * tree.mean
            rounds.append(round_trees)
            blocks = blocks.map(partial(histograms.subtract_trees, trees=round_trees))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        release(packed_df)
    return nodes, rounds


def _grow(blocks: RDD, trees: dict[int, Tree], widths: Sequence[int]) -> None:
    """Grow one tree per estimator, sharing a single Spark job per level."""
    depth = 0
    while levels := {
        i: (tree.rules, tree.wanted) for i, tree in trees.items() if len(tree.wanted)
    }:
        partition_stats = blocks.mapPartitions(
            partial(histograms.tally, levels=levels, depth=depth, widths=widths)
        )
        reduce_depth = (
            1 if blocks.getNumPartitions() <= MAX_HISTOGRAMS_TO_COLLECT else 2
        )
        for i, bin_stats in partition_stats.treeReduce(
            histograms.add_tallies, reduce_depth
        ).items():
            trees[i].grow(bin_stats)
        depth += 1


def _sample_fraction(rows: int) -> float:
    return min(1.0, SPLIT_SAMPLE_ROWS / rows)


def _count_values(sample: Iterable[Mapping[str, float]]) -> dict[int, Counter[float]]:
    """Count the occurrences of each non-zero value per feature slot."""
    counts = defaultdict(Counter)
    for row in sample:
        for slot, name in (
            *enumerate(NUMERIC_FEATURES),
            *((row[f"{name}_slot"], name) for name in CATEGORY_COLUMNS),
        ):
            if value := row[name]:
                counts[slot][value] += 1
    return counts


def _find_split_points(counts: Counter[float], rows: float) -> list[float]:
    """Return equal-frequency bin thresholds for a feature slot, at the midpoints between adjacent values.

    Any ``rows`` not covered by ``counts`` are treated as zeros.
    """
    zero_count = rows - counts.total()
    values, frequencies = zip(
        *sorted(({**counts, 0.0: zero_count} if zero_count > 0.5 else counts).items())
    )
    midpoints = [(lower + upper) / 2 for lower, upper in pairwise(values)]
    if len(midpoints) < MAX_BINS:
        return midpoints
    split_points, target_count = [], rows / MAX_BINS
    for midpoint, (cumulative_count, next_cumulative_count) in zip(
        midpoints, pairwise(accumulate(frequencies))
    ):
        if abs(cumulative_count - target_count) < abs(
            next_cumulative_count - target_count
        ):
            split_points.append(midpoint)
            target_count += rows / MAX_BINS
    return split_points


def _to_mllib_model(
    spark: SparkSession, fit: GBTRegressor, nodes: Sequence[tuple], slots: int
) -> GBTRegressionModel:
    """Write the trees in MLlib's model format and load them back, for standard scoring, inspection and persistence."""

    def build_metadata(
        class_name: str, params: dict[str, object], **extra_fields: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            header
            | {"uid": fit.uid, "paramMap": params, "defaultParamMap": {}}
            | extra_fields
        )

    model_dir = Folder(spark, create_scratch_dir(spark))
    num_trees = fit.getMaxIter()
    params = {param.name: value for param, value in fit.extractParamMap().items()}
    model_dir.create_file(
        "metadata/part-0",
        build_metadata(
            "GBTRegressionModel", params, numFeatures=slots, numTrees=num_trees
        ),
    )
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    weights = [
        (tree_id, tree_metadata, fit.getStepSize() if tree_id else 1.0)
        for tree_id in range(num_trees)
    ]
    tables = {
        "treesMetadata": (weights, "treeID int, metadata string, weights double"),
        "data": (nodes, NODE_SCHEMA),
    }
    for name, (records, schema) in tables.items():
        create_literal_df(spark, records, schema).write.parquet(
            f"{model_dir.path}/{name}"
        )
    return GBTRegressionModel.load(model_dir.path)
