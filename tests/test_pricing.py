"""Tests for features, splits and tuning against built-in MLlib, and for model behaviour on dirty data."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from rallynest.listings import cleaning
from rallynest.listings.cleaning import CATEGORY_COLUMNS
from rallynest.pricing import evaluation, queries, tuning
from rallynest.pricing.features import NUMERIC_FEATURES, FeatureSpace, fit_numeric_slots
from rallynest.pricing.model import (
    PriceModel,
    TooFewListingsError,
    TreeSettings,
    materialize_model_input,
    choose_training_partitions,
)
from rallynest.pricing.split import assign_split, fold_number
from rallynest.session import clone_session
from rallynest.sources.schemas import LISTING_UPDATES, LISTINGS
from rallynest.sources.tables import read_table
from rallynest.streaming.listings import live_prices
from rallynest.streaming.live import Feed
from tests.compare import assert_same_rows

FAST_SETTINGS = TreeSettings(max_iter=3, max_depth=3, step_size=0.3)


@pytest.fixture(scope="module")
def clean(spark, small_data):
    return materialize_model_input(
        cleaning.clean_snapshot(read_table(spark, small_data, LISTINGS))
    )


@pytest.fixture(scope="module")
def awkward_clean(spark, awkward_data):
    return materialize_model_input(
        cleaning.clean_snapshot(read_table(spark, awkward_data, LISTINGS))
    )


def entries(transformed):
    vectors = transformed.select("listing_id", "features").collect()
    return [
        (key, slot, float(x))
        for key, vector in vectors
        for slot, x in enumerate(vector.toArray())
        if x
    ]


def make_listings(spark, num_rows, num_partitions, **overrides):
    """Build raw listings with sequential IDs and constant columns, overridden by the given SQL expressions."""
    column_exprs = dict.fromkeys(LISTINGS.types, "1") | {"id": "id"} | overrides
    cast_exprs = (
        f"CAST({expr} AS {LISTINGS.types[name]}) AS {name}"
        for name, expr in column_exprs.items()
    )
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(*cast_exprs)


def override_log_prices(listings, condition):
    return listings.withColumn(
        "log_price", when(condition, 0.5).otherwise(col("log_price"))
    )


def test_feature_vectors_match_mllib_pipeline(spark, small_data, clean):
    index_cols = ["code1", "code2"]
    ohe_cols = ["block1", "block2"]
    imputed_cols = [f"{name}_imputed" for name in NUMERIC_FEATURES]
    reference = Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(CATEGORY_COLUMNS),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols),
            Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed_cols),
            VectorAssembler(inputCols=imputed_cols + ohe_cols, outputCol="joined"),
            StandardScaler(inputCol="joined", outputCol="features"),
        ]
    ).fit(clean)
    updates = cleaning.parse_listings(read_table(spark, small_data, LISTING_UPDATES))
    assert_same_rows(
        entries(FeatureSpace.learn(clean).vectors(updates)),
        entries(reference.transform(updates)),
    )


def test_scaled_entries_match_feature_vectors(spark, awkward_data, awkward_clean):
    feature_space = FeatureSpace.learn(awkward_clean)
    updates = cleaning.parse_listings(read_table(spark, awkward_data, LISTING_UPDATES))
    assert_same_rows(
        feature_space.scaled_entries(updates), entries(feature_space.vectors(updates))
    )


def test_constant_feature_has_zero_variance_after_imputation(spark):
    df = spark.range(4, numPartitions=1).selectExpr(
        *(f"if(id < 3, 0.1D, NULL) AS {x}" for x in NUMERIC_FEATURES)
    )
    assert {(slot.fill, slot.stddev, slot.scale) for slot in fit_numeric_slots(df)} == {
        (0.1, 0.0, 0.0)
    }


def test_single_listing_has_null_stddev(clean):
    single_listing = materialize_model_input(clean.limit(1))
    feature_space = FeatureSpace.learn(single_listing)
    assert [row.stddev for row in feature_space.describe().collect()] == [None] * 9
    assert feature_space.scaled_entries(single_listing).isEmpty()


def test_high_cardinality_categories_are_preserved_on_reload_and_in_streaming(
    spark, at_scale, tmp_path
):
    # Only the neighbourhood with the highest category index is expensive, so a model missing it would misprice it.
    raw = make_listings(
        spark, 2_100, 3, neighbourhood="10000 + id", price="if(id = 2099, 900, 50)"
    )
    raw.write.parquet(f"{tmp_path}/feed")
    listings = materialize_model_input(cleaning.clean(raw, cutoff=1_000))
    PriceModel.fit(listings, TreeSettings(max_iter=1, max_depth=1)).save(
        spark, f"{tmp_path}/out/model"
    )

    loaded = PriceModel.load(spark, f"{tmp_path}/out/model")
    assert loaded.trees.numFeatures == 7 + 2_100 + 1
    assert_same_rows(
        entries(loaded.space.vectors(listings)),
        FeatureSpace.learn(listings).scaled_entries(listings),
    )
    streamed = live_prices(
        at_scale, Feed(f"{tmp_path}/feed"), raw, f"{tmp_path}/out"
    ).catch_up()
    assert_same_rows(streamed, listings.select("listing_id", "price"))


def test_predictions_are_independent_of_cluster_size(spark, monkeypatch):
    def fit_and_score(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        session = clone_session(spark, {"spark.sql.shuffle.partitions": str(cores)})
        raw = make_listings(
            session,
            40_000,
            cores,
            latitude="hash(id) / 1e9",
            price="100 + hash(id) DIV 30000000",
        )
        listings = materialize_model_input(cleaning.clean(raw, cutoff=1_000))
        return (
            PriceModel.fit(listings, FAST_SETTINGS)
            .score(listings)
            .select("listing_id", "predicted_price")
        )

    assert choose_training_partitions(40_000) > 2
    assert_same_rows(fit_and_score(cores=2), fit_and_score(cores=11))


def test_split_proportions_hold_overall_per_neighbourhood_and_per_fold(
    spark, medium_data
):
    locations = read_table(spark, medium_data, LISTINGS).selectExpr(
        "id AS listing_id", "neighbourhood"
    )
    split = queries.train_test_split(spark, medium_data)
    assert split.dtypes == [
        ("listing_id", "bigint"),
        ("price", "double"),
        ("is_test", "boolean"),
        ("fold", "int"),
    ]
    counts = (
        split.join(locations, "listing_id")
        .rollup("neighbourhood")
        .agg(count("*"), count_if("is_test"))
    )
    assert all(
        abs(test_count / total - 0.2) <= 2 / math.sqrt(total)
        for _, total, test_count in counts.collect()
    )

    fold_sizes = Counter(map(tuple, split.select("is_test", "fold").collect()))
    assert set(fold_sizes) == {(True, None), (False, 0), (False, 1), (False, 2)}
    train_count = fold_sizes.total() - fold_sizes[True, None]
    assert all(
        abs(fold_sizes[False, fold] / train_count - 1 / 3)
        <= 2.5 / math.sqrt(train_count)
        for fold in range(3)
    )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(clean):
    assert_same_rows(
        assign_split(clean.orderBy("price").repartition(7)), assign_split(clean)
    )
    assert not assign_split(clean, seed=1).exceptAll(assign_split(clean)).isEmpty()


def test_cross_validation_matches_fitting_each_candidate_separately(clean):
    listings = clean.withColumn("fold", fold_number(2))
    grid = [replace(FAST_SETTINGS, max_iter=2), FAST_SETTINGS, TreeSettings(2, 2, 0.5)]
    evaluator = RegressionEvaluator(labelCol="log_price")

    def compute_fold_rmse(settings, fold):
        model = PriceModel.fit(listings.filter(col("fold") != fold), settings)
        return evaluator.evaluate(model.score(listings.filter(col("fold") == fold)))

    expected = {
        settings: np.mean([compute_fold_rmse(settings, fold) for fold in (0, 1)])
        for settings in grid
    }
    assert tuning.cross_validate(listings, grid) == pytest.approx(expected, rel=1e-9)


def test_tuning_has_no_test_set_leakage(clean):
    is_test = col("is_test")
    altered = override_log_prices(assign_split(clean), is_test).withColumns(
        {
            "latitude": when(~is_test, col("latitude")),
            "room_type": F.expr("if(is_test, 'Tent', room_type)"),
        }
    )
    before, after = (
        tuning.tune(df, [replace(FAST_SETTINGS, max_iter=1), FAST_SETTINGS])
        for df in (clean, altered)
    )
    assert before.best == FAST_SETTINGS and before.cv_rmse == pytest.approx(
        after.cv_rmse
    )
    assert_same_rows(before.model.score(clean), after.model.score(clean))


def test_out_of_fold_predictions_have_no_target_leakage(clean):
    in_first_fold = fold_number(2) == 0
    before, after = (
        evaluation.score_out_of_fold(df, FAST_SETTINGS, folds=2).select(
            "listing_id", "predicted_price"
        )
        for df in (clean, override_log_prices(clean, in_first_fold))
    )
    assert before.count() == clean.count()
    assert_same_rows(before.filter(in_first_fold), after.filter(in_first_fold))


def test_underpriced_listings_are_ranked_by_price_difference_not_ratio(spark):
    scored = spark.createDataFrame(
        [
            (1, "A", 10.0, 30.0),
            (2, "A", 100.0, 150.0),
            (3, "A", 80.0, 100.0),
            (4, "B", 50.0, 40.0),
        ],
        "listing_id bigint, neighbourhood string, price double, predicted_price double",
    ).withColumn("room_type", lit("Entire home"))
    underpriced = evaluation.find_underpriced_listings(scored, k=2).select(
        "place", "listing_id", "price_gap"
    )
    assert_same_rows(underpriced, [(1, 2, 50.0), (2, 1, 20.0)])


def test_underpriced_listings_filter_does_not_reevaluate_scoring_udf(clean, capsys):
    evaluation.find_underpriced_listings(
        PriceModel.fit(clean, FAST_SETTINGS).score(clean)
    ).explain()
    udf_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "UDF(" in line
    ]
    assert len(udf_nodes) == 1 and "Project" in udf_nodes[0]


def test_reloaded_model_scores_all_dirty_rows_without_price_column(
    spark, awkward_data, awkward_clean, tmp_path
):
    with pytest.raises(FileNotFoundError):
        PriceModel.load(spark, str(tmp_path))
    model = PriceModel.fit(awkward_clean, FAST_SETTINGS)
    model.save(spark, str(tmp_path))
    (tmp_path / "v00000002").mkdir()

    updates = cleaning.parse_listings(read_table(spark, awkward_data, LISTING_UPDATES))
    prices = dict(
        model.score(updates).select("listing_id", "predicted_price").collect()
    )
    assert len(prices) == updates.count() and all(
        0 < price < math.inf for price in prices.values()
    )
    rescored = PriceModel.load(spark, str(tmp_path)).score(updates.drop("price"))
    assert dict(rescored.select("listing_id", "predicted_price").collect()) == prices


def test_fit_and_tune_raise_on_too_few_listings(clean):
    with pytest.raises(TooFewListingsError):
        PriceModel.fit(clean.limit(0), FAST_SETTINGS)
    with pytest.raises(TooFewListingsError):
        tuning.tune(clean.limit(1), [FAST_SETTINGS])
