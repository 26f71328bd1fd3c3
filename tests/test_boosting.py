"""Tests for shared-pass gradient boosting against MLlib's built-in implementation. All listings are synthetic."""

import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, raise_error

from rallynest.listings import cleaning
from rallynest.pricing import boosting, features, model, tuning
from rallynest.pricing.model import (
    PriceModel,
    TreeSettings,
    materialize_model_input,
    training_set,
)
from rallynest.pricing.split import fold_number
from rallynest.streaming.listings import live_prices
from rallynest.streaming.live import Feed
from tests.compare import assert_same_rows
from tests.test_pricing import make_listings
from tests.test_recovery import with_executor_loss_after

CANDIDATES = [TreeSettings(3, 4, 0.3), TreeSettings(2, 2, 0.1)]


def make_varied_listings(spark):
    """Build more listings than the split-point sample size, with nulls and prices that depend on several features."""
    return make_listings(
        spark,
        24_000,
        3,
        neighbourhood="id % 23",
        room_type="id % 3",
        latitude="hash(id) / 1e9",
        number_of_reviews="nullif(id % 50, 7)",
        price="200 + hash(id) DIV 30000000 + 9 * (id % 23) + 40 * (id % 3) + id % 50",
    )


@pytest.fixture(scope="module")
def listings(spark):
    return materialize_model_input(
        cleaning.clean(make_varied_listings(spark), cutoff=1_000)
    )


def importances(trees):
    """Return feature importances, summing the three room types: when two remain, either gives the same split."""
    scores = trees.featureImportances.toArray()
    return [*scores[:-3], scores[-3:].sum()]


def force_shared_passes(monkeypatch):
    """Force shared-pass training for any input size, and disable MLlib's fit to catch a fallback."""
    monkeypatch.setattr(model, "FEWEST_ROWS_FOR_SHARED_PASSES", 0)
    monkeypatch.setattr(boosting, "FEWEST_ROWS_PER_TASK", 5_000)
    monkeypatch.setattr(GBTRegressor, "fit", None)


def test_shared_passes_match_mllib_after_executor_loss(spark, listings, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(
        boosting, "_grow", with_executor_loss_after(spark, boosting._grow, rounds := [])
    )
    with training_set(listings) as train_set:
        mllib_models = train_set.grow_trees(CANDIDATES)
        force_shared_passes(monkeypatch)
        for actual, expected in zip(
            train_set.grow_trees(CANDIDATES), mllib_models, strict=True
        ):
            assert (actual.totalNumNodes, actual.treeWeights) == (
                expected.totalNumNodes,
                expected.treeWeights,
            )
            assert importances(actual) == pytest.approx(importances(expected), abs=1e-9)
            assert_same_rows(
                *(
                    trees.transform(train_set.vectors).select("prediction")
                    for trees in (actual, expected)
                )
            )
    assert len(rounds) == 3


def test_shared_passes_match_mllib_cross_validation_errors(listings, monkeypatch):
    folds_df = listings.withColumn("fold", fold_number(2))
    expected = tuning.cross_validate(folds_df, CANDIDATES)
    force_shared_passes(monkeypatch)
    assert tuning.cross_validate(folds_df, CANDIDATES) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("rows", [1, 700])
def test_shared_passes_handle_low_and_high_cardinality_and_stop_at_pure_nodes(
    spark, monkeypatch, rows
):
    force_shared_passes(monkeypatch)
    raw_df = make_listings(
        spark, rows, 3, neighbourhood="10000 + id", price="if(id = 699, 900, 50)"
    )
    clean_df = materialize_model_input(cleaning.clean(raw_df, cutoff=1_000))
    scored_df = PriceModel.fit(clean_df, TreeSettings(2, 3)).score(clean_df)
    assert_same_rows(
        scored_df.select("listing_id", "predicted_price"),
        clean_df.select("listing_id", "price"),
    )


def forbid_json(monkeypatch):
    """Patch `to_json` so that any job that serializes a row to JSON fails."""
    monkeypatch.setattr(
        F, "to_json", lambda _: raise_error("a row went through JSON").cast("string")
    )


def test_shared_passes_do_not_build_feature_vectors(listings, monkeypatch):
    force_shared_passes(monkeypatch)
    forbid_json(monkeypatch)
    assert PriceModel.fit(listings, TreeSettings(1, 2)).trees.totalNumNodes == 7


def test_shared_passes_validate_all_candidates_at_once_with_unseen_categories(
    listings, monkeypatch
):
    is_held_out = expr("listing_id % 5 = 0 OR neighbourhood = '4'")
    with training_set(listings.filter(~is_held_out)) as train_set:
        baseline = train_set.validate(CANDIDATES, listings.filter(is_held_out))
        force_shared_passes(monkeypatch)
        monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", None)
        for actual, expected in zip(
            train_set.validate(CANDIDATES, listings.filter(is_held_out)),
            baseline,
            strict=True,
        ):
            assert actual == pytest.approx(expected, rel=1e-9)


def test_dense_vector_scoring_avoids_json_and_matches_sparse(listings, monkeypatch):
    price_model = PriceModel.fit(listings.filter("neighbourhood <> '4'"), CANDIDATES[0])
    df = listings.filter("listing_id < 500").withColumn(
        "room_type", nullif("room_type", lit("1"))
    )
    with monkeypatch.context() as patch:
        forbid_json(patch)
        dense_predictions = price_model.score(df).collect()
    monkeypatch.setattr(features, "MOST_DENSE_SLOTS", 0)
    assert sorted(dense_predictions) == sorted(price_model.score(df).collect())


def test_streaming_predictions_match_mllib_without_json_serialization(
    spark, monkeypatch, tmp_path
):
    raw_df = make_varied_listings(spark)
    updates_df = raw_df.filter("id < 500")
    updates_df.write.parquet(f"{tmp_path}/feed")
    mllib_model = PriceModel.fit(
        materialize_model_input(cleaning.clean_snapshot(raw_df)), CANDIDATES[0]
    )
    expected_df = mllib_model.score(cleaning.parse_listings(updates_df)).select(
        "listing_id", "predicted_price"
    )
    force_shared_passes(monkeypatch)
    forbid_json(monkeypatch)
    streamed_df = live_prices(
        spark, Feed(f"{tmp_path}/feed"), raw_df, f"{tmp_path}/out", CANDIDATES[0]
    ).catch_up()
    assert_same_rows(streamed_df, expected_df)


def test_shared_passes_shuffle_only_ids_and_packed_blocks(listings, monkeypatch):
    force_shared_passes(monkeypatch)
    df_class, shuffled = type(listings), []
    original = df_class.repartition
    with training_set(listings) as train_set:
        monkeypatch.setattr(
            df_class,
            "repartition",
            lambda df, *by: shuffled.append(df.columns) or original(df, *by),
        )
        train_set.grow_trees([TreeSettings(1, 2)])
    assert shuffled == [["listing_id"], ["block"]]


@pytest.mark.parametrize(
    "listing_id", ["listing_id DIV 2", "if(listing_id % 9 = 0, NULL, listing_id)"]
)
def test_shared_passes_match_mllib_with_duplicate_or_null_ids(
    listings, monkeypatch, listing_id
):
    with training_set(listings.withColumn("listing_id", expr(listing_id))) as train_set:
        models = train_set.grow_trees([TreeSettings(1, 4)])
        force_shared_passes(monkeypatch)
        models += train_set.grow_trees([TreeSettings(1, 4)])
        assert_same_rows(
            *(
                trees.transform(train_set.vectors).select("prediction")
                for trees in models
            )
        )
