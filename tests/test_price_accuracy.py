"""Accuracy tests: full-size models must clearly beat a mean-prediction baseline on held-out sample listings."""

import numpy as np
import pytest

from rallynest.listings import cleaning
from rallynest.plans import pricing_job
from rallynest.plans import queries as jobs
from rallynest.pricing import queries, tuning
from rallynest.pricing.model import PriceModel
from rallynest.session import run_concurrently
from rallynest.sources.schemas import LISTING_UPDATES, LISTINGS
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import read_table
from rallynest.streaming import queries as streams
from tests.compare import assert_same_rows


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def clean(spark, medium_data):
    return cleaning.clean_snapshot(read_table(spark, medium_data, LISTINGS)).toPandas()


@pytest.fixture(scope="module")
def clean_updates(spark, medium_data, clean):
    return cleaning.clean(
        read_table(spark, medium_data, LISTING_UPDATES), float(clean.price.max())
    ).toPandas()


@pytest.fixture(scope="module")
def results(spark, medium_data):
    """Return the results of the queries that train with fixed hyperparameters, run concurrently to save time."""
    model_queries = [
        queries.model_fit,
        queries.batch_scoring,
        queries.errors_by_segment,
        queries.feature_importances,
        queries.underpriced_listings,
        streams.priced_updates,
    ]
    frames = run_concurrently(
        spark,
        [
            lambda query=query: query(spark, medium_data).toPandas()
            for query in model_queries
        ],
    )
    return dict(zip(model_queries, frames))


@pytest.fixture(scope="module")
def report(spark, medium_data, tmp_path_factory):
    """Tune once with the full grid, run the pricing job on the result, and yield a function to read reports by name."""
    tuned = tuning.tune(
        cleaning.clean_snapshot(read_table(spark, medium_data, LISTINGS))
    )

    def cached_tune(df, grid=tuning.PARAM_GRID):
        assert grid == tuning.PARAM_GRID
        assert_same_rows(
            df.select("listing_id", "price"), tuned.rows.select("listing_id", "price")
        )
        return tuned

    output_dir = tmp_path_factory.mktemp("pricing")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "tune", cached_tune)
        patch.setattr(pricing_job, "tune", cached_tune)
        jobs.price_estimation(spark, medium_data, str(output_dir))
        assert (
            PriceModel.load(spark, f"{output_dir}/model").trees.getNumTrees
            == tuned.best.max_iter
        )
        yield lambda name: StoredTable(spark, f"{output_dir}/{name}").read()


def test_fitted_values_beat_mean_baseline(results, clean):
    fitted = results[queries.model_fit]
    assert sorted(fitted.listing_id) == sorted(clean.listing_id)
    assert np.allclose(fitted.predicted_price, np.exp(fitted.prediction))
    assert (
        root_mean_square(fitted.prediction - fitted.log_price)
        < 0.7 * clean.log_price.std()
    )


def test_batch_and_streaming_predictions_match_and_beat_baseline(
    spark, medium_data, results, clean, clean_updates
):
    batch = results[queries.batch_scoring].set_index("listing_id")
    stream = results[streams.priced_updates].set_index("listing_id")
    assert (
        len(batch)
        == len(stream)
        == read_table(spark, medium_data, LISTING_UPDATES).count()
    )
    assert np.allclose(
        batch.predicted_price, stream.predicted_price[batch.index], rtol=1e-9
    )
    errors = (
        np.log(batch.predicted_price[clean_updates.listing_id].to_numpy())
        - clean_updates.log_price
    )
    assert root_mean_square(errors) < 0.7 * root_mean_square(
        clean.log_price.mean() - clean_updates.log_price
    )


def test_segment_errors_match_batch_prediction_errors(results, clean_updates):
    scored = clean_updates.merge(results[queries.batch_scoring])
    scored["error"] = scored.predicted_price - scored.price
    expected = [
        (
            *segment,
            len(group),
            group.price.mean(),
            root_mean_square(group.error),
            group.error.abs().mean(),
        )
        for segment, group in scored.groupby(["neighbourhood", "room_type"])
    ]
    assert_same_rows(
        list(results[queries.errors_by_segment].itertuples(index=False, name=None)),
        expected,
    )
    assert root_mean_square(scored.error) < 0.8 * clean_updates.price.std()


def test_room_type_has_highest_feature_importance(results):
    importances = results[queries.feature_importances]
    assert sorted(importances.slot) == list(range(len(importances)))
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.feature[importances.importance.idxmax()] == "room_type"


def test_underpriced_listings_are_mostly_below_segment_median(results, clean):
    underpriced = results[queries.underpriced_listings].sort_values("place")
    for _, group in underpriced.groupby("neighbourhood"):
        assert list(group.place) == list(range(1, len(group) + 1)) and len(group) <= 10
        assert group.price_gap.is_monotonic_decreasing and group.price_gap.min() > 0
    segment_medians = (
        clean.groupby(["neighbourhood", "room_type"])
        .price.median()
        .rename("typical")
        .reset_index()
    )
    with_medians = underpriced.merge(segment_medians)
    assert (with_medians.price < with_medians.typical).mean() > 0.9


def test_cv_report_flags_best_of_eight_candidates(spark, medium_data, report, clean):
    assert_same_rows(queries.cv_report(spark, medium_data), report("cv_report"))
    candidates = report("cv_report").toPandas()
    assert len(candidates.drop_duplicates(["max_iter", "max_depth", "step_size"])) == 8
    assert list(candidates.cv_rmse[candidates.is_best]) == [candidates.cv_rmse.min()]
    assert 0.25 < candidates.cv_rmse.min() / clean.log_price.std() < 0.7


def test_predictions_cover_only_test_set_and_beat_baseline(report, clean):
    predictions = report("predictions").toPandas()
    assert len(predictions) == len(clean) == report("price_cutoff").first().kept_rows
    assert (predictions.predicted_price.notna() == predictions.is_test).all()
    test_set = predictions[predictions.is_test]
    training_mean = np.log(predictions.price[~predictions.is_test]).mean()
    baseline_rmse = root_mean_square(np.log(test_set.price) - training_mean)
    assert (
        root_mean_square(np.log(test_set.price / test_set.predicted_price))
        < 0.7 * baseline_rmse
    )
    assert report("profile").count() == 16


def test_metrics_are_computed_from_test_set_predictions(
    spark, medium_data, report, clean
):
    test_set = report("predictions").where("is_test").toPandas()
    errors = test_set.predicted_price - test_set.price
    best_cv_rmse = report("cv_report").where("is_best").first().cv_rmse
    expected = [
        (
            len(clean),
            len(test_set),
            best_cv_rmse,
            root_mean_square(errors),
            errors.abs().mean(),
        )
    ]
    assert_same_rows(report("metrics"), expected)
    assert_same_rows(queries.model_metrics(spark, medium_data), expected)
    assert 0.25 < root_mean_square(errors) / clean.price.std() < 0.8


def test_prediction_sample_contains_first_ten_test_listings(spark, medium_data, report):
    expected = (
        report("predictions")
        .where("is_test")
        .drop("is_test")
        .orderBy("listing_id")
        .limit(10)
    )
    assert_same_rows(report("sample_predictions"), expected)
    assert_same_rows(queries.prediction_sample(spark, medium_data), expected)
    assert expected.where("predicted_price / price BETWEEN 0.5 AND 2").count() >= 7
