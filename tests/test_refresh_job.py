"""Tests for the price model refresh job: train/test isolation and model promotion."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, stddev

from rallynest.listings import cleaning
from rallynest.plans import queries
from rallynest.plans.refresh_job import run_refresh_job
from rallynest.pricing.model import PriceModel, TreeSettings
from rallynest.sources.schemas import LISTING_UPDATES, LISTINGS
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import read_table
from tests.compare import assert_same_rows

FAST_SETTINGS = TreeSettings(max_iter=2, max_depth=2)


@pytest.mark.parametrize(("rise", "winner"), [(1, "previous"), (5, "refreshed")])
def test_refreshed_model_is_promoted_only_if_more_accurate(
    spark, small_data, tmp_path, rise, winner
):
    snapshot = read_table(spark, small_data, LISTINGS).withColumn(
        "price", expr("string(50 + id % 7)")
    )
    updates = snapshot.withColumn(
        "price", (col("price").cast("int") * rise).cast("string")
    )
    reports = run_refresh_job(
        spark,
        {"listings": snapshot, "listing_updates": updates},
        str(tmp_path),
        FAST_SETTINGS,
    )
    assert [row.model for row in reports["comparison"].filter("is_live").collect()] == [
        winner
    ]

    test_set = cleaning.parse_listings(updates).join(
        reports["predictions"], "listing_id", "left_semi"
    )
    for subdir in ("model", f"models/{winner}"):
        scored = (
            PriceModel.load(spark, f"{tmp_path}/{subdir}")
            .score(test_set)
            .select("listing_id", "predicted_price")
        )
        assert_same_rows(
            scored, reports["predictions"].select("listing_id", f"{winner}_price")
        )


def test_both_full_size_models_beat_baseline_without_test_set_leakage(
    spark, medium_data, tmp_path
):
    snapshot, updates = (
        read_table(spark, medium_data, spec) for spec in (LISTINGS, LISTING_UPDATES)
    )
    raw_by_model = {
        "previous": snapshot,
        "refreshed": snapshot.join(updates, "id", "left_anti").unionByName(updates),
    }
    comparison = queries.price_model_refresh(
        spark, medium_data, str(tmp_path)
    ).collect()
    test_predictions = StoredTable(spark, f"{tmp_path}/predictions").read()
    assert sorted(row.model for row in comparison) == list(raw_by_model)
    for row in comparison:
        clean = cleaning.clean_snapshot(raw_by_model[row.model])
        row_count, cutoff, log_price_stddev = clean.agg(
            count("*"), F.max("price"), stddev("log_price")
        ).first()
        assert (row.clean_rows, row.price_cutoff, row.test_rows) == (
            row_count,
            cutoff,
            test_predictions.count(),
        )
        assert 0.25 * log_price_stddev < row.log_rmse < 0.7 * log_price_stddev
        train_count = PriceModel.load(
            spark, f"{tmp_path}/models/{row.model}"
        ).space.labels.rows
        assert (
            train_count
            == clean.join(test_predictions, "listing_id", "left_anti").count()
        )
