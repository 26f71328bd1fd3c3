"""Fault-tolerance tests: iterative algorithms must produce the same result after executor loss."""

import pytest

from rallynest.graph import components, connected_components, flow, pagerank
from rallynest.listings import cleaning
from rallynest.pricing.model import materialize_model_input, training_set
from rallynest.sources.schemas import LISTINGS
from rallynest.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.graphs import (
    reference_components,
    make_graph,
    reference_pagerank,
    generate_dirty_edges,
)


def simulate_executor_loss(spark):
    """Drop all cached blocks and unregister all shuffle output, as happens when executors fail."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def with_executor_loss_after(spark, func, calls):
    def wrapper(*args, **kwargs):
        result = func(*args, **kwargs)
        simulate_executor_loss(spark)
        calls.append(func)
        return result

    return wrapper


def test_pagerank_recovers_from_executor_loss_between_iteration_blocks(
    spark, monkeypatch
):
    calls, edges = [], generate_dirty_edges(4, 30)
    monkeypatch.setattr(
        flow.RankFlow,
        "advance",
        with_executor_loss_after(spark, flow.RankFlow.advance, calls),
    )
    actual = pagerank(make_graph(spark, range(30), edges), tolerance=0.01)
    simulate_executor_loss(spark)
    assert dict(actual.collect()) == pytest.approx(
        reference_pagerank(30, edges, 0.01), rel=1e-9
    )
    assert len(calls) > 1


def test_connected_components_recovers_from_executor_loss_between_levels(
    spark, monkeypatch
):
    calls = []
    edges = [(vertex, (vertex * 7 + 3) % 200) for vertex in range(200)]
    monkeypatch.setattr(
        components,
        "materialize",
        with_executor_loss_after(spark, components.materialize, calls),
    )
    actual = connected_components(
        make_graph(spark, range(200), edges), rows_per_task=50
    )
    assert_same_rows(actual, reference_components(range(200), edges))
    assert len(calls) > 2


def test_training_row_order_is_unaffected_by_executor_loss_or_input_order(
    spark, small_data
):
    listings = materialize_model_input(
        cleaning.clean_snapshot(read_table(spark, small_data, LISTINGS))
    )
    with training_set(listings.repartition(5)) as repartitioned, training_set(
        listings.orderBy("price")
    ) as reordered:
        before = repartitioned.vectors.select("log_price").collect()
        simulate_executor_loss(spark)
        assert repartitioned.vectors.select("log_price").collect() == before
        assert reordered.vectors.select("log_price").collect() == before
