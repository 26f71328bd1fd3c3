"""Tests for PageRank on packed edges against an iterative reference implementation."""

import pickle

import pytest

from rallynest.graph import packed_flow, pagerank, rank
from rallynest.graph.packed_flow import PackedFlow
from tests.graphs import make_graph, reference_pagerank, generate_dirty_edges
from tests.test_recovery import with_executor_loss_after

CHAIN = [(0, 1), (1, 2), (2, 3)]


@pytest.fixture(autouse=True)
def all_graphs_are_large(monkeypatch):
    """Force edge packing with small partitions, and disable the join-based implementation to catch a fallback."""
    monkeypatch.setattr(rank, "FEWEST_LINKS_TO_PACK", 0)
    monkeypatch.setattr(rank, "RankFlow", None)
    monkeypatch.setattr(packed_flow, "MOST_LINKS_PER_PART", 25)


def test_packed_pagerank_matches_reference_after_executor_loss(spark, monkeypatch):
    losses = []
    edges = [
        *generate_dirty_edges(2, 50),
        *((7, dst) for dst in range(30)),
        (45, 0),
        (3, 46),
    ]
    wrapped_method = with_executor_loss_after(
        spark, PackedFlow.largest_delta_after, losses
    )
    monkeypatch.setattr(PackedFlow, "largest_delta_after", wrapped_method)
    ranks_df = pagerank(make_graph(spark, range(50), edges), tolerance=0.01)
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_pagerank(50, edges, 0.01), rel=1e-9
    )
    assert len(losses) > 1


def test_packed_pagerank_respects_tolerance_and_max_steps(spark):
    graph = make_graph(spark, range(4), CHAIN)
    ranks_df = pagerank(graph, tolerance=0.108375, max_steps=2)
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_pagerank(4, CHAIN, 0.108375), rel=1e-9
    )
    with pytest.raises(rank.NotConvergedError):
        pagerank(graph, tolerance=0.108375, max_steps=1)


def test_hub_edges_are_distributed_across_all_partitions(spark):
    edges_df = spark.range(100).selectExpr("0L AS src", "id AS dst", "1L AS weight")
    with PackedFlow(edges_df, reset=0.15, threshold=0.01) as flow:
        partition_weights = [
            pickle.loads(packed)[-1] for _, packed in flow.routes.values().collect()
        ]
    assert [len(weights) for weights in partition_weights] == [25] * 4
    assert sum(map(sum, partition_weights)) == pytest.approx(0.85)
