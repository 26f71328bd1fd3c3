"""PageRank by delta propagation.

Every vertex starts with ``reset`` as both its rank and its delta. In each step a vertex divides its delta equally
among its outgoing edges; its new delta is ``1 - reset`` times what it received, and is added to its rank. Parallel
edges and self-loops are included, edges with an unknown endpoint are ignored, and dangling vertices (with no outgoing
edges) propagate nothing. Finally, the ranks of each graph are normalised to sum to its vertex count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from rallynest.functions.numbers import zero_if_null
from rallynest.graph import kernels
from rallynest.graph.flow import RankFlow
from rallynest.graph.model import Graph
from rallynest.graph.packed_flow import PackedFlow
from rallynest.operators.joins import skew_aware_join
from rallynest.session import choose_task_count
from rallynest.sources.scratch import frees_scratch, materialize, materialize_if_needed

# Compare deltas to the tolerance at 12 decimals so that floating-point summation order cannot change the outcome.
ROUNDING_TOLERANCE = 0.5e-12
STEPS_PER_BLOCK = 12
MIN_EDGES_PER_BUNDLE = 10_000
MAX_EDGES_PER_BUNDLE = 500_000
MIN_EDGES_TO_DEFER_DELTAS = 500_000
# Below this edge count, a join is faster than starting the Python tasks for each step.
FEWEST_LINKS_TO_PACK = 500_000


class NotConvergedError(RuntimeError):
    """Raised when PageRank does not converge within the maximum number of steps."""

    def __init__(self, steps: int):
        super().__init__(f"PageRank has not converged after {steps} steps")


@frees_scratch
def pagerank(
    graph: Graph,
    tolerance: float,
    reset: float = 0.15,
    max_steps: int = 600,
    small_graph_links: int = 2_000,
) -> DataFrame:
    """Return every vertex with its ``pagerank``, propagating only deltas above ``tolerance`` until none remain.

    Scoped graphs with at most ``small_graph_links`` distinct edges are bundled and solved locally within tasks,
    which takes one shuffle instead of one per step. Larger graphs are distributed across the cluster. Both paths
    give the same result.
    """
    _validate_settings(tolerance, reset)
    threshold = tolerance + ROUNDING_TOLERANCE
    vertices, links = graph.numbered()
    if not graph.scope:
        return _normalise_ranks(
            graph,
            vertices,
            _compute_gains_distributed(links, threshold, reset, max_steps),
            reset,
        )

    links = materialize(links)
    large_graphs = materialize(
        links.groupBy(*graph.scope).count().filter(col("count") > small_graph_links)
    )
    large_link_count = large_graphs.agg(zero_if_null(F.sum("count"))).first()[0]
    small_link_count = links.count() - large_link_count
    gains = []
    if large_link_count:
        gains.append(
            _compute_gains_distributed(
                skew_aware_join(links, large_graphs, graph.scope, "left_semi"),
                threshold,
                reset,
                max_steps,
            )
        )
    if small_link_count or not large_link_count:
        num_bundles = choose_task_count(
            links.sparkSession,
            small_link_count,
            MIN_EDGES_PER_BUNDLE,
            MAX_EDGES_PER_BUNDLE,
        )
        small_links = skew_aware_join(links, large_graphs, graph.scope, "left_anti")
        bundled = small_links.select(
            pmod(xxhash64(*graph.scope), lit(num_bundles)).alias("bundle"),
            "src",
            "dst",
            "weight",
        )
        gains.append(_compute_gains_in_tasks(bundled, threshold, reset, max_steps))
    return _normalise_ranks(
        graph, vertices, reduce(DataFrame.unionByName, gains), reset
    )


@frees_scratch
def converged_pagerank(
    graph: Graph,
    relative_error: float = 0.001,
    reset: float = 0.15,
    max_steps: int = 600,
) -> DataFrame:
    """Return every vertex with a ``pagerank`` that is within ``relative_error`` of the exact solution.

    After a few steps, most of the residual delta just circulates, decaying by a factor of ``1 - reset`` per step.
    Every second block of steps is therefore extrapolated as a geometric series (Haveliwala et al., "Computing PageRank
    using power extrapolation", 2003), and the extrapolation error is carried forward as a signed delta. Iteration stops
    only when the residuals guarantee the error bound, and raises `NotConvergedError` if they do not within
    ``max_steps``.

    On large graphs, cost depends on the number of shuffled deltas rather than the number of steps. After one
    extrapolation, deltas already within the limit are therefore deferred. They still count in the convergence check,
    and are propagated if they grow.
    """
    _validate_settings(relative_error, reset)
    vertices, links = graph.numbered()
    with RankFlow(links, reset) as flow:
        block = flow.advance(STEPS_PER_BLOCK)
        residual_limit = _max_residual_delta(
            col("gain"), vertices.count(), relative_error, reset
        )
        residual_limits = materialize(
            block.select("node", residual_limit.alias("limit"))
        )
        blocks = _iter_remaining_blocks(flow, residual_limits, reset)
        while (
            not block.join(residual_limits, "node")
            .filter(F.abs("delta") > col("limit"))
            .isEmpty()
        ):
            if flow.steps >= max_steps:
                raise NotConvergedError(flow.steps)
            block = next(blocks)
        return _normalise_ranks(graph, vertices, flow.gains(), reset)


def _iter_remaining_blocks(
    flow: RankFlow, residual_limits: DataFrame, reset: float
) -> Iterator[DataFrame]:
    """Advance ``flow`` and yield each block after the first, as described in `converged_pagerank`."""

    def extrapolate(steps: int) -> DataFrame:
        # Extrapolation is only guaranteed to shrink the deltas if the block's decay factor is below 1/3.
        decay = (1 - reset) ** steps
        return flow.advance(steps, boost=1 / (1 - decay) if decay < 1 / 3 else 1.0)

    while flow.link_count < MIN_EDGES_TO_DEFER_DELTAS:
        yield extrapolate(STEPS_PER_BLOCK)
        yield flow.advance(STEPS_PER_BLOCK)
    # An even number of steps also accounts for rank oscillating between two vertices.
    yield extrapolate(
        min(STEPS_PER_BLOCK, 2 * math.ceil(math.log(1 / 3, 1 - reset) / 2))
    )
    # Each block adds at most half the remaining headroom to a deferred delta, so converged vertices never reactivate.
    min_limit = residual_limits.agg(F.min("limit")).first()[0]
    defer_threshold = min_limit / 3
    while True:
        increment = (min_limit - defer_threshold) / 2
        yield flow.advance(STEPS_PER_BLOCK, increment, hold=defer_threshold)
        defer_threshold += increment


def _max_residual_delta(
    rank_lower_bound: Column, vertices: int, relative_error: float, reset: float
) -> Column:
    """Return the maximum residual delta per vertex that keeps every rank within ``relative_error``.

    Propagated indefinitely, a delta of ``reset`` at every vertex sums to the exact ranks. A delta equal to those ranks
    adds at most ``decay_steps`` times as much, where ``decay_steps`` is the number of steps for all rank in the graph
    to become negligible. The limit allows a fraction of each. The second term gives hubs a looser limit than leaves.
    """
    decay_steps = 1 + math.ceil(math.log(reset**2 / max(vertices, 1), 1 - reset))
    error_before_scaling = relative_error / (2 + relative_error)
    return error_before_scaling / 2 * (reset + rank_lower_bound / decay_steps)


def _validate_settings(tolerance: float, reset: float) -> None:
    if tolerance <= 0 or not 0 < reset < 1:
        raise ValueError(
            "PageRank needs a positive tolerance and a reset probability between 0 and 1"
        )


@frees_scratch
def _compute_gains_distributed(
    links: DataFrame, threshold: float, reset: float, max_steps: int
) -> DataFrame:
    """Propagate deltas above ``threshold`` across the cluster and return each node's ``gain``."""

    def run_until_converged(
        flow: RankFlow | PackedFlow, run_block: Callable[[int], float]
    ) -> DataFrame:
        max_delta = reset
        while max_delta > threshold:
            if flow.steps >= max_steps:
                raise NotConvergedError(flow.steps)
            estimated_steps_left = (
                math.ceil(math.log(threshold / max_delta, 1 - reset)) + 1
            )
            max_delta = run_block(
                min(STEPS_PER_BLOCK, estimated_steps_left, max_steps - flow.steps)
            )
        return flow.gains()

    links = materialize(links.select("src", "dst", "weight"))
    if links.count() >= FEWEST_LINKS_TO_PACK:
        with PackedFlow(links, reset, threshold) as packed_flow:
            return run_until_converged(packed_flow, packed_flow.largest_delta_after)
    with RankFlow(links, reset) as rank_flow:
        return run_until_converged(
            rank_flow,
            lambda steps: rank_flow.advance(steps, threshold)
            .agg(zero_if_null(F.max("delta")))
            .first()[0],
        )


def _compute_gains_in_tasks(
    links: DataFrame, threshold: float, reset: float, max_steps: int
) -> DataFrame:
    """Solve each ``bundle`` of entire small graphs within a single task and return each node's ``gain``."""
    results = materialize(
        links.groupBy("bundle").applyInArrow(
            lambda bundle: kernels.compute_local_pagerank(
                bundle, reset, threshold, max_steps
            ),
            "node bigint, gain double, delta double",
        )
    )
    if not results.filter(col("delta") > threshold).isEmpty():
        raise NotConvergedError(max_steps)
    return results.drop("delta")


def _normalise_ranks(
    graph: Graph, vertices: DataFrame, gains: DataFrame, reset: float
) -> DataFrame:
    """Add the gains to the initial ranks and normalise each graph to a mean rank of 1."""
    ranked = materialize_if_needed(
        vertices.join(gains, "node", "left").withColumn(
            "pagerank", reset + zero_if_null("gain")
        )
    )
    means = ranked.groupBy(*graph.scope).agg(avg("pagerank").alias("_mean"))
    ranked = (
        skew_aware_join(ranked, materialize_if_needed(means), graph.scope)
        if graph.scope
        else ranked.withColumn("_mean", means.scalar())
    )
    return ranked.select(
        *graph.vertices.columns, (col("pagerank") / col("_mean")).alias("pagerank")
    )
