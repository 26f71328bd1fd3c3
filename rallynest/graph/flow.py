"""Distributed delta propagation for PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from rallynest.session import clone_session, choose_task_count
from rallynest.sources.scratch import materialize, release

MIN_EDGES_PER_TASK = 40_000
MAX_EDGES_PER_TASK = 4_000_000
MIN_EDGES_PER_SLICE = 10_000

# Adaptive query execution or a broadcast join would redistribute the edges on every iteration. All iterations
# have the same plan shape, so the last three settings speed up planning and let the generated code compile once.
ITERATION_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.analyzer.failAmbiguousSelfJoin": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


class RankFlow:
    """Propagate PageRank deltas along ``src, dst, weight`` edges.

    Edges are partitioned by source once and never reshuffled. Each iteration shuffles only the pre-aggregated deltas:
    once, or twice if there are hubs, whose edges are salted into slices that each need a copy of the delta.

    A block of iterations runs as one job and is checkpointed to shared storage, so losing an executor costs at most
    the current block. Each checkpoint includes the running totals, so the previous one is deleted. The loop runs in
    its own session, with the shuffle partition count scaled to the graph size.
    """

    def __init__(self, links: DataFrame, reset: float):
        self._caller = links.sparkSession
        session = clone_session(self._caller, ITERATION_SPARK_CONF)
        links = materialize(
            links.select(col("src").alias("node"), "dst", "weight"), reader=session
        )
        self.link_count = link_count = links.count()
        num_partitions = max(
            2,
            choose_task_count(
                session, link_count, MIN_EDGES_PER_TASK, MAX_EDGES_PER_TASK
            ),
        )
        session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))

        nodes = materialize(
            links.selectExpr("stack(2, node, weight, dst, 0L) AS (node, weight)")
            .groupBy("node")
            .agg(
                F.sum("weight").alias("out_weight"),
                count_if(col("weight") > 0).alias("out_links"),
            )
        )
        self._hubs = _find_hubs(
            nodes, max(MIN_EDGES_PER_SLICE, link_count // (2 * num_partitions))
        )
        self.routes = self._lay_routes(links, nodes, reset).persist()
        self._deltas = nodes.select("node", lit(reset).alias("delta"))
        self._totals: DataFrame | None = None
        self.steps = 0

    def __enter__(self) -> RankFlow:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.routes.unpersist()

    def plan_block(
        self, iterations: int, threshold: float | None = None, hold: float | None = None
    ) -> DataFrame:
        """Build the lazy query plan for the next block of iterations.

        If ``threshold`` is set, only deltas above it are propagated and the rest are dropped. With ``hold``, the rest
        are retained as residuals instead, and only nodes whose delta exceeds ``hold`` are initially active.

        The result contains each participating ``node``, its ``gain`` over the block and its final ``delta``, excluding
        any residual retained at the start of the block.
        """
        should_propagate = _should_propagate(threshold)
        is_self_loop = col("share") == 0
        is_active = is_self_loop | should_propagate
        dst_node = col("dst").alias("node")
        prior_gain = F.sum(when(is_self_loop, col("gain")).otherwise(0.0))
        new_delta = F.sum(col("delta") * col("share"))
        if hold:
            # A node receives its own residual again, so subtract it to avoid double-counting the gain.
            prior_gain = F.sum(
                when(is_self_loop, col("gain") - _residual_delta(threshold)).otherwise(
                    0.0
                )
            )
            new_delta = F.sum(
                when(is_self_loop, _residual_delta(threshold)).otherwise(
                    col("delta") * col("share")
                )
            )
        agg_exprs = [(prior_gain + new_delta).alias("gain"), new_delta.alias("delta")]
        state = self._deltas.filter(_should_propagate(hold or threshold)).withColumn(
            "gain", lit(0.0)
        )
        for _ in range(iterations):
            state = (
                self._deliver(state, self.routes)
                .filter(is_active)
                .groupBy(dst_node)
                .agg(*agg_exprs)
            )
        return state

    def advance(
        self,
        iterations: int,
        threshold: float | None = None,
        boost: float = 1.0,
        hold: float | None = None,
    ) -> DataFrame:
        """Run `plan_block` and return each node's cumulative ``gain`` and current ``delta``, valid until the next call.

        ``boost`` scales the block's update and cannot be combined with ``threshold``. ``hold`` cannot be used for the
        first block.
        """
        state = self.plan_block(iterations, threshold, hold)
        if boost != 1:
            state = state.join(
                self._deltas.withColumnRenamed("delta", "before"), "node"
            ).select(
                "node",
                (boost * col("gain")).alias("gain"),
                (col("before") + boost * (col("delta") - col("before"))).alias("delta"),
            )
        if (previous_totals := self._totals) is None:
            self._totals = materialize(state)
        else:
            residual = _residual_delta(hold) if hold else lit(0.0)
            grouped = state.unionByName(
                previous_totals.withColumn("delta", residual)
            ).groupBy("node")
            self._totals = materialize(
                grouped.agg(F.sum("gain").alias("gain"), F.sum("delta").alias("delta"))
            )
            release(previous_totals)
        self._deltas = self._totals.select("node", "delta")
        self.steps += iterations
        return self._totals

    def gains(self) -> DataFrame:
        """Return each ``node`` and its ``gain`` over its initial rank, in the caller's session."""
        totals = (
            self._deltas.withColumn("gain", lit(0.0))
            if self._totals is None
            else self._totals
        )
        return materialize(totals.select("node", "gain"), reader=self._caller)

    def _lay_routes(
        self, links: DataFrame, nodes: DataFrame, reset: float
    ) -> DataFrame:
        """Compute each edge's ``share`` of its source node's delta.

        Each node also gets a self-loop with share 0. This carries its gain between iterations, so each iteration
        reads the previous state only once.
        """
        edges = links.unionByName(
            nodes.select("node", col("node").alias("dst"), lit(0).alias("weight"))
        )
        if self._hubs is not None:
            edges = self._with_slices(edges).withColumn(
                "slice", pmod(F.hash("dst"), "slices")
            )
        share = (1 - reset) * col("weight") / greatest("out_weight", lit(1))
        return self._deliver(nodes, edges).select(
            *self._address, "dst", share.alias("share")
        )

    def _deliver(self, node_state: DataFrame, edges: DataFrame) -> DataFrame:
        """Join one row per node to all of that node's outgoing edges."""
        if self._hubs is not None:
            slice_ids = explode(sequence(lit(0), col("slices") - 1))
            node_state = (
                self._with_slices(node_state)
                .withColumn("slice", slice_ids)
                .drop("slices")
            )
        return edges.join(node_state.hint("shuffle_hash"), self._address)

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._hubs), "node", "left").fillna(1, ["slices"])

    @property
    def _address(self) -> list[str]:
        return ["node"] if self._hubs is None else ["node", "slice"]


def _should_propagate(threshold: float | None) -> Column:
    return lit(True) if threshold is None else F.abs("delta") > threshold


def _residual_delta(threshold: float | None) -> Column:
    return when(_should_propagate(threshold), 0.0).otherwise(col("delta"))


def _find_hubs(nodes: DataFrame, edges_per_slice: int) -> DataFrame | None:
    """Return the nodes whose outgoing edges need multiple slices, or None if there are none.

    A slice is half a partition, so there are at most two hubs per task.
    """
    num_slices = ceil(col("out_links") / edges_per_slice).cast("int")
    hubs = (
        nodes.select("node", num_slices.alias("slices")).filter("slices > 1").toArrow()
    )
    return nodes.sparkSession.createDataFrame(hubs) if hubs.num_rows else None
