"""Array-based PageRank iteration for graphs with many edges.

Edges are partitioned by source once, and each partition is packed into arrays and cached. In each step, every
partition sends every other one array of pre-aggregated deltas, which avoids joining edges and hashing deltas. The edges
of a hub (a node with high out-degree) are partitioned by destination instead, and its delta is sent to every partition.
"""

from __future__ import annotations

from functools import partial

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when

from rallynest.graph import kernels
from rallynest.session import choose_task_count
from rallynest.sources.scratch import materialize, ensure_checkpoint_dir

MIN_EDGES_PER_PARTITION = 250_000
MOST_LINKS_PER_PART = 2_000_000


class PackedFlow:
    """Propagates deltas above ``threshold`` along the ``src, dst, weight`` edges of a materialized table.

    Each block of steps is checkpointed, so losing an executor requires recomputing at most the current block.
    """

    def __init__(self, links: DataFrame, reset: float, threshold: float):
        self._spark = links.sparkSession
        num_edges = links.count()
        ensure_checkpoint_dir(self._spark)
        self._parts = num_partitions = choose_task_count(
            self._spark, num_edges, MIN_EDGES_PER_PARTITION, MOST_LINKS_PER_PART
        )
        # A hub's edges would fill over half a partition, so this collects at most two hubs per partition.
        out_degrees = links.groupBy("src").agg(
            F.sum("weight").alias("weight"), count("*").alias("links")
        )
        hub_weights = {
            hub.src: hub.weight
            for hub in out_degrees.filter(
                col("links") > num_edges / (2 * num_partitions)
            ).collect()
        }
        partition_id = pmod(
            when(col("src").isin(*hub_weights), col("dst")).otherwise(col("src")),
            lit(num_partitions),
        )
        packed = (
            links.select(partition_id.alias("part"), "src", "dst", "weight")
            .groupBy("part")
            .applyInArrow(
                lambda edges: kernels.pack_edges(
                    edges, hub_weights, num_partitions, reset
                ),
                "part bigint, links binary",
            )
        )
        self.routes = packed.rdd.map(
            lambda row: (row.part, ("links", row.links))
        ).partitionBy(num_partitions)
        self.routes.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._relay = partial(kernels.relay_rank, reset=reset, threshold=threshold)
        self._mail: RDD = self.routes.mapPartitionsWithIndex(self._relay)
        self.steps = 0

    def __enter__(self) -> PackedFlow:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.routes.unpersist()
        self._mail.unpersist()

    def largest_delta_after(self, steps: int) -> float:
        """Run a block of steps as one job and return the maximum remaining delta across all nodes."""
        previous_messages = self._mail
        for _ in range(steps):
            # Both RDDs are co-partitioned, so the union combines messages and edges without shuffling the edges.
            self._mail = self.routes.union(
                self._mail.partitionBy(self._parts)
            ).mapPartitionsWithIndex(self._relay)
        self._mail.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
        max_delta = self._totals().map(lambda totals: totals[-1]).fold(0.0, max)
        previous_messages.unpersist()
        self.steps += steps
        return max_delta

    def gains(self) -> DataFrame:
        """Return the ``gain`` over the initial rank for each ``node`` that has received a delta."""
        packed = self._totals().mapPartitionsWithIndex(
            partial(kernels.pack_gains, parts=self._parts)
        )
        packed_df = self._spark.createDataFrame(packed, "gains binary")
        return materialize(
            packed_df.mapInArrow(kernels.unpack_gains, "node bigint, gain double")
        )

    def _totals(self) -> RDD:
        return (
            self._mail.values().filter(lambda message: message[0] == "totals").values()
        )
