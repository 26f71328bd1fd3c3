"""A property graph backed by vertex and edge DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from rallynest.operators.joins import skew_aware_join
from rallynest.sources.schemas import require_columns
from rallynest.sources.scratch import materialize
from rallynest.sources.store import StoredTable

ENDPOINT_COLUMNS = ("src", "dst")
WIN_LOSS_COLUMNS = ("wins", "losses")


@dataclass(frozen=True)
class Graph:
    """Players with a unique ``id`` of any orderable type, and one edge per match from winner ``src`` to loser ``dst``.

    Parallel edges, self-loops and null or unknown endpoints are allowed. ``scope`` optionally lists non-null
    columns of both tables, such as an event or a season. Each distinct scope key identifies an independent graph,
    and every operation processes all of them at once.
    """

    vertices: DataFrame
    edges: DataFrame
    scope: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        require_columns(self.vertices.columns, [*self.scope, "id"], "vertices")
        require_columns(self.edges.columns, [*self.scope, *ENDPOINT_COLUMNS], "edges")

    @classmethod
    def spanned_by(
        cls, edges: DataFrame, players: DataFrame, scope: Sequence[str] = ()
    ) -> Graph:
        """Build a graph from ``edges`` and the ``players`` they reference, with win/loss counts over those edges."""
        endpoints = _unpivot_endpoints(edges, scope)
        counts = _count_wins_and_losses(endpoints, scope)
        vertices = (
            skew_aware_join(counts, players, ["id"], like=endpoints)
            if scope
            else counts.join(players, "id")
        )
        return cls(
            vertices.select(*scope, *players.columns, *WIN_LOSS_COLUMNS),
            edges,
            tuple(scope),
        )

    def filter_edges(self, condition: Column) -> Graph:
        """Filter the edges by ``condition``, keeping all vertices."""
        return replace(self, edges=self.edges.filter(condition))

    def reverse(self) -> Graph:
        """Reverse every edge so that it points from loser to winner."""
        return replace(
            self, edges=self.edges.withColumns({"src": col("dst"), "dst": col("src")})
        )

    def triplets(
        self,
        *attributes: str,
        how: str = "inner",
        like: DataFrame | None = None,
        hashed: bool = False,
    ) -> DataFrame:
        """Join the edges with the vertex attributes of both endpoints, as ``src_NAME`` and ``dst_NAME``.

        Edges with an unknown endpoint are dropped unless ``how`` is 'left'. See `skew_aware_join` for ``like`` and
        ``hashed``.
        """
        joined = self.edges
        for endpoint in ENDPOINT_COLUMNS:
            prefixed_cols = (
                col(name).alias(f"{endpoint}_{name}") for name in attributes
            )
            vertex_attrs = self.vertices.select(
                *self.scope, col("id").alias(endpoint), *prefixed_cols
            )
            joined = skew_aware_join(
                joined,
                vertex_attrs,
                [*self.scope, endpoint],
                how,
                like=self.edges if like is None else like,
                hashed=hashed,
            )
        return joined

    def records(self) -> DataFrame:
        """Return every vertex with its ``wins`` and ``losses``, including matches against unknown opponents."""
        counts = _count_wins_and_losses(
            _unpivot_endpoints(self.edges, self.scope), self.scope
        )
        return (
            self.vertices.drop(*WIN_LOSS_COLUMNS)
            .join(counts, [*self.scope, "id"], "left")
            .fillna(0, WIN_LOSS_COLUMNS)
        )

    def size(self) -> DataFrame:
        """Count the ``players`` and ``matches`` in each graph, including edges with an unknown endpoint."""
        vertices = self.vertices.select(*self.scope, lit(True).alias("is_vertex"))
        edges = self.edges.select(*self.scope, lit(False).alias("is_vertex"))
        return (
            vertices.unionByName(edges)
            .groupBy(*self.scope)
            .agg(
                count_if("is_vertex").alias("players"),
                count_if(~col("is_vertex")).alias("matches"),
            )
        )

    def numbered(self) -> tuple[DataFrame, DataFrame]:
        """Return the vertices with a 64-bit surrogate key ``node``, and the weighted edges (links) between those keys.

        Edges from one known vertex to another are aggregated into one link, with their count as its ``weight``.
        Iterative algorithms can then work on plain longs, regardless of the id type and scope.
        """
        vertices = materialize(
            self.vertices.withColumn("node", monotonically_increasing_id())
        )
        weighted_edges = self.edges.groupBy(*self.scope, *ENDPOINT_COLUMNS).agg(
            count("*").alias("weight")
        )
        links = Graph(vertices, weighted_edges, self.scope).triplets(
            "node", like=self.edges
        )
        return vertices, links.select(
            *self.scope,
            *(col(f"{endpoint}_node").alias(endpoint) for endpoint in ENDPOINT_COLUMNS),
            "weight",
        )


def store_subgraph(edges: DataFrame, players: DataFrame, output_dir: str) -> Graph:
    """Write ``edges`` and a ``vertices`` table of the players they reference, and return the stored graph."""
    spark = edges.sparkSession
    graph = Graph.spanned_by(
        StoredTable(spark, f"{output_dir}/edges").replace(edges), players
    )
    return replace(
        graph,
        vertices=StoredTable(spark, f"{output_dir}/vertices").replace(graph.vertices),
    )


def _unpivot_endpoints(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.select(*scope, expr("stack(2, src, true, dst, false) AS (id, won)"))


def _count_wins_and_losses(endpoints: DataFrame, scope: Sequence[str]) -> DataFrame:
    return endpoints.groupBy(*scope, "id").agg(
        count_if("won").alias("wins"), count_if(~col("won")).alias("losses")
    )
