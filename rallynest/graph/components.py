"""Connected components by iterative graph contraction.

Each task merges the edges in its partition into clusters and labels each cluster with a randomly chosen member.
Clusters from different tasks overlap, so the next level shuffles by member, merges clusters that share a member, and
continues with only the cluster labels. A constant fraction of the labels is eliminated every two levels regardless of
topology, so even long chains take a logarithmic number of levels (compare Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020).

Each level requires one shuffle and no joins. A task emits each member once, so even a hub with a third of all edges
sends at most one row per task to the next level. Contraction ends when a level fits in a tenth of one task's row limit.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from rallynest.graph import kernels
from rallynest.graph.model import ENDPOINT_COLUMNS, Graph
from rallynest.operators.joins import skew_aware_join
from rallynest.session import choose_task_count
from rallynest.sources.scratch import frees_scratch, materialize, materialize_if_needed

MEMBERSHIP_SCHEMA = "member bigint, cluster bigint"
FEWEST_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_BUNDLE = 500_000


@frees_scratch
def connected_components(
    graph: Graph, rows_per_task: int = 2_000_000, small_graph_rows: int = 100_000
) -> DataFrame:
    """Return every vertex with its ``component`` (the smallest vertex id in the component) and ``component_size``.

    Edges are treated as undirected, edges with an unknown endpoint are ignored, and isolated vertices are singletons.

    Scoped graphs with at most ``small_graph_rows`` vertices and edges combined are bundled and solved within tasks
    after a single shuffle. This threshold and ``rows_per_task`` bound task memory and do not affect the result.
    """
    if not graph.scope:
        return _find_components_by_contraction(graph, rows_per_task)

    vertices = materialize(graph.vertices)
    edges = graph.edges.select(*graph.scope, *ENDPOINT_COLUMNS)
    graph_sizes = materialize(
        vertices.select(*graph.scope)
        .union(edges.select(*graph.scope))
        .groupBy(*graph.scope)
        .count()
    )
    is_large = col("count") > small_graph_rows
    large_graph_count, total_small_rows = graph_sizes.agg(
        count_if(is_large), F.sum(when(~is_large, col("count")))
    ).first()
    if not large_graph_count:
        return _find_components_in_tasks(
            Graph(vertices, edges, graph.scope), total_small_rows or 0
        )

    large_scopes = materialize(graph_sizes.filter(is_large).select(*graph.scope))

    def filter_graph(join_type: str) -> Graph:
        return Graph(
            skew_aware_join(vertices, large_scopes, graph.scope, join_type),
            skew_aware_join(edges, large_scopes, graph.scope, join_type),
            graph.scope,
        )

    components = _find_components_by_contraction(
        filter_graph("left_semi"), rows_per_task
    )
    if total_small_rows:
        components = components.unionByName(
            _find_components_in_tasks(filter_graph("left_anti"), total_small_rows)
        )
    return components.select(*vertices.columns, "component", "component_size")


@frees_scratch
def extend_components(earlier: DataFrame, graph: Graph) -> DataFrame:
    """Update ``id, component`` from a previous run with the edges of ``graph``, which may also have new vertices.

    Each existing component is treated as a single vertex, so only edges between different components are contracted.
    """
    vertex_ids = graph.vertices.select("id")
    initial_components = materialize_if_needed(
        vertex_ids.join(earlier, "id", "left").select(
            "id", coalesce("component", "id").alias("component")
        )
    )
    component_edges = (
        Graph(initial_components, graph.edges)
        .triplets("component")
        .selectExpr("src_component AS src", "dst_component AS dst")
    )
    merged_components = connected_components(
        Graph.spanned_by(
            materialize(component_edges.filter("src <> dst").distinct()), vertex_ids
        )
    )
    component_mapping = materialize_if_needed(
        merged_components.selectExpr("id AS component", "component AS merged")
    )
    joined = skew_aware_join(
        initial_components, component_mapping, ["component"], "left"
    )
    return joined.select("id", coalesce("merged", "component").alias("component"))


@frees_scratch
def linked_sets(links: DataFrame, rows_per_task: int = 2_000_000) -> DataFrame:
    """Return ``member, cluster`` for every numeric node id in the ``src, dst`` edges. Cluster labels are member ids."""
    return _resolve_root_clusters(_contract(links, rows_per_task))


def _find_components_in_tasks(graph: Graph, rows: int) -> DataFrame:
    """Hash-partition small graphs into bundles by scope, and compute each bundle's components in a single task."""
    scope = graph.scope
    bundle_count = choose_task_count(
        graph.vertices.sparkSession, rows, FEWEST_ROWS_PER_TASK, MAX_ROWS_PER_BUNDLE
    )
    column_types = dict(graph.vertices.dtypes)
    column_types |= dict.fromkeys(ENDPOINT_COLUMNS, column_types["id"])
    edges = graph.edges.select(
        *(
            col(name).try_cast(column_types[name]).alias(name)
            for name in (*scope, *ENDPOINT_COLUMNS)
        )
    )
    bundle_id = pmod(xxhash64(*scope), lit(bundle_count))
    vertices, edges = (
        df.withColumn("_bundle", bundle_id) for df in (graph.vertices, edges)
    )
    output_schema = vertices.withColumns(
        {"component": col("id"), "component_size": lit(1).cast("bigint")}
    ).schema
    cogrouped = vertices.groupBy("_bundle").cogroup(edges.groupBy("_bundle"))
    components = cogrouped.applyInArrow(
        lambda vertex_table, edge_table: kernels.label_components(
            vertex_table, edge_table, scope
        ),
        output_schema.toNullable(),
    )
    return components.drop("_bundle")


@frees_scratch
def _find_components_by_contraction(graph: Graph, rows_per_task: int) -> DataFrame:
    vertices, links = graph.numbered()
    clusters = linked_sets(links, rows_per_task).withColumnRenamed("member", "node")
    members = materialize(
        vertices.join(clusters, "node", "left").withColumn(
            "cluster", coalesce("cluster", "node")
        )
    )
    labels = members.groupBy("cluster").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return skew_aware_join(members, labels, ["cluster"]).drop("cluster", "node")


def _contract(links: DataFrame, rows_per_task: int) -> list[DataFrame]:
    """Return a ``member, cluster`` DataFrame per level. Each level's members are the previous level's clusters.

    In the last level, each member belongs to exactly one cluster.
    """
    merge_links = partial(kernels.merge_linked_nodes, most_rows=rows_per_task, seed=0)
    level = materialize(
        links.select("src", "dst").mapInArrow(merge_links, MEMBERSHIP_SCHEMA)
    )
    levels = []
    while (row_count := level.count()) > rows_per_task // 10:
        levels.append(level)
        task_count = choose_task_count(
            links.sparkSession, row_count, FEWEST_ROWS_PER_TASK, rows_per_task
        )
        merge_clusters = partial(
            kernels.merge_overlapping_clusters, seed=len(levels) // 2
        )
        level = materialize(
            level.repartition(task_count, "member").mapInArrow(
                merge_clusters, MEMBERSHIP_SCHEMA
            )
        )
    return [
        *levels,
        materialize(
            level.toDF("src", "dst")
            .coalesce(1)
            .mapInArrow(merge_links, MEMBERSHIP_SCHEMA)
        ),
    ]


def _resolve_root_clusters(levels: list[DataFrame]) -> DataFrame:
    """Map each member of the first level to its root cluster, joining in reverse order so small levels come first."""
    *lower_levels, resolved = levels
    for level in reversed(lower_levels):
        parents = level.groupBy("member").agg(F.min("cluster").alias("cluster"))
        root_mapping = resolved.select(
            col("member").alias("cluster"), col("cluster").alias("outer")
        )
        joined = skew_aware_join(
            parents,
            materialize_if_needed(root_mapping),
            ["cluster"],
            "left",
            like=level,
        )
        resolved = joined.select(
            "member", coalesce("outer", "cluster").alias("cluster")
        )
    return resolved
