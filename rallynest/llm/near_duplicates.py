"""Near-duplicate document detection using the weighted Jaccard similarity of word shingles.

Identical texts map to one node. Nodes whose `bag_minhash` signatures match in a band share an LSH bucket, and two
nodes in a bucket have an edge if their exact similarity meets the threshold. Each connected component is a duplicate
class.

A bucket can hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Every member is compared with two pivots, which resolves small buckets and dense clusters of near duplicates.
2. Where several classes remain, members are regrouped by the rarest shingles they share with another class. This
   prunes members that only have a passage in common, and separates a cluster's outliers from its core.
3. The few members still outside a group's largest class are compared with the rest in bounded-size blocks: first
   with a random subset, where most find a match, and with the whole group only if they do not.

A dense cluster produces many similar buckets, so buckets with the same central pivot are merged into one candidate
group, identified by the ``circle`` column. None of these steps can miss a connection within a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rallynest.graph.components import linked_sets
from rallynest.llm.arrays import sizes_to_offsets, to_list_array
from rallynest.llm.bag_minhash import compute_band_keys, compute_signatures
from rallynest.llm.documents import annotate, map_batches, text_key, whole_text
from rallynest.llm.overlaps import (
    EDGES_SCHEMA,
    link_similar_texts,
    similar_pairs,
    token_sets,
)
from rallynest.llm.words import Words
from rallynest.operators.joins import skew_aware_join
from rallynest.sources.scratch import frees_scratch, materialize

# Pruning bounds are relaxed by this factor so that rounding errors never exclude a pair at the threshold.
ROUNDING_FACTOR = 1 - 1e-9
# The cost of comparing two blocks grows with the rows of one times the shingles of the other. Within these bounds, a
# block has as many rows as there are probes, since smaller blocks would mostly just replicate the probes.
MIN_BLOCK_ROWS = 50
MAX_BLOCK_ROWS = 2_000
# Large candidate groups are first searched in partitions of this size, which grows by the factor below each round.
FIRST_PART_ROWS = 4_000
PARTITION_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the default bands, the LSH false negative rate is three in a million for a pair at the threshold, and below
    one in 10^12 at similarity 0.9. ``block_shingles`` limits task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def sign(self, texts: pa.Array) -> dict:
        """Return each text's shingle count as ``weight`` and its LSH band keys as ``buckets``."""
        bags = Words(texts).shingles(self.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, self.bands * self.rows_per_band), self.bands
        )
        return {
            "weight": np.diff(sizes_to_offsets(bags.counts)[bags.bounds]),
            "buckets": to_list_array(
                band_keys.ravel(), np.arange(len(texts) + 1) * self.bands
            ),
        }


@frees_scratch
def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``class_size`` (in rows).

    Case and punctuation are ignored as in `Words`, and a text shorter than a shingle counts as one shingle. A text
    without words matches only exact duplicates, and null is treated as empty. Repeated rows count as duplicates. Rows
    with a null id are grouped normally, and a class containing only such rows has a null id. Other columns are dropped.
    """
    signed = _sign(docs, similarity)
    classes = _assign_duplicate_classes(docs, signed, similarity)
    return skew_aware_join(signed, classes, ["key"], counts=classes).select(
        "doc_id", "class_id", "class_size"
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row from each of the `duplicate_classes`, choosing one with the smallest id."""
    retained_keys = (
        _assign_duplicate_classes(docs, _sign(docs, similarity), similarity)
        .filter("is_kept")
        .select("key")
    )
    rows = docs.select(struct("*").alias("row"), text_key().alias("key"), "doc_id")
    deduplicated = rows.groupBy("key").agg(
        min_by("row", struct(isnull("doc_id"), "doc_id")).alias("row")
    )
    return deduplicated.join(retained_keys, "key").select("row.*")


def _sign(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signed = annotate(
        docs.select("doc_id", "text"),
        similarity.sign,
        "weight bigint, buckets array<bigint>",
    )
    return materialize(
        signed.select("doc_id", text_key().alias("key"), "weight", "buckets")
    )


@frees_scratch
def _assign_duplicate_classes(
    docs: DataFrame, signed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``key``, ``count``, ``class_id`` and ``class_size`` per distinct text; ``is_kept`` flags one per class."""
    distinct_texts = signed.groupBy("key", "weight", "buckets").agg(
        F.min("doc_id").alias("doc_id"), _count()
    )
    nodes = materialize(distinct_texts.withColumn("id", monotonically_increasing_id()))
    labelled_nodes = materialize(
        _with_component(
            nodes.drop("buckets"), _find_components(docs, nodes, similarity)
        )
    )
    classes = materialize(
        labelled_nodes.groupBy("component").agg(
            F.min("doc_id").alias("class_id"),
            F.sum("count").alias("class_size"),
            F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias("kept_key"),
            _count(),
        )
    )
    assignments = skew_aware_join(
        labelled_nodes, classes.drop("count"), ["component"], counts=classes
    )
    return materialize(
        assignments.selectExpr(
            "key", "count", "class_id", "class_size", "key = kept_key AS is_kept"
        )
    )


@frees_scratch
def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every node with at least one edge."""
    pairs = _build_pivot_pairs(nodes)
    candidates = nodes.join(pairs, "id", "left_semi").select("key", "id")
    distinct_texts = docs.select(
        text_key().alias("key"), whole_text().alias("text")
    ).dropDuplicates(["key"])
    texts = materialize(distinct_texts.join(candidates, "key").select("id", "text"))

    edges = _verify_pivot_pairs(pairs, texts, similarity)
    components = linked_sets(edges).toDF("id", "component")
    members = _filter_multi_component_groups(
        _with_component(
            pairs.filter("in_circle").selectExpr("pivot AS circle", "id", "weight"),
            components,
        )
    )
    if members.isEmpty():
        return components

    members = pending = _regroup_candidates(members, texts, similarity)
    max_group_size = members.agg(F.max("count")).first()[0] or 0
    partition_rows = 0
    while partition_rows < max_group_size:
        partition_rows = max(FIRST_PART_ROWS, PARTITION_GROWTH_FACTOR * partition_rows)
        partition_id = pmod(
            xxhash64("id", lit(partition_rows)), ceil(col("count") / partition_rows)
        )
        partitioned = pending.select(
            xxhash64("circle", partition_id).alias("circle"),
            "id",
            "weight",
            "component",
        )
        unresolved = _with_blocks(partitioned, similarity.block_shingles)
        if not unresolved.isEmpty():
            edges = edges.union(_block_links(unresolved, texts, similarity))
            components = linked_sets(edges).toDF("id", "component")
        pending = _with_component(
            members.filter(col("count") > partition_rows), components
        )
    return components


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Set each node's current ``component``, defaulting to its own id if it has no edges."""
    joined = nodes.drop("component").join(components, "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


@frees_scratch
def _build_pivot_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each node with the two pivots of every bucket it shares, returning one row per node and ``pivot``.

    The lowest-weight member is closest to all others when they only add to a common passage. The central member, with
    the largest total bucket size, is closest when they are edits of one original. ``in_circle`` marks a node as part
    of the central pivot's candidate group if it still has to be compared with other members.
    """
    entries = nodes.filter("weight > 0").select(
        "id", "weight", explode("buckets").alias("bucket")
    )
    min_weight_node = struct(
        min_by("id", "weight").alias("id"), F.min("weight").alias("weight")
    ).alias("lightest")
    buckets = materialize(
        entries.groupBy("bucket").agg(_count(), min_weight_node).filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("id"))
    members = materialize(
        skew_aware_join(entries, buckets, ["bucket"], counts=buckets).withColumn(
            "company", centrality
        )
    )
    centres = members.groupBy("bucket").agg(
        F.min(struct(-col("company"), "weight", "id")).alias("central")
    )
    pivots_expr = """
        stack(2, lightest.id, lightest.weight, false,
                 central.id, central.weight, count > 2 AND id NOT IN (lightest.id, central.id))
        AS (pivot, pivot_weight, in_circle)
    """
    pairs = skew_aware_join(members, centres, ["bucket"], counts=buckets).selectExpr(
        "id", "weight", pivots_expr
    )
    deduplicated = pairs.groupBy("id", "weight", "pivot", "pivot_weight").agg(
        bool_or("in_circle").alias("in_circle")
    )
    return materialize(deduplicated)


def _verify_pivot_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge for each node-pivot pair whose exact similarity meets the threshold."""
    ratio = least("weight", "pivot_weight") / greatest("weight", "pivot_weight")
    candidates = (
        pairs.filter("id <> pivot")
        .filter(ratio >= similarity.threshold)
        .selectExpr("id AS src", "pivot AS dst")
    )
    with_src_text = candidates.join(texts.toDF("src", "src_text"), "src")
    text_pairs = skew_aware_join(
        with_src_text, texts.toDF("dst", "dst_text"), ["dst"], like=candidates
    )
    verify = partial(
        similar_pairs,
        shingle_words=similarity.shingle_words,
        threshold=similarity.threshold,
    )
    return materialize(map_batches(text_pairs, verify, EDGES_SCHEMA))


@frees_scratch
def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep the members of candidate groups that span multiple components."""
    return materialize(
        _filter_multi_component_keys(materialize(members), "circle").select(
            *members.columns
        )
    )


def _filter_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` spans multiple components, and add the key's row ``count`` and minimum id (``first``)."""
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    key_stats = rows.groupBy(key).agg(is_shared, _count(), F.min("id").alias("first"))
    shared_keys = materialize(key_stats.filter("is_shared").drop("is_shared"))
    return skew_aware_join(rows, shared_keys, [key], counts=shared_keys)


@frees_scratch
def _regroup_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build new candidate groups of roughly ``count`` nodes, preserving every similar pair from different components.

    Uses prefix filtering. Similarity t requires an overlap of at least t times either weight, and t / (1 + t) times
    their sum. If a node requires an overlap of n, the rarest token it shares with a match is not among its n - 1 most
    frequent. It only needs comparing with nodes that have one of its other tokens, and most nodes share none of those.
    """
    threshold = similarity.threshold
    tokenise = partial(token_sets, shingle_words=similarity.shingle_words)
    node_cols = ["id", "weight", "component"]
    weight = col("weight")
    tokenised = annotate(
        texts.join(members.select(*node_cols).distinct(), "id"),
        tokenise,
        "tokens array<bigint>",
    )
    tokens = materialize(tokenised.drop("text")).select(
        *node_cols, explode("tokens").alias("token")
    )
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"].alias(
        "tokens"
    )
    shared_tokens = (
        _filter_multi_component_keys(tokens, "token")
        .groupBy(*node_cols)
        .agg(rarest_first)
    )
    candidates = materialize(
        shared_tokens.filter(size("tokens") >= ROUNDING_FACTOR * threshold * weight)
    )

    group_members = members.join(candidates, "id", "left_semi")
    groups = materialize(
        group_members.groupBy("circle").agg(F.min("weight").alias("lightest"), _count())
    )
    min_weights = (
        skew_aware_join(group_members, groups, ["circle"], counts=groups)
        .groupBy("id")
        .agg(F.min("lightest").alias("least"))
    )
    min_overlap = ceil(
        ROUNDING_FACTOR
        * threshold
        * greatest(weight, (weight + col("least")) / (1 + threshold))
    )
    prefix = F.slice(
        "tokens", 1, greatest(size("tokens") - min_overlap + 1, lit(0)).cast("int")
    )
    prefix_tokens = materialize(
        candidates.join(min_weights, "id").select(
            *node_cols, explode(prefix).alias("token")
        )
    )

    rounded_count = F.pow(2, ceil(log2("count"))).cast("bigint")
    group_cols = [
        xxhash64("first", rounded_count).alias("circle"),
        rounded_count.alias("count"),
    ]
    return materialize(
        _filter_multi_component_keys(prefix_tokens, "token")
        .select(*node_cols, *group_cols)
        .distinct()
    )


@frees_scratch
def _with_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Keep members of multi-component groups, and add each group's ``heaviest`` component and block counts."""
    components = members.groupBy("circle", "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("rows")
    )
    weight = F.sum("weight")
    rows = F.sum("rows")
    heaviest = F.max(struct("weight", "rows", "component"))
    block_rows = least(
        greatest(rows - heaviest["rows"], lit(MIN_BLOCK_ROWS)), lit(MAX_BLOCK_ROWS)
    )

    def count_blocks(weight: Column, rows: Column) -> Column:
        return greatest(ceil(weight / block_shingles), ceil(rows / block_rows))

    layouts = components.groupBy("circle").agg(
        rows.alias("count"),
        heaviest["component"].alias("heaviest"),
        count_blocks(weight, rows).alias("target_blocks"),
        count_blocks(weight - heaviest["weight"], rows - heaviest["rows"]).alias(
            "probe_blocks"
        ),
    )
    layouts = materialize(layouts.filter("probe_blocks > 0"))
    return materialize(skew_aware_join(members, layouts, ["circle"], counts=layouts))


def _block_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges by comparing members outside each group's heaviest component (probes) with all its members (targets).

    Each target is hashed to one target block and replicated across all probe blocks, and vice versa for probes.
    """
    roles = when(col("component") == col("heaviest"), lit([False])).otherwise(
        lit([False, True])
    )
    with_roles = members.join(texts, "id").withColumn("is_probe", explode(roles))
    replicated = with_roles.selectExpr(
        "*",
        "explode(sequence(0, if(is_probe, target_blocks, probe_blocks) - 1)) AS other",
    )
    blocks = replicated.selectExpr(
        "circle",
        "if(is_probe, pmod(xxhash64(id), probe_blocks), other) AS probe_block",
        "if(is_probe, other, pmod(xxhash64(id), target_blocks)) AS target_block",
        "is_probe",
        "component",
        "text",
    ).groupBy("circle", "probe_block", "target_block")
    shingle_words = similarity.shingle_words
    threshold = similarity.threshold
    return materialize(
        blocks.applyInArrow(
            lambda block: link_similar_texts(block, shingle_words, threshold),
            EDGES_SCHEMA,
        )
    )


def _count() -> Column:
    return count("*").alias("count")
