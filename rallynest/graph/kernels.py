"""NumPy kernels that run within a single task on a bounded partition of a graph.

The module imports nothing from the library and is pickled by value, so executors need only NumPy and Arrow.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_linked_nodes(
    batches: Iterable[pa.RecordBatch], most_rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Convert ``src, dst`` edges to ``member, cluster`` rows, labelling each cluster with one of its members.

    Edges can be chunked arbitrarily: clusters that share a node across chunks are merged later.
    """
    for edges in _rechunk_batches(batches, most_rows):
        yield _assign_clusters(*_index_endpoints(edges), seed)


def merge_overlapping_clusters(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Merge clusters that share a member, given ``member, cluster`` rows. Input clusters become output members.

    All rows for a member must be processed together, so the caller must bound the partition size.
    """
    if batches := list(batches):
        memberships = pa.Table.from_batches(batches).sort_by("member")
        nodes, cluster_idx = np.unique(
            memberships["cluster"].to_numpy(), return_inverse=True
        )
        overlap_idx = np.flatnonzero(np.diff(memberships["member"].to_numpy()) == 0)
        yield _assign_clusters(
            nodes, cluster_idx[overlap_idx], cluster_idx[overlap_idx + 1], seed
        )


def label_components(
    vertices: pa.Table, edges: pa.Table, scope: Sequence[str]
) -> pa.Table:
    """Add ``component`` and ``component_size`` to the vertices of entire small graphs, keyed by ``scope``."""
    keys = [*scope, "id"]
    vertices = vertices.sort_by([(key, "ascending") for key in keys])
    for endpoint in ("src", "dst"):
        vertex_index = vertices.select(keys).append_column(
            f"{endpoint}_place", [np.arange(len(vertices))]
        )
        edges = edges.join(
            vertex_index, [*scope, endpoint], keys, "inner", use_threads=False
        )
    roots = _find_roots(
        len(vertices), edges["src_place"].to_numpy(), edges["dst_place"].to_numpy()
    )
    labelled = vertices.append_column("component", vertices["id"].take(roots))
    return labelled.append_column("component_size", [np.bincount(roots)[roots]])


def compute_local_pagerank(
    edges: pa.Table, reset: float, threshold: float, max_steps: int
) -> pa.Table:
    """Run PageRank in memory on the ``src, dst, weight`` edges of entire small graphs.

    Returns each node's ``gain`` over its initial rank, and its final ``delta``.
    """
    nodes, src, dst = _index_endpoints(edges)
    weight = edges["weight"].to_numpy()
    transition_weight = (1 - reset) * weight / np.bincount(src, weight)[src]
    gain = np.zeros(len(nodes))
    delta = np.full(len(nodes), reset)
    for _ in range(max_steps):
        active_delta = np.where(delta > threshold, delta, 0.0)
        if not active_delta.any():
            break
        delta = np.bincount(dst, active_delta[src] * transition_weight, len(nodes))
        gain += delta
    return pa.table({"node": nodes, "gain": gain, "delta": delta})


def pack_edges(
    edges: pa.Table, hub_weights: Mapping[int, int], parts: int, reset: float
) -> pa.Table:
    """Serialize one edge partition for `relay_rank`. It must hold every outgoing edge of its non-hub source nodes.

    ``hub_weights`` maps each hub to its total outgoing weight. Destination nodes are sorted by partition, hubs last.
    """
    src_nodes, src = np.unique(edges["src"].to_numpy(), return_inverse=True)
    dst_nodes, dst = np.unique(edges["dst"].to_numpy(), return_inverse=True)
    weight = edges["weight"].to_numpy()
    out_weight = np.bincount(src, weight)
    is_hub = np.isin(src_nodes, list(hub_weights))
    out_weight[is_hub] = [hub_weights[hub] for hub in src_nodes[is_hub]]
    dst_partition = np.where(
        np.isin(dst_nodes, list(hub_weights)), parts, dst_nodes % parts
    )
    order = np.argsort(dst_partition, kind="stable")
    offsets = np.searchsorted(dst_partition[order], np.arange(parts), "right")
    endpoints = src.astype(np.int32), np.argsort(order).astype(np.int32)[dst]
    packed = (
        src_nodes,
        dst_nodes[order],
        offsets,
        *endpoints,
        (1 - reset) * weight / out_weight[src],
    )
    return pa.table({"part": edges["part"][:1], "links": [pickle.dumps(packed)]})


def relay_rank(
    part: int, mail: Iterable[tuple], reset: float, threshold: float
) -> Iterator[tuple]:
    """Run one PageRank step on a partition's incoming messages and yield the messages for the next step.

    Each message in ``mail`` is ``part, (kind, payload)``. The payload is the partition's packed edges, its running
    totals (``nodes, gain, max delta``), or incoming deltas. A partition without totals is on its first step, where
    every source node has a delta of ``reset``.
    """
    messages = {"links": [], "totals": [], "deltas": []}
    for _, (kind, payload) in mail:
        messages[kind].append(payload)
    nodes, gain, _ = (
        messages["totals"][0]
        if messages["totals"]
        else (np.zeros(0, np.int64), None, None)
    )
    if not len(nodes):
        # The first step uses every edge, so it reaches every node that will ever receive a delta.
        nodes = np.unique(
            np.concatenate([nodes, *(targets for targets, _ in messages["deltas"])])
        )
        gain = np.zeros(len(nodes))
    delta = np.zeros(len(nodes))
    for targets, contributions in messages["deltas"]:
        delta[np.searchsorted(nodes, targets)] += contributions
    yield part, ("totals", (nodes, gain + delta, float(delta.max(initial=0.0))))

    for src_nodes, dst_nodes, offsets, src, dst, transition_weight in map(
        pickle.loads, messages["links"]
    ):
        src_delta = np.full(len(src_nodes), 0.0 if messages["totals"] else reset)
        _, src_idx, node_idx = np.intersect1d(
            src_nodes, nodes, assume_unique=True, return_indices=True
        )
        src_delta[src_idx] = delta[node_idx]
        dst_delta = np.bincount(
            dst,
            np.where(src_delta > threshold, src_delta, 0.0).take(src)
            * transition_weight,
        )
        targets = np.flatnonzero(dst_delta)
        *targets_by_partition, hub_targets = np.split(
            targets, np.searchsorted(targets, offsets)
        )
        for dst_partition, partition_targets in enumerate(targets_by_partition):
            if len(dst_idx := np.append(partition_targets, hub_targets)):
                yield dst_partition, (
                    "deltas",
                    (dst_nodes[dst_idx], dst_delta[dst_idx]),
                )


def pack_gains(
    part: int, totals: Iterable[tuple], parts: int
) -> Iterator[tuple[bytes]]:
    """Serialize the gains in the `relay_rank` totals. Hubs are replicated, so only the owning partition emits them."""
    for nodes, gain, _ in totals:
        is_owned = nodes % parts == part
        yield (pickle.dumps({"node": nodes[is_owned], "gain": gain[is_owned]}),)


def unpack_gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of `pack_gains` into ``node, gain`` rows."""
    for batch in batches:
        for packed in batch.column(0):
            yield pa.record_batch(pickle.loads(packed.as_py()))


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], most_rows: int
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of at most ``most_rows`` rows to bound the task's memory usage."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [batch] if buffer is None else [*buffer.to_batches(), batch]
        )
        while buffer.num_rows > most_rows:
            yield buffer[:most_rows]
            buffer = buffer[most_rows:]
    if buffer is not None:
        yield buffer


def _index_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each edge, the indices of its ``src`` and ``dst`` in that array."""
    nodes, indices = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    return nodes, *np.split(indices, 2)


def _assign_clusters(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray, seed: int
) -> pa.RecordBatch:
    """Label each connected component of two or more nodes with the member that has the lowest hash.

    ``left`` and ``right`` are indices into ``nodes``.
    """
    hash_order = np.argsort(_hash_nodes(nodes, seed))
    hash_rank = np.argsort(hash_order)
    nodes, roots = nodes[hash_order], _find_roots(
        len(nodes), hash_rank[left], hash_rank[right]
    )
    is_connected = np.bincount(roots)[roots] > 1
    return pa.record_batch(
        {"member": nodes[is_connected], "cluster": nodes[roots[is_connected]]}
    )


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using vectorized union-find."""
    parent = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids with a seeded, collision-free function that is deterministic across tasks."""
    hashes = nodes.astype(np.uint64)
    for key in np.random.SeedSequence(seed).generate_state(3, np.uint64):
        hashes = (hashes + key) * (key | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
    return hashes
