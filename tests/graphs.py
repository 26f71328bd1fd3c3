"""Small graphs, and brute-force versions of the graph algorithms."""

from collections import Counter
from random import Random

import numpy as np

from rallynest.graph import Graph
from rallynest.session import create_literal_df


def make_graph(session, ids, edges, kind="bigint"):
    vertices = create_literal_df(session, [(vertex,) for vertex in ids], f"id {kind}")
    return Graph(vertices, create_literal_df(session, edges, f"src {kind}, dst {kind}"))


def generate_dirty_edges(seed, size):
    """Random edges over 0 to size - 1, with a hub, copies, a loop, a two-cycle, and null and unknown ends."""
    random = Random(seed)
    scattered = [
        (random.randrange(size - 5), random.randrange(size - 5))
        for _ in range(2 * size)
    ]
    hub = [random.choice([(0, other), (other, 0)]) for other in range(size - 5)]
    return (
        scattered
        + hub
        + [(1, 2)] * 9
        + [(3, 3), (size - 2, size - 3), (size - 3, size - 2), (4, None), (999, 5)]
    )


def reference_components(ids, edges):
    label = {vertex: vertex for vertex in ids}
    known = [(src, dst) for src, dst in edges if src in label and dst in label]
    while any(label[src] != label[dst] for src, dst in known):
        for src, dst in known:
            label[src] = label[dst] = min(label[src], label[dst])
    sizes = Counter(label.values())
    return [(vertex, smallest, sizes[smallest]) for vertex, smallest in label.items()]


def transition_matrix(size, edges, reset=0.15):
    matrix = np.zeros((size, size))
    for src, dst in edges:
        if src in range(size) and dst in range(size):
            matrix[dst, src] += 1
    return (1 - reset) * matrix / np.maximum(matrix.sum(axis=0), 1)


def reference_pagerank(size, edges, tolerance):
    matrix = transition_matrix(size, edges)
    rank = delta = np.full(size, 0.15)
    while (sends := delta.round(12) > tolerance).any():
        delta = matrix @ (delta * sends)
        rank = rank + delta
    return dict(enumerate(rank / rank.mean()))
