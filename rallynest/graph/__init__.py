"""Match graphs: players as vertices, matches as edges from winner to loser."""

from rallynest.graph.components import connected_components, extend_components
from rallynest.graph.model import Graph, store_subgraph
from rallynest.graph.rank import NotConvergedError, converged_pagerank, pagerank

__all__ = [
    "Graph",
    "NotConvergedError",
    "connected_components",
    "converged_pagerank",
    "extend_components",
    "pagerank",
    "store_subgraph",
]
