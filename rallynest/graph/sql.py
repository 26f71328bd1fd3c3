"""Recursive DuckDB SQL fragments for the graph algorithms, used to build the queries' SQL statements.

Each fragment expects ``vertices(graph, id)`` and ``edges(graph, src, dst)`` in a ``WITH RECURSIVE`` clause.
"""

KNOWN_EDGES = """
known_edges AS MATERIALIZED (
    SELECT graph, src, dst
    FROM edges e
    SEMI JOIN vertices s ON s.graph = e.graph AND s.id = e.src
    SEMI JOIN vertices d ON d.graph = e.graph AND d.id = e.dst
)"""

# Defines the CTE components(graph, id, component, component_size).
COMPONENTS = f"""{KNOWN_EDGES},
neighbours AS MATERIALIZED (SELECT graph, src, dst FROM known_edges UNION SELECT graph, dst, src FROM known_edges),
labels(graph, id, label) USING KEY (graph, id) AS (
    SELECT graph, id, id FROM vertices
    UNION ALL
    SELECT offer.*
    FROM (
        SELECT n.graph, n.dst AS id, min(changed.label) AS label
        FROM labels changed JOIN neighbours n ON n.graph = changed.graph AND n.src = changed.id
        GROUP BY ALL
    ) offer JOIN recurring.labels held USING (graph, id)
    WHERE offer.label < held.label
),
components AS (
    SELECT graph, id, label AS component, count(*) OVER (PARTITION BY graph, label) AS component_size FROM labels
)"""

# Defines the CTE ranks(graph, id, pagerank). Also requires settings(tolerance).
PAGERANK = f"""{KNOWN_EDGES},
shares AS MATERIALIZED (
    SELECT graph, src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY graph, src) AS share FROM known_edges
),
deltas(graph, id, delta) AS (
    SELECT graph, id, 0.15::DOUBLE FROM vertices
    UNION ALL
    SELECT s.graph, s.dst, sum(d.delta * s.share)
    FROM deltas d JOIN shares s ON s.graph = d.graph AND s.src = d.id
    WHERE round(d.delta, 12) > (SELECT tolerance FROM settings)
    GROUP BY s.graph, s.dst
),
ranks AS (
    SELECT graph, id, sum(delta) / avg(sum(delta)) OVER (PARTITION BY graph) AS pagerank
    FROM deltas
    GROUP BY graph, id
)"""

# Defines the CTE placed_ranks(graph, id, pagerank, place).
RANKED_PAGERANK = f"""{PAGERANK},
placed_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY graph ORDER BY round(pagerank, 6) DESC, id)::INTEGER AS place FROM ranks
)"""
