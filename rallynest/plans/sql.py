"""DuckDB reference queries that tests use to verify the job summaries."""

from rallynest.finals.sql import CIRCUIT_RANKS, TOTAL_POINTS
from rallynest.listings.sql import CLEANING_CTES
from rallynest.tour.sql import VERTICES_CTE, TOUR_CTES

PLAYER_SUMMARY = f"""
WITH RECURSIVE {CIRCUIT_RANKS}
SELECT id, name, total_points,
       (SELECT count(*) FROM finals_matches WHERE src = id) AS wins,
       (SELECT count(*) FROM finals_matches WHERE dst = id) AS losses,
       row_number() OVER (ORDER BY total_points DESC, id) = 1 AS is_champion, pagerank
FROM ({TOTAL_POINTS}) JOIN ranks USING (id)
"""

# Expects edges(graph, src, dst) for the three graphs.
SIZES_AND_LEADERS = f"""{VERTICES_CTE},
leaders AS (
    SELECT * FROM vertices WHERE wins > 0 QUALIFY row_number() OVER (PARTITION BY graph ORDER BY wins DESC, id) = 1
)
SELECT g.graph,
       CASE g.graph WHEN 'full' THEN (SELECT count(*) FROM players)
                    ELSE (SELECT count(*) FROM vertices v WHERE v.graph = g.graph) END AS players,
       (SELECT count(*) FROM edges e WHERE e.graph = g.graph) AS matches,
       id AS leader_id, name AS leader_name, wins AS leader_wins
FROM (VALUES ('full'), ('group_stage'), ('majors')) g(graph) LEFT JOIN leaders USING (graph)
"""

GRAPH_SUMMARY = f"""
WITH {TOUR_CTES},
edges AS (
    SELECT 'full' AS graph, src, dst FROM by_id
    UNION ALL SELECT 'group_stage', src, dst FROM finals_stage
    UNION ALL SELECT 'majors', src, dst FROM by_major_name
), {SIZES_AND_LEADERS}"""

GRAPH_SUMMARY_BY_SEASON = f"""
WITH {TOUR_CTES},
edges AS (
    SELECT 'full' AS graph, src, dst FROM by_season
    UNION ALL
    SELECT 'group_stage', src, dst FROM finals WHERE season = 2020 QUALIFY is_group OR NOT bool_or(is_group) OVER ()
    UNION ALL SELECT 'majors', src, dst FROM by_major_name WHERE season = 2020 AND year = 2020
), {SIZES_AND_LEADERS}"""

JOB_RECEIPTS = f"""
WITH {TOUR_CTES}, {CLEANING_CTES}
SELECT 'finals' AS job, 1 AS run_order, count(*) + (SELECT count(*) FROM finals_matches) AS input_rows,
       count(*) AS output_rows
FROM finals_players
UNION ALL
SELECT 'tour', 2, (SELECT count(*) FROM players) + (SELECT count(*) FROM editions) + (SELECT count(*) FROM matches),
       count(*)
FROM by_id
UNION ALL
SELECT 'pricing', 3, (SELECT count(*) FROM listings), count(*) FROM clean
"""
