"""DuckDB SQL reference implementations of the finals queries, used to compute expected results in tests."""

from rallynest.graph.sql import COMPONENTS, RANKED_PAGERANK

ALL_MATCHES = "SELECT * FROM finals_matches"

MATCH_DESCRIPTIONS = """
SELECT src, dst, w.name AS winner, l.name AS loser, match_type,
       coalesce(w.name, 'null') || ' beat ' || coalesce(l.name, 'null') || ' in ' || coalesce(match_type, 'null')
           AS description
FROM finals_matches JOIN finals_players w ON w.id = src JOIN finals_players l ON l.id = dst
"""

GROUP_STANDINGS = """
SELECT match_type, id, name, sum(points)::BIGINT AS total_points
FROM finals_matches JOIN finals_players ON id = src
WHERE match_type IN ('G1', 'G2')
GROUP BY ALL
ORDER BY match_type, total_points DESC, id
"""

STAGE_WINNERS = """
SELECT finals_id, match_type, id, name, points
FROM finals_matches JOIN finals_players ON id = src
WHERE match_type IN ('S', 'F')
"""

TOTAL_POINTS = """
SELECT id, name, coalesce(sum(points), 0)::BIGINT AS total_points
FROM finals_players LEFT JOIN finals_matches ON id = src
GROUP BY ALL
ORDER BY total_points DESC, id
"""

CHAMPION = f"{TOTAL_POINTS} LIMIT 1"

COUNTRY_STANDINGS = """
WITH records AS (
    SELECT *, (SELECT count(*) FROM finals_matches WHERE src = id) AS won,
           (SELECT count(*) FROM finals_matches WHERE dst = id) AS lost,
           (SELECT coalesce(sum(points), 0) FROM finals_matches WHERE src = id) AS earned,
           (SELECT count(*) FROM finals_matches WHERE src = id AND match_type = 'F') AS finals_won
    FROM finals_players
)
SELECT country, row_number() OVER (ORDER BY sum(earned) DESC, country NULLS LAST)::INTEGER AS place,
       count(*) AS players, sum(won)::BIGINT AS wins, sum(lost)::BIGINT AS losses,
       sum(earned)::BIGINT AS total_points, sum(finals_won)::BIGINT AS titles,
       first(id ORDER BY earned DESC, id) AS leader_id, first(name ORDER BY earned DESC, id) AS leader_name
FROM records
GROUP BY country
"""

REPEAT_PAIRINGS = "SELECT src, dst, count(*) AS matches FROM finals_matches GROUP BY ALL HAVING count(*) > 1"

HEAD_TO_HEAD = """
SELECT least(src, dst) AS player_a, greatest(src, dst) AS player_b, count(*) AS matches,
       count(*) FILTER (WHERE src <= dst) AS a_wins, count(*) FILTER (WHERE src > dst) AS b_wins
FROM finals_matches
GROUP BY ALL
HAVING count(*) > 1
"""

WIN_LOSS_SETS = """
SELECT 'with_win' AS set_name, src AS id FROM finals_matches
UNION SELECT 'with_loss', dst FROM finals_matches
UNION SELECT 'with_both', * FROM (SELECT src FROM finals_matches INTERSECT SELECT dst FROM finals_matches)
UNION SELECT 'winless', * FROM (SELECT id FROM finals_players EXCEPT SELECT src FROM finals_matches)
UNION SELECT 'unbeaten', * FROM (SELECT id FROM finals_players EXCEPT SELECT dst FROM finals_matches)
"""

CIRCUIT_RANKS = f"""
settings AS (SELECT 0.001::DOUBLE AS tolerance),
vertices AS (SELECT 0 AS graph, id FROM finals_players),
edges AS (SELECT 0 AS graph, dst AS src, src AS dst FROM finals_matches),
{RANKED_PAGERANK}"""

STRONGEST_PLAYERS = f"""
WITH RECURSIVE {CIRCUIT_RANKS}
SELECT place, id, name, pagerank FROM placed_ranks JOIN finals_players USING (id) WHERE place <= 3
"""

EVENT_PLAYERS = """
vertices AS (
    SELECT DISTINCT graph, id FROM (SELECT graph, unnest([src, dst]) AS id FROM edges) JOIN finals_players USING (id)
)"""

EVENT_CHAMPIONS = f"""
WITH edges AS (SELECT finals_id AS graph, * FROM finals_matches), {EVENT_PLAYERS}
SELECT v.graph AS finals_id, id, name, coalesce(sum(points), 0)::BIGINT AS total_points,
       coalesce(bool_or(match_type = 'F'), false) AS won_final
FROM vertices v JOIN finals_players USING (id) LEFT JOIN edges e ON e.graph = v.graph AND e.src = id
GROUP BY v.graph, id, name
QUALIFY row_number() OVER (PARTITION BY v.graph ORDER BY total_points DESC, id) = 1
"""

EVENT_STRONGEST = f"""
WITH RECURSIVE settings AS (SELECT 0.001::DOUBLE AS tolerance),
edges AS (SELECT finals_id AS graph, dst AS src, src AS dst FROM finals_matches), {EVENT_PLAYERS}, {RANKED_PAGERANK}
SELECT graph AS finals_id, place, id, name, pagerank FROM placed_ranks JOIN finals_players USING (id) WHERE place <= 3
"""

EVENT_QUALIFIERS = f"""
WITH RECURSIVE edges AS (SELECT finals_id AS graph, src, dst FROM finals_matches WHERE match_type IN ('G1', 'G2')),
{EVENT_PLAYERS}, {COMPONENTS}
SELECT c.graph AS finals_id, component,
       row_number() OVER (PARTITION BY c.graph, component ORDER BY count(src) DESC, id)::INTEGER AS place,
       id, name, count(src) AS wins
FROM components c JOIN finals_players USING (id) LEFT JOIN edges e ON e.graph = c.graph AND e.src = id
GROUP BY c.graph, component, id, name
QUALIFY place <= 2
"""

CIRCUIT_COMPONENTS = f"""
WITH RECURSIVE vertices AS (SELECT 0 AS graph, id FROM finals_players),
edges AS (SELECT 0 AS graph, src, dst FROM finals_matches), {COMPONENTS}
SELECT id, component, component_size FROM components
"""
