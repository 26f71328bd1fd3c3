"""Reference DuckDB SQL for the tour queries, used by the tests to compute expected results."""

from rallynest.graph.sql import COMPONENTS, PAGERANK, RANKED_PAGERANK

IS_GROUP = "coalesce(regexp_matches(tourn_round, '(?i)round robin|rr|group'), false)"

# Base CTEs over the raw tables, shared by most queries.
TOUR_CTES = f"""
players AS (SELECT player_id AS id, first_name || ' ' || last_name AS name FROM player_overviews),
editions AS (
    SELECT tourn_id, tourn_name AS tournament, tourn_start_year AS year, tourn_type, tourn_ground FROM tournaments
),
matches AS (
    SELECT match_id, tourn_id, season, winner_id AS src, loser_id AS dst, tourn_round AS round,
           tourn_round_order AS round_order, match_score AS score, {IS_GROUP} AS is_group, played_at, loaded_at
    FROM match_scores
),
by_id AS (SELECT * FROM matches LEFT JOIN editions USING (tourn_id)),
by_season AS (
    SELECT m.*, e.* EXCLUDE (tourn_id)
    FROM matches m LEFT JOIN editions e ON e.tourn_id = m.tourn_id AND e.year = m.season
),
finals AS (SELECT * FROM by_id WHERE tournament = 'Velmorra Tour Finals' AND year = 2020),
finals_stage AS (SELECT * FROM finals QUALIFY is_group OR NOT bool_or(is_group) OVER ()),
edition_stages AS (
    SELECT * FROM by_season
    WHERE year IS NOT NULL
    QUALIFY is_group OR NOT bool_or(is_group) OVER (PARTITION BY tourn_id, year)
),
major_names AS (
    SELECT DISTINCT tournament FROM editions WHERE year = 2020 AND regexp_matches(tournament, 'Grand Slam|Masters|500')
),
by_major_name AS (SELECT * FROM by_id JOIN major_names USING (tournament)),
by_major_type AS (SELECT * FROM by_season WHERE regexp_matches(tourn_type, 'Grand Slam|Masters|500'))"""

# Known players that appear in edges(graph, src, dst), with their win and loss counts.
VERTICES_CTE = """
vertices AS (
    SELECT graph, id, name, count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE NOT won) AS losses
    FROM (SELECT graph, unnest([src, dst]) AS id, unnest([true, false]) AS won FROM edges) JOIN players USING (id)
    GROUP BY ALL
)"""

RECORDS_WITH_SIZE = """
SELECT id, name, wins, losses, count(*) OVER () AS graph_players, (SELECT count(*) FROM edges) AS graph_matches
FROM vertices
"""

FINALS_STAGE_CTES = f"{TOUR_CTES}, edges AS (SELECT 0 AS graph, src, dst FROM finals_stage), {VERTICES_CTE}"
MAJORS_CTES = f"{TOUR_CTES}, edges AS (SELECT 0 AS graph, src, dst FROM by_major_name), {VERTICES_CTE}"
EDITION_STAGES_CTES = f"{TOUR_CTES}, edges AS (SELECT tourn_id || '/' || year AS graph, * FROM edition_stages), {VERTICES_CTE}"

PREPARED_PLAYERS = r"""
SELECT player_id AS id, first_name || ' ' || last_name AS name,
       CASE WHEN regexp_full_match(birthdate, '\d{4}\.\d{2}\.\d{2}') AND birthdate NOT LIKE '0000%'
            THEN try_strptime(birthdate, '%Y.%m.%d')::DATE END AS birthdate,
       birthplace, handedness
FROM player_overviews
"""

PREPARED_TOURNAMENTS = (
    f"WITH {TOUR_CTES} SELECT *, NULL::DATE AS start_date FROM editions"
)

MATCHES_BY_ID = f"""
WITH {TOUR_CTES}
SELECT src, dst, tournament, year, round, round_order, score, tourn_ground, NULL::DATE AS start_date FROM by_id
"""

MATCHES_BY_SEASON = f"""
WITH {TOUR_CTES}
SELECT match_id, season, src, dst, tournament, year, round, round_order, score, tourn_type, tourn_ground FROM by_season
"""

GRAPH_SIZE = f"WITH {TOUR_CTES} SELECT (SELECT count(*) FROM players) AS players, count(*) AS matches FROM by_id"

EDGE_VALIDATION = """
SELECT match_id, winner_id, loser_id,
       CASE WHEN winner_id IS NULL THEN 'missing' WHEN w.player_id IS NULL THEN 'unknown' ELSE 'ok' END AS winner_state,
       CASE WHEN loser_id IS NULL THEN 'missing' WHEN l.player_id IS NULL THEN 'unknown' ELSE 'ok' END AS loser_state
FROM match_scores
LEFT JOIN player_overviews w ON w.player_id = winner_id
LEFT JOIN player_overviews l ON l.player_id = loser_id
WHERE w.player_id IS NULL OR l.player_id IS NULL
"""

JOIN_AUDIT = f"""
WITH {TOUR_CTES}, held AS (SELECT tourn_id, count(*) AS times FROM editions GROUP BY ALL)
SELECT tourn_id, count(*) AS match_rows, coalesce(times, 0) AS editions, count(*) * coalesce(times, 1) AS edges_by_id,
       count(*) - count(year) AS without_edition
FROM by_season LEFT JOIN held USING (tourn_id)
GROUP BY tourn_id, times
"""

SEASON_TOURNAMENTS = (
    f"WITH {TOUR_CTES} SELECT DISTINCT tournament FROM by_id WHERE year = 2020"
)

TOURNAMENT_RESULTS = f"""
WITH {TOUR_CTES}
SELECT year, round, round_order, w.name AS winner, l.name AS loser, score
FROM by_id JOIN players w ON w.id = src JOIN players l ON l.id = dst
WHERE tournament = 'Quillmark Open' AND year = 2020
ORDER BY round_order NULLS FIRST
"""

TITLE_AUDIT = """
WITH corrected AS (SELECT DISTINCT ON (match_id) * FROM match_scores ORDER BY loaded_at DESC),
titles AS (
    SELECT t.tourn_id, tourn_start_year AS year, tourn_name AS tournament, t.winner_id AS calendar_winner_id,
           count(match_id) AS finals, count(DISTINCT m.winner_id) AS winners, any_value(m.winner_id) AS winner
    FROM tournaments t
    LEFT JOIN corrected m ON m.tourn_id = t.tourn_id AND season = tourn_start_year AND tourn_round = 'Finals'
    GROUP BY ALL
)
SELECT * EXCLUDE (winners, winner), if(winners = 1, winner, NULL) AS result_winner_id,
       CASE WHEN winners > 1 THEN 'ambiguous'
            WHEN calendar_winner_id IS NULL THEN if(winners = 1, 'results_only', 'no_title')
            WHEN winners = 0 THEN 'calendar_only'
            ELSE if(winner = calendar_winner_id, 'confirmed', 'contradicted') END AS status
FROM titles
"""

RESULTS_ARCHIVE = f"""
WITH {TOUR_CTES}
SELECT tourn_id, year, tournament, match_id, round, round_order, w.name AS winner, l.name AS loser, score
FROM by_season JOIN players w ON w.id = src JOIN players l ON l.id = dst
WHERE year IS NOT NULL
"""

TOURNAMENT_ROUNDS = f"WITH {TOUR_CTES} SELECT DISTINCT round, is_group FROM finals"

GROUP_STAGE_SUBGRAPH = f"WITH {FINALS_STAGE_CTES} {RECORDS_WITH_SIZE}"

GROUP_DETECTION = f"""
WITH RECURSIVE {FINALS_STAGE_CTES}, {COMPONENTS}
SELECT component, id, name FROM components JOIN players USING (id) ORDER BY component, id
"""

GROUP_QUALIFIERS = f"""
WITH RECURSIVE {FINALS_STAGE_CTES}, {COMPONENTS}
SELECT component, row_number() OVER (PARTITION BY component ORDER BY wins DESC, id)::INTEGER AS place,
       id, name AS player_name, wins
FROM components JOIN vertices USING (graph, id)
QUALIFY place <= 2
"""

EDITION_GROUP_STAGES = f"""
WITH {EDITION_STAGES_CTES}, fields AS (SELECT graph, count(*) AS field FROM vertices GROUP BY ALL)
SELECT tourn_id, year, bool_or(is_group) AS has_groups, coalesce(field, 0) AS players, count(*) AS matches
FROM edges LEFT JOIN fields USING (graph)
GROUP BY tourn_id, year, field
"""

EDITION_QUALIFIERS = f"""
WITH RECURSIVE {EDITION_STAGES_CTES}, {COMPONENTS}
SELECT tourn_id, year, component, component_size AS group_size,
       row_number() OVER (PARTITION BY graph, component ORDER BY wins DESC, id)::INTEGER AS place, id, wins
FROM components JOIN vertices USING (graph, id) JOIN (SELECT DISTINCT graph, tourn_id, year FROM edges) USING (graph)
QUALIFY place <= 2
"""

MAJOR_TOURNAMENTS = f"WITH {TOUR_CTES} SELECT * FROM major_names"

MAJOR_SUBGRAPH = f"WITH {MAJORS_CTES} {RECORDS_WITH_SIZE}"

MAJOR_TOP_WINS = f"""
WITH {MAJORS_CTES}
SELECT row_number() OVER (ORDER BY wins DESC, id)::INTEGER AS place, id, name, wins
FROM vertices WHERE wins > 0 QUALIFY place <= 10
"""

MAJOR_TOP_PAGERANK = f"""
WITH RECURSIVE {MAJORS_CTES}, settings AS (SELECT 0.01::DOUBLE AS tolerance), {RANKED_PAGERANK}
SELECT place, id, name, pagerank FROM placed_ranks JOIN players USING (id) WHERE place <= 10
"""

SEASON_MAJOR_TOP_WINS = f"""
WITH {TOUR_CTES}
SELECT year, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, id)::INTEGER AS place,
       id, name, count(*) AS wins
FROM by_major_type JOIN players ON id = src
GROUP BY year, id, name
QUALIFY place <= 10
"""

SEASON_MAJOR_TOP_PAGERANK = f"""
WITH RECURSIVE {TOUR_CTES}, edges AS (SELECT year AS graph, dst AS src, src AS dst FROM by_major_type), {VERTICES_CTE},
settings AS (SELECT 0.01::DOUBLE AS tolerance), {RANKED_PAGERANK}
SELECT graph AS year, place, id, pagerank FROM placed_ranks WHERE place <= 10
"""

SURFACE_LEADERS = f"""
WITH {TOUR_CTES}
SELECT year, tourn_ground,
       row_number() OVER (PARTITION BY year, tourn_ground ORDER BY count(*) DESC, id)::INTEGER AS place,
       id, name, count(*) AS wins
FROM by_season JOIN players ON id = src
WHERE year IS NOT NULL
GROUP BY year, tourn_ground, id, name
QUALIFY place <= 2
"""

WIN_RANKING = f"""
WITH {TOUR_CTES}, edges AS (SELECT 0 AS graph, src, dst FROM matches), {VERTICES_CTE}
SELECT row_number() OVER (ORDER BY coalesce(v.wins, 0) DESC, id) AS place, id, p.name,
       coalesce(v.wins, 0) AS wins, coalesce(v.losses, 0) AS losses
FROM players p LEFT JOIN vertices v USING (id)
"""

PLAYER_TURNOVER = f"""
WITH {TOUR_CTES}, edges AS (SELECT season::BIGINT AS graph, src, dst FROM matches WHERE season IS NOT NULL), {VERTICES_CTE},
this_year AS (SELECT graph, id, true AS now_active FROM vertices),
last_year AS (SELECT graph + 1 AS graph, id, true AS was_active FROM vertices)
SELECT graph::INTEGER AS season, id,
       CASE WHEN now_active AND was_active THEN 'stayed' WHEN now_active THEN 'joined' ELSE 'left' END AS status
FROM this_year FULL JOIN last_year USING (graph, id)
WHERE graph IN (SELECT graph FROM edges) AND graph - 1 IN (SELECT graph FROM edges)
"""

# The edges are reversed here, so a vertex's losses are the player's wins.
RANKING_BACKTEST = f"""
WITH RECURSIVE {TOUR_CTES},
edges AS (SELECT season::BIGINT AS graph, dst AS src, src AS dst FROM matches WHERE season IS NOT NULL), {VERTICES_CTE},
settings AS (SELECT 0.01::DOUBLE AS tolerance), {PAGERANK},
scores AS (
    SELECT graph + 1 AS tried_in, id, 'wins' AS ranking, losses::DOUBLE AS strength FROM vertices
    UNION ALL SELECT graph + 1, id, 'pagerank', round(pagerank, 6) FROM ranks
)
SELECT season, w.ranking, count(*) AS matches, count(*) FILTER (WHERE w.strength > l.strength) AS hits,
       count(*) FILTER (WHERE w.strength = l.strength) AS ties, avg((sign(w.strength - l.strength) + 1) / 2) AS hit_rate
FROM matches
JOIN scores w ON w.tried_in = season AND w.id = src
JOIN scores l ON l.tried_in = season AND l.id = dst AND l.ranking = w.ranking
WHERE src <> dst
GROUP BY ALL
"""

TOUR_COMPONENTS = f"""
WITH RECURSIVE {TOUR_CTES}, vertices AS (SELECT 0 AS graph, id FROM players),
edges AS (SELECT 0 AS graph, src, dst FROM matches), {COMPONENTS}
SELECT id, component, component_size FROM components
"""

COMPONENTS_BY_LOAD = f"""
WITH RECURSIVE {TOUR_CTES}, loads AS (SELECT list(DISTINCT year(loaded_at)::INTEGER) AS years FROM matches),
vertices AS (SELECT unnest((SELECT years FROM loads)) AS graph, id FROM players),
edges AS (
    SELECT * FROM (SELECT unnest((SELECT years FROM loads)) AS graph, * FROM matches) WHERE year(loaded_at) <= graph
), {COMPONENTS}
SELECT graph AS load_year, id, component FROM components
"""

# Exact baselines for checking the accuracy of the two approximate queries.

EXACT_SEASON_GRAPH_SIZES = f"""
WITH {TOUR_CTES}
SELECT year, tourn_type, count(*) // 2 AS matches, count(DISTINCT id) AS players
FROM (SELECT year, tourn_type, unnest([src, dst]) AS id FROM by_season WHERE year IS NOT NULL)
GROUP BY year, tourn_type
"""

EXACT_PLAYER_PAGERANK = f"""
WITH RECURSIVE {TOUR_CTES}, vertices AS (SELECT 0 AS graph, id FROM players),
edges AS (SELECT 0 AS graph, dst AS src, src AS dst FROM matches),
settings AS (SELECT 1e-10 AS tolerance), {PAGERANK}
SELECT id, name, pagerank FROM ranks JOIN players USING (id)
"""
