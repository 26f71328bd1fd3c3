"""DuckDB reference queries for tests: the expected contents of each live table after all files are processed."""

from rallynest.finals.sql import HEAD_TO_HEAD
from rallynest.listings.sql import CLEANING_CTES, parse_listings_sql
from rallynest.tour.sql import TOUR_CTES

STANDINGS = """
SELECT id, name, count(src) AS wins, coalesce(sum(points), 0)::BIGINT AS total_points
FROM finals_players LEFT JOIN finals_matches ON id = src
GROUP BY ALL
"""

REMATCHES = f"SELECT player_a, player_b, matches FROM ({HEAD_TO_HEAD})"

NAMED_EDGES = f"""
WITH {TOUR_CTES}
SELECT match_id, src, dst, w.name AS winner, l.name AS loser, tournament, year, tourn_ground, round, score
FROM by_season LEFT JOIN players w ON w.id = src LEFT JOIN players l ON l.id = dst
"""

DAILY_COUNTS = f"""
WITH {TOUR_CTES}
SELECT played_at::DATE AS play_date, tourn_ground, count(DISTINCT match_id) AS matches, count(*) AS deliveries,
       count(*) FILTER (WHERE loaded_at > played_at + INTERVAL 24 HOURS) AS late_deliveries
FROM by_season
WHERE played_at IS NOT NULL
GROUP BY ALL
"""

CURRENT_RESULTS = """
SELECT * FROM match_scores QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
"""

CLEAN_UPDATES = f"""
WITH {CLEANING_CTES}
SELECT * EXCLUDE (id, name, host_name, last_review)
FROM ({parse_listings_sql("listing_updates")})
WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL AND price > 0 AND price <= (SELECT amount FROM cutoff)
"""
