"""Tests for the finals job on one complete event with hand-computed expected results."""

import pytest

from rallynest.finals import reports
from rallynest.graph import Graph, pagerank
from rallynest.plans.finals_job import run_finals_job
from rallynest.sources.schemas import (
    FINALS_MATCHES,
    FINALS_PLAYERS,
    MissingColumnsError,
)
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import from_records
from tests.compare import assert_same_rows, collect_rows

# One event: eight players, and (winner, loser) pairs keyed by (stage, points per win).
PLAYERS = [
    {"id": player_id, "name": f"Player {player_id}"}
    for player_id in (1, 3, 5, 7, 11, 15, 17, 19)
]
RESULTS = {
    ("G1", 1): [(1, 5), (1, 7), (3, 1), (3, 5), (3, 7), (7, 5)],
    ("G2", 1): [(11, 19), (15, 11), (15, 19), (17, 11), (17, 15), (17, 19)],
    ("S", 5): [(3, 15), (1, 17)],
    ("F", 11): [(1, 3)],
}
MATCHES = [
    (1, *pair, stage, points, 1)
    for (stage, points), pairs in RESULTS.items()
    for pair in pairs
]


@pytest.fixture(scope="module")
def event(spark):
    return Graph(
        from_records(spark, PLAYERS, FINALS_PLAYERS),
        from_records(spark, MATCHES, FINALS_MATCHES),
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Run the job on in-memory records and return a function that reads selected columns of a stored report."""
    output_dir = tmp_path_factory.mktemp("finals")
    run_finals_job(
        spark, {"finals_players": PLAYERS, "finals_matches": MATCHES}, str(output_dir)
    )
    return lambda name, *columns: collect_rows(
        StoredTable(spark, f"{output_dir}/{name}").read().select(*columns)
    )


def test_matches_and_descriptions(report):
    assert_same_rows(report("matches", "*"), MATCHES)
    descriptions = report("match_descriptions", "description")
    assert len(descriptions) == 15 and ("Player 1 beat Player 3 in F",) in descriptions


def test_standings_exclude_winless_players(report):
    expected = [
        ("G1", 3, 3),
        ("G1", 1, 2),
        ("G1", 7, 1),
        ("G2", 17, 3),
        ("G2", 15, 2),
        ("G2", 11, 1),
    ]
    assert report("group_standings", "match_type", "id", "total_points") == expected


def test_stage_winners(report):
    assert_same_rows(
        report("stage_winners", "match_type", "id", "points"),
        [("S", 1, 5), ("S", 3, 5), ("F", 1, 11)],
    )


def test_total_points_and_champion(report):
    expected = [(1, 18), (3, 8), (17, 3), (15, 2), (7, 1), (11, 1), (5, 0), (19, 0)]
    assert report("total_points", "id", "total_points") == expected
    assert report("champion", "*") == [(1, "Player 1", 18)]


def test_reciprocal_wins_count_in_head_to_head_but_not_repeat_pairings(report, event):
    assert report("repeat_pairings", "*") == []
    assert collect_rows(reports.compute_head_to_head(event.edges)) == [(1, 3, 2, 1, 1)]


def test_win_and_loss_sets(report):
    winners = [1, 3, 7, 11, 15, 17]
    sets = {
        "with_win": winners,
        "with_both": winners,
        "with_loss": [*winners, 5, 19],
        "winless": [5, 19],
    }
    assert_same_rows(
        report("win_loss_sets", "*"),
        [(name, player) for name in sets for player in sets[name]],
    )


def test_pagerank_ranks_winners_highest(report):
    strongest = report("strongest_players", "place", "id", "pagerank")
    assert [(rank, player, round(score, 6)) for rank, player, score in strongest] == [
        (1, 1, 3.382399),
        (2, 3, 3.265667),
        (3, 17, 0.391395),
    ]


def test_pagerank_ranks_losers_highest_without_edge_reversal(event):
    scores = dict(pagerank(event, tolerance=0.01).select("id", "pagerank").collect())
    assert [round(scores[player], 6) for player in (19, 5, 1)] == [
        1.922511,
        1.454075,
        0.652341,
    ]


def test_detected_qualifiers_match_semi_finalists(event):
    qualifiers_df = reports.get_event_qualifiers(event).select(
        "component", "place", "id", "wins"
    )
    assert_same_rows(
        qualifiers_df, [(1, 1, 3, 3), (1, 2, 1, 2), (11, 1, 17, 3), (11, 2, 15, 2)]
    )


@pytest.mark.parametrize("column", ["id", "src", "dst"])
def test_missing_id_column_fails_job_before_writing(spark, event, tmp_path, column):
    inputs = {
        "finals_players": event.vertices.drop(column),
        "finals_matches": event.edges.drop(column),
    }
    with pytest.raises(MissingColumnsError, match=f"missing {column};"):
        run_finals_job(spark, inputs, str(tmp_path))
    assert not list(tmp_path.iterdir())
