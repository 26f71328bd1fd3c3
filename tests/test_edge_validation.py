"""Tests for shuffle behaviour in edge validation. All players and matches are synthetic."""

import re

from rallynest.session import clone_session
from rallynest.tour import intake
from tests.compare import assert_same_rows, physical_plan


def test_matches_are_not_shuffled_with_many_players_and_few_unknown_ids(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    profiles_df = session.range(10_000).selectExpr("string(id) AS player_id")
    scores_df = session.range(10_000).selectExpr(
        "string(nullif(id, 0)) AS winner_id", "string(id + 1) AS loser_id"
    )
    checked_df = intake.check_player_references(scores_df, profiles_df)
    assert not re.search(r"\bExchange", physical_plan(checked_df))
    invalid_df = checked_df.filter("winner_state <> 'ok' OR loser_state <> 'ok'")
    assert_same_rows(
        invalid_df, [(None, "1", "missing", "ok"), ("9999", "10000", "ok", "unknown")]
    )
    assert checked_df.count() == 10_000
