"""Tests for shuffle behaviour in the results archive. All players and tournaments are synthetic."""

from itertools import groupby

import pyarrow.parquet as pq

from rallynest.operators.ranking import sort_rows
from rallynest.sources.schemas import MATCH_SCORES, PLAYER_OVERVIEWS, TOURNAMENTS
from rallynest.tour import results
from rallynest.tour.tables import Tour
from tests.compare import assert_same_rows
from tests.tables import write_table


def test_only_oversized_editions_are_reshuffled_for_sorting(
    uncoalesced, tmp_path, monkeypatch
):
    reshuffled_ids = set()

    def sort_rows_spy(df, order):
        reshuffled_ids.update(row.tourn_id for row in df.collect())
        return sort_rows(df, order)

    monkeypatch.setattr(results, "sort_rows", sort_rows_spy)
    match_keys = [(key, key % 200 if key % 2 else 0) for key in range(2_000)]
    defaults = dict(season=2020, winner_id="a", loser_id="b")
    matches = [
        dict(defaults, match_id=key, tourn_id=edition, tourn_round_order=key % 7)
        for key, edition in match_keys
    ]
    tournaments = [
        dict(tourn_id=edition, tourn_start_year=2020) for edition in range(200)
    ]
    profiles = [dict(player_id="a"), dict(player_id="b")]
    for spec, rows in (
        (MATCH_SCORES, matches),
        (TOURNAMENTS, tournaments),
        (PLAYER_OVERVIEWS, profiles),
    ):
        write_table(tmp_path / f"{spec.name}.parquet", spec, rows)

    archive_df = results.refresh_archive(
        Tour(uncoalesced, str(tmp_path)), f"{tmp_path}/archive"
    )
    assert reshuffled_ids == {0}
    assert_same_rows(archive_df.select("match_id", "tourn_id"), match_keys)
    files = sorted(tmp_path.glob("archive/year=2020/*/*.parquet"))
    stored_rows = [
        row for path in files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    editions = [
        [row["round_order"] for row in rows]
        for _, rows in groupby(stored_rows, lambda row: row["tourn_id"])
    ]
    assert len(editions) == 101 and all(
        round_orders == sorted(round_orders) for round_orders in editions
    )
