"""Tests for streaming tables: multiple micro-batches, out-of-order files, restarts and replays."""

import os
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from rallynest.listings import cleaning
from rallynest.pricing.model import PriceModel, TreeSettings
from rallynest.sources.csv_files import write_csv
from rallynest.sources.schemas import (
    FINALS_MATCHES,
    FINALS_PLAYERS,
    LISTING_UPDATES,
    LISTINGS,
    MATCH_SCORES,
)
from rallynest.sources.store import MergedTable
from rallynest.sources.tables import read_table
from rallynest.streaming import finals, listings, sql, tour
from rallynest.streaming.live import Feed
from rallynest.tour.tables import Tour
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    largest_partition_fraction,
)
from tests.tables import write_table


def no_tables(spark, data_dir):
    return []


def finals_players(spark, data_dir):
    return [read_table(spark, data_dir, FINALS_PLAYERS)]


def editions(spark, data_dir):
    return [Tour(spark, data_dir).editions]


def players_and_editions(spark, data_dir):
    return [Tour(spark, data_dir).players, *editions(spark, data_dir)]


def snapshot(spark, data_dir):
    return [read_table(spark, data_dir, LISTINGS)]


# Live table builder -> (source table spec, static input loader, SQL for the expected result).
LIVE_TABLES = {
    finals.live_standings: (FINALS_MATCHES, finals_players, sql.STANDINGS),
    finals.live_rematches: (FINALS_MATCHES, no_tables, sql.REMATCHES),
    tour.live_edges: (MATCH_SCORES, players_and_editions, sql.NAMED_EDGES),
    tour.live_daily_counts: (MATCH_SCORES, editions, sql.DAILY_COUNTS),
    tour.live_results: (MATCH_SCORES, no_tables, sql.CURRENT_RESULTS),
    listings.live_clean_listings: (LISTING_UPDATES, snapshot, sql.CLEAN_UPDATES),
}


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return Feed(f"{tmp_path}/feed", files_per_batch=1)


def write_feed_files(feed, data_dir, spec, *parts):
    """Copy part files into the feed with modification times a year apart, independent of arrival order."""
    for part in parts:
        mtime = datetime(2020 + part, 1, 1).timestamp()
        os.utime(
            shutil.copy(f"{data_dir}/{spec.name}.parquet/{part}.parquet", feed.path),
            (mtime, mtime),
        )


def uncommit_last_batch(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir, "checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("build", LIVE_TABLES, ids=lambda build: build.__name__)
@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_resumed_stream_writes_rows_exactly_once(
    request, session, awkward_data, feed, tmp_path, monkeypatch, build
):
    spark = request.getfixturevalue(session)
    # With this limit, the first batch creates a merged table, the second appends and the third compacts or rewrites it.
    monkeypatch.setattr(MergedTable, "MOST_ADDITIONS", 1)
    spec, load_static_tables, expected_sql = LIVE_TABLES[build]

    def catch_up():
        return build(
            spark, feed, *load_static_tables(spark, awkward_data), f"{tmp_path}/out"
        ).catch_up()

    initial_dtypes = catch_up().dtypes
    write_feed_files(feed, awkward_data, spec, 2, 0)
    catch_up()
    uncommit_last_batch(tmp_path / "out")
    write_feed_files(feed, awkward_data, spec, 1)
    result_df = catch_up()
    assert result_df.dtypes == initial_dtypes
    assert_matches_sql(result_df, expected_sql, awkward_data)


def test_failed_batch_write_is_retried_on_restart(
    spark, awkward_data, feed, tmp_path, monkeypatch
):
    def catch_up():
        return tour.live_daily_counts(
            spark, feed, *editions(spark, awkward_data), f"{tmp_path}/out"
        ).catch_up()

    def fail_after_computing(table, batch_df, stream_id, batch_id):
        batch_df.collect()
        raise OSError("stopped on purpose")

    write_feed_files(feed, awkward_data, MATCH_SCORES, 0)
    catch_up()
    write_feed_files(feed, awkward_data, MATCH_SCORES, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(MergedTable, "merge", fail_after_computing)
        catch_up()
    assert_matches_sql(catch_up(), sql.DAILY_COUNTS, awkward_data)


def test_rejects_new_checkpoint_for_existing_table(spark, awkward_data, feed, tmp_path):
    write_feed_files(feed, awkward_data, MATCH_SCORES, 0)
    tour.live_results(spark, feed, f"{tmp_path}/out").catch_up()
    shutil.copytree(tmp_path / "out/rows", tmp_path / "without_checkpoint/rows")
    write_feed_files(feed, awkward_data, MATCH_SCORES, 1)
    with pytest.raises(
        StreamingQueryException, match="restore that stream's checkpoint"
    ):
        tour.live_results(spark, feed, f"{tmp_path}/without_checkpoint").catch_up()


def test_splits_key_that_becomes_skewed_mid_stream(
    uncoalesced, awkward_data, feed, tmp_path, monkeypatch
):
    partition_fractions = []
    original_merge = MergedTable.merge

    def record_skew_and_merge(table, batch_df, stream_id, batch_id):
        partition_fractions.append(largest_partition_fraction(batch_df))
        original_merge(table, batch_df, stream_id, batch_id)

    def build_live_edges():
        return tour.live_edges(
            uncoalesced,
            feed,
            *players_and_editions(uncoalesced, awkward_data),
            f"{tmp_path}/out",
        )

    monkeypatch.setattr(MergedTable, "merge", record_skew_and_merge)
    keys = [i if i % 3 else 0 for i in range(6_000)]
    rows = [
        dict(
            match_id=key,
            tourn_id=key,
            season=2020,
            winner_id=str(key),
            loser_id=str(-key),
        )
        for key in keys
    ]
    query = build_live_edges().follow("100 milliseconds")
    try:
        query.processAllAvailable()
        write_table(tmp_path / "burst.parquet", MATCH_SCORES, rows)
        (tmp_path / "burst.parquet").rename(f"{feed.path}/burst.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    uncommit_last_batch(tmp_path / "out")
    assert_same_rows(
        build_live_edges().catch_up().select("match_id"), [(key,) for key in keys]
    )
    assert len(partition_fractions) == 1 and partition_fractions[0] < 0.2


def test_corrected_match_is_counted_once_per_surface(spark, feed, tmp_path):
    edition_rows = [(1, 2020, "Clay"), (2, 2020, "Clay"), (3, 2020, "Hard")]
    editions_df = spark.createDataFrame(
        edition_rows, "tourn_id bigint, year int, tourn_ground string"
    )
    noon = datetime(2020, 5, 1, 12)
    for part, tourn_ids in enumerate([[1, 1], [2], [3, 1]]):
        rows = [
            dict(match_id=7, tourn_id=key, season=2020, played_at=noon, loaded_at=noon)
            for key in tourn_ids
        ]
        write_table(Path(feed.path, f"{part}.parquet"), MATCH_SCORES, rows)
    counts_df = tour.live_daily_counts(
        spark, feed, editions_df, f"{tmp_path}/out"
    ).catch_up()
    assert_same_rows(
        counts_df, [(noon.date(), "Clay", 1, 4, 0), (noon.date(), "Hard", 1, 1, 0)]
    )


def test_accepts_listing_files_with_and_without_optional_column(
    spark, small_data, tmp_path
):
    updates_df = read_table(spark, small_data, LISTING_UPDATES)
    write_csv(updates_df.filter("id % 2 = 0"), f"{tmp_path}/feed/with")
    write_csv(
        updates_df.filter("id % 2 <> 0").drop("neighbourhood_group"),
        f"{tmp_path}/feed/without",
    )
    feed = Feed(f"{tmp_path}/feed/*", "csv")
    cleaned_df = listings.live_clean_listings(
        spark, feed, *snapshot(spark, small_data), f"{tmp_path}/out"
    ).catch_up()
    assert_matches_sql(cleaned_df, sql.CLEAN_UPDATES, small_data)


def test_stateful_stream_reads_csv_with_declared_columns(spark, tmp_path):
    (tmp_path / "finals_matches.csv").write_text(
        "dst,src,points,match_type\n1,2,1,G1\n2,1,11,F\n"
    )
    feed = replace(Feed.of_table(spark, str(tmp_path), FINALS_MATCHES), multiline=False)
    assert feed.columns == ("dst", "src", "points", "match_type")
    assert_same_rows(
        finals.live_rematches(spark, feed, f"{tmp_path}/out").catch_up(), [(1, 2, 2)]
    )


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, awkward_data, feed, tmp_path
):
    original_conf = spark.conf.getAll
    write_feed_files(feed, awkward_data, FINALS_MATCHES, 0)
    finals.live_rematches(spark, feed, f"{tmp_path}/out").catch_up()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_running_stream_updates_table_as_csv_files_arrive(spark, tmp_path):
    def ingest_csv(name, *lines):
        (tmp_path / name).write_text(
            "\n".join([",".join(FINALS_MATCHES.types), *lines]) + "\n"
        )
        (tmp_path / name).rename(tmp_path / "feed" / name)
        query.processAllAvailable()

    (tmp_path / "feed").mkdir()
    players_df = spark.createDataFrame(
        [(1, "Ana"), (2, None)], "id bigint, name string"
    )
    standings = finals.live_standings(
        spark, Feed(f"{tmp_path}/feed", "csv"), players_df, f"{tmp_path}/out"
    )
    query = standings.follow("100 milliseconds")
    try:
        ingest_csv("monday.csv", "1,1,2,G1,1,1", "1,9,1,G1,1,1")
        assert_same_rows(standings.read(), [(1, "Ana", 1, 1), (2, None, 0, 0)])
        ingest_csv("tuesday.csv", "1,2,1,F,11,1", "1,1,2,S,5,1")
        assert_same_rows(standings.read(), [(1, "Ana", 2, 6), (2, None, 1, 11)])
    finally:
        query.stop()


def test_cleaning_resumes_with_original_cutoff(spark, awkward_data, feed, tmp_path):
    raw_df = read_table(spark, awkward_data, LISTINGS)
    write_feed_files(feed, awkward_data, LISTING_UPDATES, 0)
    listings.live_clean_listings(spark, feed, raw_df, f"{tmp_path}/out").catch_up()
    write_feed_files(feed, awkward_data, LISTING_UPDATES, 1, 2)
    resumed = listings.live_clean_listings(
        spark, feed, raw_df.withColumn("price", lit("1")), f"{tmp_path}/out"
    )
    assert_matches_sql(resumed.catch_up(), sql.CLEAN_UPDATES, awkward_data)


def test_pricing_resumes_with_saved_model_and_matches_batch_scores(
    spark, awkward_data, feed, tmp_path
):
    raw_df = read_table(spark, awkward_data, LISTINGS)
    output_dir = f"{tmp_path}/out"
    write_feed_files(feed, awkward_data, LISTING_UPDATES, 0)
    listings.live_prices(
        spark, feed, raw_df, output_dir, TreeSettings(max_iter=3, max_depth=3)
    ).catch_up()
    uncommit_last_batch(output_dir)
    write_feed_files(feed, awkward_data, LISTING_UPDATES, 1, 2)
    stream_scores_df = listings.live_prices(
        spark, feed, raw_df.limit(0), output_dir
    ).catch_up()

    updates_df = cleaning.parse_listings(
        read_table(spark, awkward_data, LISTING_UPDATES)
    )
    batch_scores_df = PriceModel.load(spark, f"{output_dir}/model").score(updates_df)
    assert_same_rows(
        stream_scores_df, batch_scores_df.select("listing_id", "predicted_price")
    )
