"""Tests for the tour job, its stored tables and incremental processing. All players and tournaments are fictional."""

from datetime import datetime
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rallynest.graph import Graph
from rallynest.plans.tour_job import run_tour_job
from rallynest.session import create_literal_df
from rallynest.sources.csv_files import write_csv
from rallynest.sources.schemas import (
    MATCH_SCORES,
    PLAYER_OVERVIEWS,
    MissingColumnsError,
)
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import read_table
from rallynest.tour import (
    backtest,
    intake,
    majors,
    players,
    queries,
    results,
    sql,
    tables,
)
from rallynest.tour.tables import ReportScope, Tour
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)

PROFILES = [
    (letter, letter.upper(), "Lee", "1990.01.02", None, None) for letter in "abcd"
]
CALENDAR = [
    ("Tour Finals", "Year End", 1, None, 2030, "Hard", None, None, None),
    ("Tour Finals", "Year End", 1, None, 2031, "Hard", None, None, None),
    ("Tour 250", "Town Masters", 2, None, 2030, "Clay", None, None, None),
    ("Tour 250", "Town Masters", 2, None, 2031, "Clay", None, None, None),
    ("Grand Slam", "Great Open", 3, None, 2030, "Grass", None, None, None),
]
SCORES = [
    (1, 1, 2030, "Round Robin", 2, "a", "b", "6-0", None, None),
    (2, 1, 2030, "RR", 2, "d", "c", "6-1", None, None),
    (3, 1, 2030, "Finals", 1, "a", "d", "6-2", None, None),
    (4, 1, 2031, "Group A", 2, "b", "c", "6-3", None, None),
    (5, 2, 2030, "Finals", 1, "c", "a", "6-4", None, None),
    (6, 2, 2031, "Finals", 1, "d", "a", "7-5", None, None),
]
SMALL_TOUR = {
    "player_overviews": PROFILES,
    "tournaments": CALENDAR,
    "match_scores": SCORES,
}
REPORT_SCOPE = ReportScope(2030, finals="Year End", showcase="Town Masters")


def test_csv_files_without_season_are_joined_on_id(spark, tmp_path):
    for spec in intake.TOUR_TABLES:
        write_csv(
            read_table(spark, SMALL_TOUR, spec).select(*spec.required),
            f"{tmp_path}/in/{spec.name}",
        )
    reports = run_tour_job(spark, tmp_path / "in", f"{tmp_path}/out", REPORT_SCOPE)
    assert reports["matches"].count() == 12
    assert_same_rows(reports["season_tournaments"], [("Year End",), ("Town Masters",)])
    assert_same_rows(
        reports["showcase_results"].select("winner", "score"),
        [("C Lee", "6-4"), ("D Lee", "7-5")],
    )
    assert_same_rows(
        reports["qualifiers"].select("component", "id"), [("a", "a"), ("a", "b")]
    )
    assert collect_rows(reports["major_top_wins"]) == [
        (1, "c", "C Lee", 2),
        (2, "d", "D Lee", 2),
    ]
    assert reports["major_top_pagerank"].first().id == "a"
    assert {report_dir.name for report_dir in (tmp_path / "out").iterdir()} == set(
        reports
    )
    assert collect_rows(queries.graph_size(spark, f"{tmp_path}/in")) == [(4, 12)]
    with pytest.raises(MissingColumnsError, match="season"):
        Tour(spark, tmp_path / "in", by_season=True).all_matches()


def test_join_on_season_counts_each_match_once(spark, tmp_path):
    reports = run_tour_job(
        spark, SMALL_TOUR, str(tmp_path), REPORT_SCOPE, by_season=True
    )
    assert (
        reports["matches"].count()
        == Tour(spark, SMALL_TOUR, by_season=True).size().first().matches
        == 6
    )
    assert collect_rows(reports["showcase_results"]) == [
        (2030, "Finals", 1, "C Lee", "A Lee", "6-4")
    ]
    assert collect_rows(reports["groups"].select("component", "id")) == [
        ("a", "a"),
        ("a", "b"),
        ("c", "c"),
        ("c", "d"),
    ]
    expected_qualifiers = [(1, "a", 1), (2, "b", 0), (1, "d", 1), (2, "c", 0)]
    assert_same_rows(
        reports["qualifiers"].select("place", "id", "wins"), expected_qualifiers
    )
    assert collect_rows(reports["major_top_wins"]) == [(1, "c", "C Lee", 1)]


def test_finals_without_group_round_warn_and_use_all_matches(spark, tmp_path, caplog):
    reports = run_tour_job(
        spark,
        SMALL_TOUR,
        str(tmp_path),
        ReportScope(2030, finals="Town Masters", showcase="Unheard Of"),
    )
    assert "Town Masters 2030 has no group round" in caplog.text
    assert collect_rows(reports["groups"].select("component", "id")) == [
        ("a", "a"),
        ("a", "c"),
        ("a", "d"),
    ]
    assert reports["showcase_results"].isEmpty()


def test_tournament_results_are_complete_when_ids_exceed_filter_limit(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_IDS_IN_A_FILTER", 0)
    assert_matches_sql(
        queries.tournament_results(spark, awkward_data),
        sql.TOURNAMENT_RESULTS,
        awkward_data,
    )


def test_majors_by_name_and_by_type_differ(spark):
    editions_df = Tour(spark, SMALL_TOUR).editions
    assert collect_rows(majors.major_names(editions_df, 2030)) == [("Town Masters",)]
    assert collect_rows(
        majors.major_names(editions_df, 2030, match_on="tourn_type")
    ) == [("Great Open",)]


def test_loaded_csv_files_match_source_tables(spark, awkward_data, tmp_path):
    sources = {
        spec.name: read_table(spark, awkward_data, spec) for spec in intake.TOUR_TABLES
    }
    for name, source_df in sources.items():
        write_csv(
            source_df.select(*reversed(source_df.columns)), f"{tmp_path}/csv/{name}"
        )
    assert (
        intake.load_csv_files(spark, f"{tmp_path}/csv", f"{tmp_path}/tables").count()
        == 25
    )
    for name, source_df in sources.items():
        loaded_df = StoredTable(spark, f"{tmp_path}/tables/{name}").read()
        assert loaded_df.dtypes == source_df.dtypes
        assert_same_rows(loaded_df, source_df.replace("", None))


def test_missing_header_column_fails_load_before_any_write(spark, tmp_path):
    for spec in intake.TOUR_TABLES:
        (tmp_path / f"{spec.name}.csv").write_text(
            ",".join(name for name in spec.types if name != "loaded_at") + "\n"
        )
    with pytest.raises(
        MissingColumnsError, match="match_scores.csv: missing loaded_at"
    ):
        intake.load_csv_files(spark, str(tmp_path), f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()


def test_union_of_valid_and_quarantined_matches_equals_input(
    spark, awkward_data, tmp_path
):
    scores_df, profiles_df = (
        read_table(spark, awkward_data, spec)
        for spec in (MATCH_SCORES, PLAYER_OVERVIEWS)
    )
    outputs = intake.validate_edges(scores_df, profiles_df, str(tmp_path))
    assert_same_rows(
        outputs["edges"].unionByName(
            outputs["quarantine"].drop("winner_state", "loser_state")
        ),
        scores_df,
    )
    with pytest.raises(MissingColumnsError, match="loser_id"):
        intake.validate_edges(scores_df.drop("loser_id"), profiles_df, str(tmp_path))


def test_rerun_overwrites_edge_table(spark, awkward_data, tmp_path):
    for _ in range(2):
        queries.matches_by_season(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        StoredTable(spark, str(tmp_path)).read(), sql.MATCHES_BY_SEASON, awkward_data
    )


@pytest.mark.parametrize(
    "query", [queries.group_stage_subgraph, queries.major_subgraph]
)
def test_subgraph_writes_vertices_and_edges(spark, small_data, tmp_path, query):
    sizes = query(spark, small_data, str(tmp_path)).first()
    stored_counts = [
        StoredTable(spark, f"{tmp_path}/{name}").read().count()
        for name in ("vertices", "edges")
    ]
    assert stored_counts == [sizes.graph_players, sizes.graph_matches]


@pytest.mark.parametrize("session_name", ["spark", "uncoalesced"])
def test_archive_sorts_editions_and_overwrites_only_requested_year(
    request, session_name, awkward_data, tmp_path
):
    spark = request.getfixturevalue(session_name)

    def get_file_mtimes(pattern):
        return {
            path: path.stat().st_mtime_ns
            for path in sorted(tmp_path.glob(f"{pattern}/*/*.parquet"))
        }

    original_df = results.refresh_archive(Tour(spark, awkward_data), str(tmp_path))
    rows = [
        row
        for path in get_file_mtimes("year=2020")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    round_orders = [
        [row["round_order"] or 0 for row in group]
        for _, group in groupby(rows, lambda row: row["tourn_id"])
    ]
    assert len(round_orders) == len({row["tourn_id"] for row in rows}) > 3
    assert all(orders == sorted(orders) for orders in round_orders)

    other_year_mtimes = get_file_mtimes("year=202[024]")
    inputs = {
        spec.name: read_table(spark, awkward_data, spec) for spec in intake.TOUR_TABLES
    }
    inputs["match_scores"] = inputs["match_scores"].withColumn(
        "match_score", lit("corrected")
    )
    refreshed_df = results.refresh_archive(
        Tour(spark, inputs), str(tmp_path), years=[2021]
    )
    assert_same_rows(
        refreshed_df,
        original_df.withColumn("score", expr("if(year = 2021, 'corrected', score)")),
    )
    assert get_file_mtimes("year=202[024]") == other_year_mtimes


def test_components_resume_from_saved_state_without_earlier_matches(
    spark, awkward_data, tmp_path
):
    graph = Tour(spark, awkward_data).graph()
    load_year = F.year("loaded_at")
    players.ComponentHistory(spark, str(tmp_path)).catch_up(
        graph.filter_edges(load_year == 2020)
    )
    history = players.ComponentHistory(spark, str(tmp_path))
    assert_matches_sql(
        history.catch_up(graph.filter_edges(load_year > 2020)),
        sql.COMPONENTS_BY_LOAD,
        awkward_data,
    )

    for year in (2020, 2022):
        history.apply_load(year, graph.filter_edges(load_year == year))
    assert_matches_sql(history.catch_up(graph), sql.COMPONENTS_BY_LOAD, awkward_data)
    with pytest.raises(ValueError, match="2019 comes too late"):
        history.apply_load(2019, graph)


def test_components_include_edges_loaded_after_mid_year_run(spark, tmp_path):
    edges = [
        ("a", "b", datetime(2020, 3, 1)),
        ("b", "c", datetime(2020, 9, 1)),
        ("d", "e", datetime(2021, 2, 1)),
    ]
    vertices_df = create_literal_df(spark, zip("abcde"), "id string")
    history = players.ComponentHistory(spark, str(tmp_path))
    for loaded_edges in (edges[:1], edges):
        matches_df = create_literal_df(
            spark, loaded_edges, "src string, dst string, loaded_at timestamp_ntz"
        )
        result_df = history.catch_up(Graph(vertices_df, matches_df))
    expected = {2020: "aaade", 2021: "aaadd"}
    assert_same_rows(
        result_df,
        [
            (year, *pair)
            for year, labels in expected.items()
            for pair in zip("abcde", labels)
        ],
    )


def test_backtest_matches_hand_computed_scores(spark):
    # By wins, a (2) ranks above b (1), with c and d tied. By PageRank, b ranks above a because b beat a.
    train_rows = [(2030, "a", "c"), (2030, "a", "d"), (2030, "b", "a")]
    # Both rankings predict a over c, only PageRank predicts b over a, and c vs. d is a tie. The last two are excluded.
    test_rows = [(2031, *pair) for pair in ("ac", "ba", "ba", "cd", "aa", "ea")]
    matches_df = create_literal_df(
        spark, train_rows + test_rows, "season int, src string, dst string"
    )
    result_df = backtest.backtest_rankings(
        Graph(create_literal_df(spark, zip("abcde"), "id string"), matches_df)
    )
    assert_same_rows(
        result_df, [(2031, "wins", 4, 1, 1, 0.375), (2031, "pagerank", 4, 3, 1, 0.875)]
    )


def test_distinct_player_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    matches_df = spark.range(150_000).selectExpr(
        "1 AS year", "string(id) AS src", "string(id + 50000) AS dst"
    )
    baseline = players.estimate_field_sizes(matches_df, ["year"]).first()
    with_duplicates = players.estimate_field_sizes(
        matches_df.union(matches_df).repartition(5), ["year"]
    ).first()
    assert (baseline.matches, with_duplicates.matches) == (150_000, 300_000)
    assert (
        baseline.players == with_duplicates.players == pytest.approx(200_000, rel=0.05)
    )


def test_distinct_player_estimate_excludes_null_ids_but_counts_empty_id(spark):
    matches_df = spark.createDataFrame(
        [(1, None, None), (2, "", None)], "year int, src string, dst string"
    )
    assert_same_rows(
        players.estimate_field_sizes(matches_df, ["year"]), [(1, 1, 0), (2, 1, 1)]
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = physical_plan(queries.tournament_rounds(spark, small_data), "formatted")
    assert (
        "EqualTo(tourn_name,Velmorra Tour Finals), EqualTo(tourn_start_year,2020)"
        in plan
    )
    assert "EqualTo(tourn_id," in plan
    assert "ReadSchema: struct<tourn_id:bigint,tourn_round:string>" in plan
