"""Tests for reading CSV files, in-memory records and stored tables, and for scratch storage and session helpers."""

import gzip
from datetime import datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from rallynest.session import run_concurrently, clone_session, choose_task_count
from rallynest.sources.csv_files import read_csv, read_lines, write_csv
from rallynest.sources.schemas import FINALS_PLAYERS, MissingColumnsError, TableSpec
from rallynest.sources.scratch import (
    frees_scratch,
    is_broadcastable,
    materialize,
    release,
    ensure_checkpoint_dir,
)
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import load, read_table
from tests.awkward import TEXTS
from tests.compare import assert_same_rows, collect_rows


def test_csv_round_trip_is_lossless_except_empty_strings_become_null(
    at_scale, tmp_path
):
    spec = TableSpec(
        "notes",
        {"first": "string", "moment": "timestamp_ntz", "n": "bigint", "last": "string"},
        (),
    )
    timestamps = [
        datetime(2021, 9, 26, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    texts = [
        *TEXTS,
        "\r",
        "\n",
        "\r\n",
        ',"',
        '\\"',
        "\\N",
        "nul\0byte",
        "\0",
        "\ufeffmark",
        "\u2028",
        "\x85",
    ]
    rows = [
        (text, timestamps[index % 4], -(2**63) + index, text)
        for index, text in enumerate(texts)
    ] + [(None,) * 4]
    write_csv(
        at_scale.createDataFrame(rows, spec.ddl), f"{tmp_path}/notes", rows_per_file=3
    )
    expected = [
        (first or None, timestamp, n, last or None)
        for first, timestamp, n, last in rows
    ]
    assert_same_rows(read_csv(at_scale, f"{tmp_path}/notes", spec), expected)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "finals_players.csv").write_bytes(
        '\ufeffname,seed no.,id\r\n"Lee, ""Ace""",1,7\r\nZoë,,8\r\n'.encode()
    )
    players = read_table(spark, tmp_path, FINALS_PLAYERS)
    assert players.dtypes == [
        ("name", "string"),
        ("seed no.", "string"),
        ("id", "bigint"),
    ]
    assert collect_rows(players) == [('Lee, "Ace"', "1", 7), ("Zoë", None, 8)]
    assert collect_rows(players.select("id")) == [(7,), (8,)]


def test_large_csv_table_is_materialized_as_parquet(at_scale, tmp_path):
    (tmp_path / "finals_players.csv").write_text("id,name\n1,Ana\n")
    players = read_table(at_scale, tmp_path, FINALS_PLAYERS)
    assert collect_rows(players) == [(1, "Ana")] and all(
        path.endswith(".parquet") for path in players.inputFiles()
    )


def test_csv_schema_is_inferred_without_table_spec(spark, tmp_path):
    (tmp_path / "any.csv").write_text('n,x,prize\n1,0.5,"$1,000"\n')
    assert read_csv(spark, f"{tmp_path}/any.csv").dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("prize", "string"),
    ]


def test_csv_header_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "players.csv").write_text("player,name\n1,Ana\n")
    with pytest.raises(
        MissingColumnsError, match="players.csv: missing id; found player, name"
    ):
        load(spark, tmp_path / "players.csv", FINALS_PLAYERS)


@pytest.mark.parametrize(
    "second_file", ["id,name\nseven,Bo\n", "id,name\n2,Bo,extra\n"]
)
def test_malformed_csv_record_raises(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text("id,name\n1,Anastasia of the long name\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Py4JJavaError, match="b.csv"):
        load(spark, tmp_path, FINALS_PLAYERS).collect()


def test_each_csv_file_in_directory_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,country\n1,"Ana\nMaria",ESP\n')
    (tmp_path / "b [new] 100%.csv").write_text("name,id\n2,3\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"id,name\n4,Bo\n"))
    (tmp_path / "empty.csv").touch()
    players = load(spark, tmp_path, FINALS_PLAYERS).select(*FINALS_PLAYERS.types)
    assert_same_rows(
        players, [(1, "Ana\nMaria", "ESP"), (3, "2", None), (4, "Bo", None)]
    )
    (tmp_path / "d.csv").write_text("name\nCy\n")
    with pytest.raises(MissingColumnsError, match="d.csv: missing id"):
        load(spark, tmp_path, FINALS_PLAYERS)


def test_csv_file_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "finals_players.csv").write_text(
        "id,name\n" + "".join(f'{n},"Lee, ""{n}"""\n' for n in range(900))
    )
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "700"})
    unsplit, split = (
        read_table(session, tmp_path, FINALS_PLAYERS, multiline)
        for multiline in (True, False)
    )
    assert unsplit.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 20
    assert_same_rows(split, [(n, f'Lee, "{n}"') for n in range(900)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {number}" * (number % 4) for number in range(900)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "700"})
    actual = [
        (path.split("/")[-1], *line)
        for path, *line in read_lines(session, str(tmp_path)).collect()
    ]
    assert_same_rows(
        actual,
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_all_source_types_produce_same_schema_and_rows(spark, tmp_path):
    int_id_players = spark.createDataFrame(
        [(1, "Ana", None)], "id int, name string, country string"
    )
    StoredTable(spark, f"{tmp_path}/stored").replace(int_id_players)
    int_id_players.write.parquet(f"{tmp_path}/plain")
    for source in (
        int_id_players,
        [(1, "Ana", None)],
        [{"id": 1, "name": "Ana"}],
        tmp_path / "stored",
        f"{tmp_path}/plain",
    ):
        players = read_table(spark, {"finals_players": source}, FINALS_PLAYERS)
        assert (players.dtypes, collect_rows(players)) == (
            list(FINALS_PLAYERS.types.items()),
            [(1, "Ana", None)],
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="finals_players.parquet"):
        read_table(spark, tmp_path, FINALS_PLAYERS)
    with pytest.raises(ValueError, match="finals_players"):
        read_table(spark, {}, FINALS_PLAYERS)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = clone_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized = materialize(session.range(3))
    assert materialized.count() == 3 and all(
        str(tmp_path) in path for path in materialized.inputFiles()
    )


def test_frees_scratch_deletes_only_its_own_unreferenced_tables(own_scratch, tmp_path):
    source = materialize(own_scratch.range(3))

    @frees_scratch
    def build(fail):
        (doubled,) = run_concurrently(
            own_scratch, [lambda: materialize(source.selectExpr("2 * id AS id"))]
        )
        total = materialize(doubled.selectExpr("sum(id) AS total"))
        assert not fail
        return source.withColumn("total", total.scalar())

    with pytest.raises(AssertionError):
        build(fail=True)
    assert_same_rows(build(fail=False), [(0, 6), (1, 6), (2, 6)])
    assert len(list(tmp_path.iterdir())) == 2


def test_release_deletes_only_scratch_tables(own_scratch, tmp_path):
    own_scratch.range(3).write.parquet(f"{tmp_path}/precious")
    release(
        own_scratch.read.parquet(f"{tmp_path}/precious"),
        materialize(own_scratch.range(3)),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_is_broadcastable_uses_input_size_and_rejects_unknown_size(spark, at_scale):
    assert is_broadcastable(spark.range(1_000))
    assert not is_broadcastable(spark.range(10**9).limit(1))
    assert not is_broadcastable(spark.createDataFrame([(1,)], "id int"))
    assert not is_broadcastable(at_scale.range(1))


def test_cloned_session_inherits_config_without_modifying_parent(at_scale):
    parent = clone_session(at_scale, {})
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    clone = clone_session(parent, {"spark.sql.shuffle.partitions": "77"})
    assert clone.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert (
        clone.conf.get("spark.sql.shuffle.partitions")
        == "77"
        != parent.conf.get("spark.sql.shuffle.partitions")
    )


def test_task_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        choose_task_count(spark, rows, 10, 1_000)
        for rows in (0, 10, 500 * cores, 10**9)
    ] == [1, 1, cores, 10**6]


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "analytics")
    assert run_concurrently(
        spark, [spark.range(5).count, lambda: context.getLocalProperty("team")]
    ) == [5, "analytics"]
    context.setLocalProperty("team", None)
