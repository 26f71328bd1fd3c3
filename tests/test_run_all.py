"""Tests for job orchestration, resuming failed runs and the CLI."""

import shutil
from dataclasses import replace

import pytest

from rallynest import cli
from rallynest.plans import queries, run_all, sql
from rallynest.plans.run_all import JobFailedError, run_jobs
from rallynest.pricing.model import TreeSettings
from rallynest.sources import tables
from rallynest.sources.csv_files import read_csv, write_csv
from rallynest.sources.schemas import LISTINGS
from rallynest.sources.store import StoredTable
from rallynest.tour.tables import ReportScope
from tests.compare import assert_matches_sql


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_failed_run_resumes_without_rerunning_completed_jobs(
    spark, awkward_data, tmp_path
):
    def run(settings):
        return run_jobs(
            spark,
            awkward_data,
            str(tmp_path),
            options={"pricing": {"grid": [settings]}},
        )

    with pytest.raises(JobFailedError, match="job 'pricing' failed") as exc_info:
        run(TreeSettings(max_depth=-1))
    assert (
        exc_info.value.job == "pricing" and not (tmp_path / "pricing/receipt").exists()
    )
    completed_job_mtimes = get_file_mtimes(tmp_path / "finals") | get_file_mtimes(
        tmp_path / "tour"
    )

    assert_matches_sql(
        run(TreeSettings(max_iter=2, max_depth=2)), sql.JOB_RECEIPTS, awkward_data
    )
    assert (
        get_file_mtimes(tmp_path / "finals") | get_file_mtimes(tmp_path / "tour")
        == completed_job_mtimes
    )
    assert StoredTable(spark, f"{tmp_path}/pricing/profile").read().count() == 16

    all_mtimes = get_file_mtimes(tmp_path)
    assert_matches_sql(
        queries.all_jobs(spark, awkward_data, str(tmp_path)),
        sql.JOB_RECEIPTS,
        awkward_data,
    )
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_unknown_job_is_rejected_before_any_job_runs(spark, small_data, tmp_path):
    with pytest.raises(ValueError, match="golf"):
        run_jobs(spark, small_data, str(tmp_path), jobs=["finals", "golf"])
    assert not list(tmp_path.iterdir())


def test_cli_runs_selected_job_and_shows_report(
    spark, small_data, tmp_path, monkeypatch, capsys
):
    received_options = {}

    def fake_tour_job(spark, inputs, output_dir, **options):
        received_options.update(options)
        return {
            "matches": StoredTable(spark, f"{output_dir}/matches").replace(
                spark.range(700, 705)
            )
        }

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setitem(
        run_all.JOBS, "tour", replace(run_all.JOBS["tour"], run=fake_tour_job)
    )
    scope_args = [
        "--year",
        "2021",
        "--finals",
        "Year End",
        "--showcase",
        "Town Open",
        "--by-season",
    ]
    assert (
        cli.main(["run", small_data, str(tmp_path), "--jobs", "tour", *scope_args]) == 0
    )
    assert received_options == {
        "focus": ReportScope(2021, "Year End", "Town Open"),
        "by_season": True,
    }
    assert [path.name for path in tmp_path.iterdir()] == ["tour"]

    capsys.readouterr()
    assert (
        cli.main(
            [
                "show",
                f"{tmp_path}/tour/matches",
                "--rows",
                "1",
                "--order-by",
                "id",
                "--descending",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "704" in stdout and "703" not in stdout


def test_pricing_job_reads_exports_with_and_without_optional_column(
    spark, small_data, tmp_path
):
    listings = tables.read_table(spark, small_data, LISTINGS)
    write_csv(
        listings.filter("id % 3 = 0").drop("neighbourhood_group"), f"{tmp_path}/more"
    )
    write_csv(listings.filter("id % 3 <> 0"), f"{tmp_path}/listings")
    shutil.copytree(tmp_path / "more", tmp_path / "listings", dirs_exist_ok=True)
    options = {"pricing": {"grid": [TreeSettings(max_iter=1, max_depth=1)]}}
    receipt = run_jobs(spark, str(tmp_path), f"{tmp_path}/out", ["pricing"], options)
    assert_matches_sql(
        receipt, f"FROM ({sql.JOB_RECEIPTS}) WHERE job = 'pricing'", small_data
    )


@pytest.mark.parametrize("job", run_all.JOBS)
def test_jobs_and_cli_can_disable_multiline_csv_parsing(
    spark, tmp_path, monkeypatch, job
):
    multiline_args = []

    def read_csv_spy(spark, path, spec, multiline):
        multiline_args.append(multiline)
        return read_csv(spark, path, spec, multiline)

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(tables, "read_csv", read_csv_spy)
    for spec in run_all.JOBS[job].reads:
        (tmp_path / f"{spec.name}.csv").write_text("unknown column\n")
    assert (
        cli.main(
            [
                "run",
                str(tmp_path),
                f"{tmp_path}/out",
                "--jobs",
                job,
                "--one-record-per-line",
            ]
        )
        == 1
    )
    with pytest.raises(ValueError, match="found unknown column"):
        run_all.JOBS[job].run(spark, str(tmp_path), f"{tmp_path}/out", multiline=False)
    assert multiline_args == [False, False]


def test_cli_logs_failed_job_name(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["run", f"{tmp_path}/nowhere", f"{tmp_path}/out"]) == 1
    assert "stopped at job 'finals'" in caplog.text


def test_cli_ingests_csv_exports(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    (tmp_path / "export.csv").write_text("id,price\n1,80\n")
    assert cli.main(["ingest", f"{tmp_path}/export.csv", f"{tmp_path}/data"]) == 0
    assert StoredTable(spark, f"{tmp_path}/data/listings").read().first().price == "80"
