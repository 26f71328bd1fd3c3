"""Run the batch jobs, ingest dirty listing exports, or look at a stored report."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rallynest.listings.ingest import ingest
from rallynest.plans.run_all import JOBS, JobFailedError, run_jobs
from rallynest.session import build_session
from rallynest.sources.store import StoredTable
from rallynest.tour.tables import DEFAULT_REPORT_SCOPE, ReportScope

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rallynest").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except JobFailedError as exc:
        log.exception(
            "the run stopped at job '%s'; start it again with the same output folder",
            exc.job,
        )
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rallynest", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run the jobs in order, or finish a run that was stopped"
    )
    run_parser.add_argument(
        "input_dir",
        help="folder with the input tables, as Parquet or as CSV with headers",
    )
    run_parser.add_argument(
        "output_dir", help="folder for this run's reports, one subfolder per job"
    )
    run_parser.add_argument(
        "--jobs",
        nargs="+",
        choices=JOBS,
        default=list(JOBS),
        help="jobs to run (default: all)",
    )
    run_parser.add_argument(
        "--year",
        type=int,
        default=DEFAULT_REPORT_SCOPE.year,
        help="season of the tour reports",
    )
    run_parser.add_argument(
        "--finals",
        default=DEFAULT_REPORT_SCOPE.finals,
        help="tournament whose groups are detected",
    )
    run_parser.add_argument(
        "--showcase",
        default=DEFAULT_REPORT_SCOPE.showcase,
        help="tournament whose results are listed",
    )
    run_parser.add_argument(
        "--by-season",
        action="store_true",
        help="tie each match only to its own season's edition",
    )
    run_parser.add_argument(
        "--one-record-per-line",
        dest="multiline",
        action="store_false",
        help="no CSV value holds a line break, so several tasks may share a large file",
    )
    run_parser.set_defaults(command=_run)

    ingest_parser = subparsers.add_parser(
        "ingest", help="parse listing exports into a table and set broken lines aside"
    )
    ingest_parser.add_argument(
        "exports", help="folder of CSV files, whose headers may differ"
    )
    ingest_parser.add_argument(
        "output_dir",
        help="folder for the tables 'listings' and 'quarantine'; a job can read it",
    )
    ingest_parser.set_defaults(command=_ingest)

    show_parser = subparsers.add_parser(
        "show", help="print the first rows of a stored report"
    )
    show_parser.add_argument(
        "report", help="the report's folder, such as OUTPUT/finals/total_points"
    )
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    show_parser.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="columns to sort by first"
    )
    show_parser.add_argument(
        "--descending", action="store_true", help="sort from high to low"
    )
    show_parser.set_defaults(command=_show)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the old versions of reports, which may be deleted"
    )
    superseded_parser.add_argument(
        "reports", nargs="+", help="the reports' folders, such as OUTPUT/finals/*"
    )
    superseded_parser.set_defaults(command=_list_superseded)
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    tour_options = {
        "focus": ReportScope(options.year, options.finals, options.showcase),
        "by_season": options.by_season,
    }
    run_summary = run_jobs(
        spark,
        options.input_dir,
        options.output_dir,
        options.jobs,
        {"tour": tour_options},
        options.multiline,
    )
    run_summary.show(truncate=False)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest(spark, options.exports, options.output_dir).groupBy(
        "accepted"
    ).count().show()


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    report = StoredTable(spark, options.report).read()
    if options.order_by:
        report = report.orderBy(*options.order_by, ascending=not options.descending)
    report.show(options.rows, truncate=False)


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    for report_dir in options.reports:
        for version in StoredTable(spark, report_dir).folder.superseded():
            print(version)
