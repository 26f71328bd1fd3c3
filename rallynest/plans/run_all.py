"""Run the three jobs in order, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rallynest.plans.finals_job import run_finals_job
from rallynest.plans.pricing_job import run_pricing_job
from rallynest.plans.tour_job import run_tour_job
from rallynest.session import create_literal_df
from rallynest.sources import schemas
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import Inputs, read_table

log = logging.getLogger(__name__)


class JobFailedError(RuntimeError):
    """Raised when a job fails. Earlier jobs have completed and are skipped when the run is resumed."""

    def __init__(self, job: str, cause: Exception):
        super().__init__(f"job '{job}' failed: {cause}")
        self.job = job


@dataclass(frozen=True)
class Job:
    """A job's entry point, its input tables and the name of its main report."""

    run: Callable[..., Mapping[str, DataFrame]]
    reads: tuple[schemas.TableSpec, ...]
    main_report: str


JOBS = {
    "finals": Job(
        run_finals_job, (schemas.FINALS_PLAYERS, schemas.FINALS_MATCHES), "total_points"
    ),
    "tour": Job(
        run_tour_job,
        (schemas.PLAYER_OVERVIEWS, schemas.TOURNAMENTS, schemas.MATCH_SCORES),
        "matches",
    ),
    "pricing": Job(run_pricing_job, (schemas.LISTINGS,), "clean_listings"),
}


def run_jobs(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str,
    jobs: Collection[str] = tuple(JOBS),
    options: Mapping[str, Mapping[str, object]] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Run the selected jobs, each writing to its own directory, and return ``job, run_order, input_rows, output_rows``.

    Use one output directory per run. Each job writes its ``receipt`` table last as a completion marker. Jobs with a
    marker are skipped, so calling this again with the same directory resumes an interrupted run. ``options`` maps job
    names to extra keyword arguments. Set ``multiline=False`` if every CSV record is a single line, so that files can
    be split across tasks.
    """
    if not jobs or set(jobs) - set(JOBS):
        raise ValueError(f"choose jobs from {', '.join(JOBS)}, not {sorted(jobs)}")
    job_summaries = []
    for name in (name for name in JOBS if name in jobs):
        marker = StoredTable(spark, f"{output_dir}/{name}/receipt")
        if marker.exists():
            log.info("job '%s' is already finished", name)
        else:
            log.info("running job '%s'", name)
            try:
                tables = {
                    spec.name: read_table(spark, inputs, spec, multiline)
                    for spec in JOBS[name].reads
                }
                marker.replace(
                    _run_job(
                        spark,
                        name,
                        tables,
                        f"{output_dir}/{name}",
                        (options or {}).get(name, {}),
                    )
                )
            except Exception as error:
                raise JobFailedError(name, error) from error
        job_summaries.append(marker.read())
    return reduce(DataFrame.unionByName, job_summaries)


def _run_job(
    spark: SparkSession,
    name: str,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    options: Mapping[str, object],
) -> DataFrame:
    """Run one job and return the single-row summary used as its completion marker."""
    job = JOBS[name]
    reports = job.run(spark, tables, output_dir, **options)
    input_rows = sum(table.count() for table in tables.values())
    summary_row = (
        name,
        list(JOBS).index(name) + 1,
        input_rows,
        reports[job.main_report].count(),
    )
    return create_literal_df(
        spark,
        [summary_row],
        "job string, run_order int, input_rows bigint, output_rows bigint",
    )
