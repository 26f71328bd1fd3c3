"""Helpers for Spark sessions, literal DataFrames, task counts and concurrent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


def build_session(master: str | None = None) -> SparkSession:
    """Get or create a session for the CLI. Library functions work with any session."""
    builder = SparkSession.builder.appName("rallynest")
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session on the same cluster with config ``overrides`` applied, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # A session can list static configs supplied by a later builder, which cannot be set at runtime.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    for key, value in overrides.items():
        new_session.conf.set(key, value)
    return new_session


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object] | tuple], schema: str
) -> DataFrame:
    """Embed a few dicts or tuples in the plan as a local relation, which has a known size and needs no Python task."""
    struct_type = StructType.fromDDL(schema)
    rows = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def choose_task_count(
    spark: SparkSession, row_count: int, min_rows: int, most_rows: int
) -> int:
    """Return a task count that uses all cores if each gets ``min_rows``, with at most ``most_rows`` rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(1, parallelism, math.ceil(row_count / most_rows))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's job group and scheduler pool. The first failure is raised once all have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
