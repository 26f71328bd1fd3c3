"""Helpers for comparing query results with their reference SQL."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        dtypes = [
            (name, SPARK_TYPES[str(duckdb_type)])
            for name, duckdb_type in zip(result.columns, result.types)
        ]
        return dtypes, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that two multisets of rows are equal, comparing doubles with a tolerance and all other values exactly."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} instead of {wanted}"


def assert_no_orphaned_scratch_tables(result: DataFrame, scratch_dir: Path) -> None:
    """Assert that the result is still computable, is non-empty and reads every table left in ``scratch_dir``."""
    assert result.count()
    input_files = " ".join(result.inputFiles())
    assert [
        table.name for table in scratch_dir.iterdir() if table.name not in input_files
    ] == []


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} instead of {expected_dtypes}"
    assert_same_rows(result, expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
