"""A common interface for loading input tables from any supported source."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rallynest.session import create_literal_df
from rallynest.sources.csv_files import read_csv
from rallynest.sources.files import Folder
from rallynest.sources.schemas import TableSpec, require_columns
from rallynest.sources.scratch import materialize_if_needed
from rallynest.sources.store import StoredTable

Records = Sequence[Mapping[str, object] | tuple]
Source = DataFrame | str | os.PathLike | Records

# A job's inputs: a directory of tables under their default names, or a mapping from table name to source.
Inputs = str | os.PathLike | Mapping[str, Source]


def read_table(
    spark: SparkSession, inputs: Inputs, spec: TableSpec, multiline: bool = True
) -> DataFrame:
    """Read a job's input table, validated and cast according to ``spec``. See `read_csv` for ``multiline``."""
    if not isinstance(inputs, Mapping):
        return load(spark, find_table_path(spark, inputs, spec), spec, multiline)
    if spec.name not in inputs:
        raise ValueError(f"no source is given for {spec.name}")
    return load(spark, inputs[spec.name], spec, multiline)


def load(
    spark: SparkSession, source: Source, spec: TableSpec, multiline: bool = True
) -> DataFrame:
    """Load a table from a DataFrame, literal records, or a path (Parquet, CSV with headers or a `StoredTable`)."""
    if isinstance(source, DataFrame):
        return spec.conform(source)
    if isinstance(source, str | os.PathLike):
        return spec.conform(_read_path(spark, os.fspath(source), spec, multiline))
    return from_records(spark, source, spec)


def from_records(spark: SparkSession, records: Records, spec: TableSpec) -> DataFrame:
    """Create a DataFrame from dicts, or from tuples in the declared column order."""
    for record in records:
        if isinstance(record, Mapping):
            require_columns(record, spec.required, f"record of {spec.name}")
    return create_literal_df(spark, records, spec.ddl)


def find_table_path(
    spark: SparkSession, data_dir: str | os.PathLike, spec: TableSpec
) -> str:
    """Find a table in a directory by its default name: ``NAME.parquet``, ``NAME.csv`` or ``NAME``."""
    folder = Folder(spark, os.fspath(data_dir))
    candidates = [f"{spec.name}.parquet", f"{spec.name}.csv", spec.name]
    for name in candidates:
        if folder.has(name):
            return f"{folder.path}/{name}"
    raise FileNotFoundError(f"{data_dir} holds none of {', '.join(candidates)}")


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory contains CSV data, based on file extensions."""
    if path.endswith(".parquet"):
        return False
    return path.endswith((".csv", ".csv.gz")) or Folder(spark, path).has_match(
        "*.{csv,csv.gz}"
    )


def _read_path(
    spark: SparkSession, path: str, spec: TableSpec, multiline: bool
) -> DataFrame:
    if is_csv(spark, path):
        # CSV must be fully parsed on every scan, so convert large tables to Parquet first.
        return materialize_if_needed(read_csv(spark, path, spec, multiline))
    if (
        not path.endswith(".parquet")
        and (stored_table := StoredTable(spark, path)).exists()
    ):
        return stored_table.read()
    return spark.read.parquet(path)
