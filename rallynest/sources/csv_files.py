"""Write CSV files with headers, and read them as typed DataFrames or numbered lines."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from rallynest.sources.files import escape_glob, read_first_lines
from rallynest.sources.schemas import TableSpec, require_columns
from rallynest.sources.scratch import materialize

# Use RFC 4180 quoting, and preserve whitespace and microsecond precision.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write a new directory of CSV files that round-trip through `read_csv`, except that empty strings become null.

    Multiline CSV files are not splittable across tasks, so ``rows_per_file`` limits their size.
    """
    df.write.options(
        **CSV_OPTIONS, quoteAll=True, timestampNTZFormat=TIMESTAMP_FORMAT
    ).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    spec: TableSpec | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files or directories, resolving columns by each file's header and filling missing ones with null.

    With ``spec``, columns get their declared types, and a missing required column or a malformed record is an error.
    Without it, the schema is inferred in an extra pass. Because values may contain newlines, each file is read by one
    task. Pass ``multiline=False`` if every record is one line, so Spark can split large files across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline, enforceSchema=False)

    def read_file_group(header: tuple[str, ...], files: list[str]) -> DataFrame:
        paths = files if len(files_by_header) > 1 else path
        if spec is None:
            return reader.csv(paths, inferSchema=True)
        require_columns(header, spec.required, f"header of {files[0]}")
        return reader.csv(paths, schema=spec.layout(header), mode="FAILFAST")

    files_by_header = group_files_by_header(spark, path) or {(): [str(path)]}
    dfs = (read_file_group(header, files) for header, files in files_by_header.items())
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def group_files_by_header(
    spark: SparkSession, path: str | list[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group non-empty files by header. Paths are glob-escaped so Spark's readers treat them literally."""
    files_by_header = defaultdict(list)
    for file, line in read_first_lines(
        spark, sorted(spark.read.text(path).inputFiles())
    ).items():
        files_by_header[tuple(next(csv.reader([line.removeprefix("\ufeff")])))].append(
            escape_glob(file)
        )
    return files_by_header


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line``, numbering each file's lines from 1.

    Large files are still split across tasks: a line's number is its position within its block plus the line count of
    the file's preceding blocks.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "block",
            (running_line_count - col("last_serial")).alias("shift"),
        )
    )
    return lines.join(materialize(block_offsets), ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )
