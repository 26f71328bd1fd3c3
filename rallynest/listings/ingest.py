"""Ingest raw CSV listing exports, given as ``file_name, line_no, line`` rows.

Line 1 of each file is its header, and headers may differ between files. Records never span lines, so an unbalanced
quote invalidates only its own line rather than the rest of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    transform,
    when,
)

from rallynest.functions.csv_fields import field_value, split_fields
from rallynest.functions.numbers import parse_decimal, parse_integer
from rallynest.functions.text import parse_date
from rallynest.operators.joins import skew_aware_join
from rallynest.sources.csv_files import read_lines
from rallynest.sources.schemas import LISTING_LINES, LISTINGS
from rallynest.sources.scratch import materialize, materialize_if_needed
from rallynest.sources.store import write_tables

# The three numeric types are ordered from narrowest to widest.
VALUE_TYPES = ("int", "bigint", "double", "date", "string")


def ingest(spark: SparkSession, exports: DataFrame | str, output_dir: str) -> DataFrame:
    """Parse a directory of exports, or a DataFrame of their lines, and return the result of `parse_lines`.

    Accepted records are written to ``listings``, and rejected lines to ``quarantine`` with their file name and line
    number.
    """
    lines = (
        LISTING_LINES.conform(exports)
        if isinstance(exports, DataFrame)
        else read_lines(spark, exports)
    )
    parsed = materialize(parse_lines(lines))
    rejected = parsed.filter(~col("accepted")).select(
        "file_name", "line_no", col("rejected_line").alias("line")
    )
    write_tables(
        spark,
        output_dir,
        {
            "listings": parsed.filter("accepted").select(*LISTINGS.types),
            "quarantine": rejected,
        },
    )
    return parsed.drop("rejected_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-empty data line into the listings schema.

    A line is ``accepted`` if it and its header have valid quoting and the same field count, and its id is an integer.
    Any other line has null columns and keeps its text in ``rejected_line``.
    """
    positions = transform(
        lit(list(LISTINGS.types)),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    layouts = _parse_headers(lines).select(
        "file_name", array_size("names").alias("width"), positions.alias("positions")
    )
    ordered_values = transform(
        "positions", lambda position: field_value(get("fields", position))
    )
    is_valid = (array_size("fields") == col("width")) & _typed_value("id").isNotNull()
    return (
        _split_records(lines, materialize_if_needed(layouts))
        .withColumn("values", ordered_values)
        .withColumn("values", when(is_valid, col("values")))
        .select(
            "file_name",
            "line_no",
            col("values").isNotNull().alias("accepted"),
            *(_typed_value(name).alias(name) for name in LISTINGS.types),
            when(col("values").isNull(), col("line")).alias("rejected_line"),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type as the narrowest of `VALUE_TYPES` that fits its values across all files.

    Lines with invalid quoting or a different field count from their header are ignored. Columns with no values default
    to string.
    """
    headers = materialize_if_needed(_parse_headers(lines))
    named_fields = when(
        array_size("fields") == array_size("names"), arrays_zip("names", "fields")
    )
    field_types = (
        _split_records(lines, headers)
        .select(inline(named_fields).alias("column_name", "field"))
        .withColumn("whole", parse_integer(col("field")))
        .select(
            "column_name", _narrowest_type(col("field"), col("whole")).alias("type")
        )
    )
    column_names = headers.select(explode("names").alias("column_name"))

    narrowest, widest = F.min("type"), F.max("type")
    has_common_type = (widest <= VALUE_TYPES.index("double")) | (narrowest == widest)
    inferred_type = when(
        has_common_type, get(lit(list(VALUE_TYPES)), widest)
    ).otherwise("string")
    return (
        field_types.unionByName(column_names, allowMissingColumns=True)
        .filter(col("column_name").isNotNull())
        .groupBy("column_name")
        .agg(inferred_type.alias("inferred_type"), count("type").alias("filled"))
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column ``names``, or null if its header is malformed."""
    names = transform(split_fields(col("line")), field_value)
    return lines.filter("line_no = 1").select("file_name", names.alias("names"))


def _split_records(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Join the non-empty data lines to ``file_metadata`` on file name and split them into ``fields``."""
    records = skew_aware_join(
        lines.filter("line_no <> 1 AND line <> ''"),
        file_metadata,
        ["file_name"],
        "left",
    )
    return records.withColumn("fields", split_fields(col("line")))


def _typed_value(name: str) -> Column:
    text = get("values", list(LISTINGS.types).index(name))
    return (
        text
        if LISTINGS.types[name] == "string"
        else parse_integer(text, LISTINGS.types[name])
    )


def _narrowest_type(field: Column, integer_value: Column) -> Column:
    """Return the index in `VALUE_TYPES` of the first type that fits the field, or null if the field is empty."""
    type_checks = [
        integer_value.between(-(2**31), 2**31 - 1),
        integer_value.isNotNull(),
        parse_decimal(field, padded=False).isNotNull(),
        parse_date(field, separator="-").isNotNull(),
        field != "",
    ]
    return coalesce(*(when(check, index) for index, check in enumerate(type_checks)))
