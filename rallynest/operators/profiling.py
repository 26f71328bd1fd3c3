"""Column statistics for any table, computed in a single pass with one output row per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from rallynest.functions.numbers import parse_decimal, zero_if_null


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name, filled, mean, stddev, min_value, max_value``.

    Mean and sample standard deviation cover numeric values, including strings that parse directly as numbers.
    Minimum and maximum cover all values, use the ordering of the column's data type, and are cast to strings.
    """
    fields = df.schema.fields
    projected_df = df.select(
        *(
            _quoted_column(field).alias(f"value{index}")
            for index, field in enumerate(fields)
        ),
        *(
            _as_number(field).alias(f"number{index}")
            for index, field in enumerate(fields)
        ),
    )
    statistics = [
        struct(
            lit(field.name).alias("column_name"),
            expr(f"count(value{index}) AS filled"),
            expr(f"avg(number{index}) AS mean"),
            expr(f"stddev_samp(number{index}) AS stddev"),
            expr(f"string(min(value{index})) AS min_value"),
            expr(f"string(max(value{index})) AS max_value"),
        )
        for index, field in enumerate(fields)
    ]
    return projected_df.agg(array(*statistics).alias("columns")).select(
        inline("columns")
    )


def compute_column_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, total_rows, filled, distinct_values, text_length``, all exact.

    Two copies of a table have the same counts, so they can be used to reconcile a load. ``text_length`` is the total
    number of code points in a string column and is null for other types.
    """
    fields = df.schema.fields
    exploded_df = df.select(
        posexplode(array(*(_quoted_column(field).cast("string") for field in fields)))
    )
    value_counts = exploded_df.groupBy("pos", "col").count()

    def build_column_stats(index: int, field: StructField) -> Column:
        def sum_expr(expression: str) -> Column:
            return zero_if_null(expr(f"sum({expression}) FILTER (WHERE pos = {index})"))

        return struct(
            lit(field.name).alias("column_name"),
            sum_expr("count").alias("total_rows"),
            sum_expr("nvl2(col, count, 0)").alias("filled"),
            sum_expr("nvl2(col, 1, 0)").alias("distinct_values"),
            when(
                lit(isinstance(field.dataType, StringType)),
                sum_expr("length(col) * count"),
            ).alias("text_length"),
        )

    column_stats = array(
        *(build_column_stats(index, field) for index, field in enumerate(fields))
    )
    return value_counts.agg(column_stats.alias("columns")).select(inline("columns"))


def _quoted_column(field: StructField) -> Column:
    return col("`" + field.name.replace("`", "``") + "`")


def _as_number(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return parse_decimal(_quoted_column(field))
    return (
        _quoted_column(field) if isinstance(field.dataType, NumericType) else lit(None)
    ).cast("double")
