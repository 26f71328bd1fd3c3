"""Sorting, top-k and row numbering. End every ``order_by`` with a unique key to break ties deterministically."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from rallynest.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def sort_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort by non-unique columns, splitting long runs of ties, including duplicate rows, across tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or ``per`` group, with a 1-based row number in ``place``.

    Each task emits only its local top ``k`` rows per group, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    if per:
        return df.withColumn("place", row_number).filter(col("place") <= k)
    return df.orderBy(*order_by).limit(k).withColumn("place", row_number)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_k(df, order_by, 1, per=keys).drop("place")


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str = "place"
) -> DataFrame:
    """Add global 1-based row numbers according to ``order_by`` without moving all rows to a single partition.

    Each range partition is numbered locally and then offset by the row counts of the preceding partitions.
    The sorted DataFrame is materialized first because range boundaries are resampled every time a sort runs.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Only one row per shuffle partition is collected, regardless of the table size.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    cumulative_rows = 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_rows += row_count
        offsets[partition_id] = cumulative_rows - max_row_id
    return sorted_df.select(
        (col("_serial") + get(lit(offsets), "_range")).alias(output_col), *df.columns
    )
