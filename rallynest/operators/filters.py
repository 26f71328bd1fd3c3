"""Filters whose outcome for a row depends on the other rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from rallynest.operators.joins import skew_aware_join
from rallynest.sources.scratch import materialize_if_needed


def filter_with_fallback(
    df: DataFrame, condition: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that match ``condition``, falling back to all rows if none match.

    If ``per`` is given, the fallback applies to each group independently. The ``per`` columns must not be null.
    """
    if not per:
        filtered_df = df.filter(condition)
        return df if filtered_df.isEmpty() else filtered_df
    group_flags = materialize_if_needed(
        df.groupBy(*per).agg((count_if(condition) > 0).alias("_any_wanted"))
    )
    return (
        skew_aware_join(df, group_flags, per)
        .filter(condition | ~col("_any_wanted"))
        .select(*df.columns)
    )
