"""Exact quantiles that avoid moving all of a group's values to a single partition.

Values are first aggregated into counts, which is enough for low-cardinality data such as prices. If the counts are
still large, they are filtered to the band of values containing the target rank: first a coarse band, then a fine one
within it. At each level a group has at most a few million bands or distinct doubles, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    signum,
    struct,
    when,
)

from rallynest.operators.joins import skew_aware_join
from rallynest.sources.scratch import (
    is_broadcastable,
    materialize,
    materialize_if_needed,
)

BANDS_PER_DOUBLING = (2**9, 2**31)
MIN_EXPONENT = -1075


def value_counts(df: DataFrame, column: Column, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``rows`` of each non-null ``value`` in each group, as input for `exact_quantile`."""
    values = df.select(*by, column.alias("value"))
    return materialize_if_needed(
        values.groupBy(*by, "value")
        .agg(count("value").alias("rows"))
        .filter("rows > 0")
    )


def exact_quantile(
    counts: DataFrame, share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ceil(share * n)-th smallest of each group's n finite values as ``value``, without interpolation."""
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    candidates = counts.withColumn("rank", lit(None).cast("bigint"))
    for resolution in BANDS_PER_DOUBLING:
        if is_broadcastable(candidates):
            break
        # Wrapping the group keys in a struct makes the join null-safe.
        banded = candidates.withColumn(
            "band", struct(*by, _band_index(col("value"), resolution).alias("_band"))
        )
        band_counts = banded.groupBy(*by, "band").agg(
            F.sum("rows").alias("rows"), F.max("rank").alias("rank")
        )
        target_bands = materialize(
            _select_entry_at_rank(band_counts, "band", share, by).select("band", "rank")
        )
        candidates = materialize(
            skew_aware_join(banded.drop("rank"), target_bands, ["band"]).drop("band")
        )
    return _select_entry_at_rank(candidates, "value", share, by).select(*by, "value")


def _band_index(value: Column, resolution: int) -> Column:
    """Return a log-scale band index that is monotonically non-decreasing in ``value``."""
    magnitude = (log2(F.abs(value)) - MIN_EXPONENT) * resolution
    return when(value == 0, 0).otherwise(floor(signum(value) * magnitude))


def _select_entry_at_rank(
    counts: DataFrame, order_by: str, share: float, by: Sequence[str]
) -> DataFrame:
    """Select the entry containing each group's target ``rank``, and make the rank relative to that entry's start."""
    quantile = Fraction(str(share))
    window = Window.partitionBy(*by).orderBy(order_by)
    total_rows = F.sum("rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rows_before = F.sum("rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("rows")
    scaled_total = total_rows.cast("decimal(19, 0)") * quantile.numerator - 1
    initial_rank = call_function("div", scaled_total, lit(quantile.denominator)) + 1
    return counts.withColumn(
        "rank", coalesce("rank", initial_rank) - rows_before
    ).filter("rank BETWEEN 1 AND rows")
