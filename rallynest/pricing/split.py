"""Deterministic hash-based train/test splits and cross-validation folds.

A listing's assignment depends only on its ID and the seed. Unlike ``randomSplit``, it is stable across file layouts
and retries, needs no sort, and does not change when other listings are added or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, shiftrightunsigned, when, xxhash64

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 3


def fold_number(num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign each listing a uniformly distributed fold index in ``[0, num_folds)``."""
    return floor(_uniform_draw("fold", seed) * num_folds).cast("int")


def assign_split(
    clean_df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add an ``is_test`` flag and, for training rows, a validation ``fold``."""
    is_test = _uniform_draw("test", seed) < test_fraction
    return clean_df.withColumns(
        {"is_test": is_test, "fold": when(~is_test, fold_number(num_folds, seed))}
    )


def _uniform_draw(salt: str, seed: int) -> Column:
    """Hash each listing ID to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(salt), lit(seed), "listing_id"), 11) / 2**53
