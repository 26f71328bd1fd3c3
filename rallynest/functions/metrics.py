"""Regression metrics as aggregate expressions, so several can be computed in one pass over any grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error, or null for empty input."""
    error = actual - predicted
    return sqrt(avg(error * error))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error, or null for empty input."""
    return avg(F.abs(actual - predicted))
