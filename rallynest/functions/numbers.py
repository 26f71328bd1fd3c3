"""Helpers for parsing numeric strings. Invalid input returns null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, when

# Spark's cast also accepts 'NaN', 'Infinity', '1f' and hexadecimal, so validate the format first.
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER = r"[+-]?[0-9]++"


def parse_decimal(text: Column, padded: bool = True) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double. Allow surrounding spaces if ``padded``."""
    padding = " *+" if padded else ""
    number = text.try_cast("double")
    is_well_formed = text.cast("string").rlike(rf"\A{padding}{DECIMAL}{padding}\z")
    return when(is_well_formed & (F.abs(number) < math.inf), number)


def parse_whole(text: Column) -> Column:
    """Parse a decimal and truncate toward zero, so '3.7' becomes 3. Return null on 32-bit overflow."""
    return parse_decimal(text).try_cast("int")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null for other input or if the value overflows ``data_type``."""
    return when(text.rlike(rf"\A{INTEGER}\z"), text.try_cast(data_type))


def parse_money(text: Column, symbols: str = "$,") -> Column:
    """Parse an amount such as '$1,234.50'. Return null if it contains a currency symbol not in ``symbols``."""
    stripped = text.cast("string")
    for symbol in symbols:
        stripped = replace(stripped, lit(symbol))
    return parse_decimal(stripped)


def cap_upper(value: Column, upper_bound: float) -> Column:
    """Clip values to ``upper_bound``. Unlike ``least``, this preserves nulls."""
    return when(value > upper_bound, upper_bound).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
