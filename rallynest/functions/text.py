"""String expressions for names, composite keys, date parsing and pattern matching."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, when


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null, to avoid partial names."""
    return concat(first_name, lit(" "), last_name)


def composite_key(
    first_key: Column, second_key: Column, separator: str = "_"
) -> Column:
    """Concatenate two keys into one string key. Return null if either is null."""
    return concat(first_key.cast("string"), lit(separator), second_key.cast("string"))


def format_match_description(
    winner: Column | str, loser: Column | str, stage: Column | str
) -> Column:
    """Format a match as '<winner> beat <loser> in <stage>', rendering missing values as 'null'."""
    winner, loser, stage = (
        coalesce(part, lit("null")) for part in (winner, loser, stage)
    )
    return concat(winner, lit(" beat "), loser, lit(" in "), stage)


def parse_date(text: Column, separator: str = ".") -> Column:
    """Parse a ``yyyy.MM.dd`` date with the given separator. Return null for other formats and invalid dates."""
    pattern = re.escape(separator).join(["(?!0000)[0-9]{4}", "[0-9]{2}", "[0-9]{2}"])
    return when(
        text.rlike(rf"\A{pattern}\z"),
        replace(text, lit(separator), lit("-")).try_cast("date"),
    )


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of ``terms`` (case-sensitive)."""
    return reduce(operator.or_, (text.contains(term) for term in terms), lit(False))


def matches_ignoring_case(text: Column, pattern: str) -> Column:
    """Check whether the text contains a regex match, ignoring ASCII case. Return false for null text."""
    return text.isNotNull() & text.rlike(f"(?i){pattern}")
