"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs malformed quoting and requires one schema for all files. Use these expressions
when malformed lines must be detected and headers differ between exports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, when

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of line length.
QUOTED_CONTENT = r'(?:[^"]++|"")*+'
UNQUOTED = r'[^",]*+'
FIELD = rf'(?:"{QUOTED_CONTENT}"|{UNQUOTED})'
CONTENT_AFTER_COMMA = rf',"?+((?<="){QUOTED_CONTENT}|{UNQUOTED})"?+'


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")
    return when(
        is_well_formed,
        regexp_extract_all(concat(lit(","), line), lit(CONTENT_AFTER_COMMA)),
    )


def field_value(field: Column) -> Column:
    """Unescape a field from `split_fields`. Return null for an empty field, quoted or not."""
    return when(field != "", replace(field, lit('""'), lit('"')))
