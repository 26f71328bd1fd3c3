"""Made-up texts and small tables for the tests of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rallynest.session import create_literal_df
from tests.compare import assert_same_rows

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tor", "van", "rel", "dü", "pha", "ix", "é")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "a",
    "\0",
    "😀 Ünï ÇØDE İ 漢字",
    "x" * 300,
    "same again",
    "same again",
    None,
]

# Names that the operators use while they work, and some that need quoting.
INTERNAL_COLUMN_NAMES = (
    "key row id count label weight bucket part serial rank host path _working0 _slice _slices _salt _range a.b `c"
).split()


def prose(
    seed: int | str, words: int = 80, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Invent sentences of nonsense words."""
    random = Random(seed)
    chosen = [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(chosen[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def replace_words(text: str, *places: int, mark: str = "edit") -> str:
    """Replace the words at these places with new ones."""
    return " ".join(
        f"{mark}{place}" if place in places else word
        for place, word in enumerate(text.split())
    )


def make_documents(
    session: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Number the texts from 0 as ``doc_id``."""
    return create_literal_df(
        session, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(partitions)


def collect_by_doc_id(result: DataFrame, *columns: str) -> list:
    """Return one column's values, or tuples of several, in the order of ``doc_id``."""
    rows = sorted(result.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def with_clashing_columns(rows: DataFrame, *more_names: str) -> DataFrame:
    return rows.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *more_names)}
    )


def assert_adds_columns_to_any_table(
    operator: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> None:
    """Check that extra columns are kept or replaced, that rows stay one to one, and that no rows give no rows."""
    docs = docs.union(docs.limit(2)).union(
        docs.limit(2).withColumn("doc_id", lit(None))
    )
    plain = operator(docs)
    added = plain.columns[len(docs.columns) :]
    assert_same_rows(plain.select(*docs.columns), docs)

    crowded = operator(with_clashing_columns(docs, *added))
    assert sorted(crowded.columns) == sorted([*plain.columns, *INTERNAL_COLUMN_NAMES])
    rows = crowded.collect()
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert_same_rows(
        [tuple(row[name] for name in plain.columns) for row in rows], plain
    )

    empty = operator(docs.filter(lit(False)))
    assert empty.dtypes == plain.dtypes and empty.collect() == []
