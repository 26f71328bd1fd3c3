"""Every corpus report on empty tables, and on made-up ones with nulls, repeated rows and clashing extra columns."""

import pytest

from rallynest.llm import queries
from rallynest.llm.schemas import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS
from rallynest.session import create_literal_df
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_clashing_columns

REPORTS = [
    queries.toxicity_grades,
    queries.benchmark_overlap,
    queries.repeated_passages,
    queries.sequence_layout,
    queries.personal_data,
    queries.predicted_languages,
    queries.document_quality,
    queries.reply_threads,
    queries.near_duplicate_classes,
    queries.rule_verdicts,
]

TEXTS = [
    (number % 9 or None, text)
    for number, text in enumerate([*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2)])
] * 2
EDGE_CASE_TABLES = [
    (
        DOCUMENTS,
        [(key, text, text and text[:1], key and "site", None) for key, text in TEXTS],
    ),
    (
        LABELS,
        [
            (1, 0, 1),
            (1, 1, 0),
            (2, 1, 0),
            (3, None, None),
            (4, 0, 0),
            (None, 1, 1),
            (99, 0, 1),
        ],
    ),
    (
        BENCHMARK,
        [("1", "same again"), ("1", "same again"), (None, "a"), ("2", None), ("3", "")],
    ),
    (CONVERSATIONS, [(key and key % 2, key, None, text) for key, text in TEXTS]),
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_a_report_has_one_row_for_each_short_text_whatever_else_the_tables_hold(
    spark, report
):
    empty = report(spark, {spec.name: [] for spec, _ in EDGE_CASE_TABLES})
    assert empty.collect() == []

    def crowded(spec, rows):
        names = {
            *empty.columns,
            *(name for other, _ in EDGE_CASE_TABLES for name in other.types),
        } - set(spec.types)
        return with_clashing_columns(create_literal_df(spark, rows, spec.ddl), *names)

    found = report(
        spark, {spec.name: crowded(spec, rows) for spec, rows in EDGE_CASE_TABLES}
    )
    assert found.dtypes == empty.dtypes and found.count() == len(TEXTS)
    assert "CartesianProduct" not in physical_plan(
        found
    ) and "NestedLoopJoin" not in physical_plan(found)
    assert_same_rows(
        found, report(spark, {spec.name: rows for spec, rows in EDGE_CASE_TABLES})
    )


@pytest.mark.parametrize(
    "report",
    [queries.personal_data, queries.repeated_passages, queries.sequence_layout],
)
def test_bytes_that_are_not_utf8_stop_nothing(spark, report):
    # The text is corrupted on purpose.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF20C3') AS text")
    assert len(report(spark, {"documents": docs}).collect()) == 1
