"""Test benchmark n-gram matching against brute-force and SQL references. All benchmark items are synthetic."""

from functools import partial
from random import Random

import pytest

from rallynest.llm import queries, sql
from rallynest.llm.decontamination import drop_contaminated, find_contamination
from rallynest.session import create_literal_df
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_adds_columns_to_any_table,
    collect_by_doc_id,
    make_documents,
    prose,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 100])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    at_scale, automaton_bytes
):
    rng = Random(3)

    def generate_text(num_words):
        words = rng.choices(["a", "A", "ab", "é", "É"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n"]) for word in words)

    items = [
        (item_id, generate_text(size))
        for item_id, size in enumerate([8, 8, 6, 4, 3, 3], start=7)
    ]
    items += [(10, items[0][1]), items[1], (None, "same AGAIN"), (1, None), (2, "?!")]
    texts = [*(generate_text(rng.randrange(40)) for _ in range(150)), *EDGE_CASE_TEXTS]
    benchmark = create_literal_df(at_scale, items, ITEMS_SCHEMA)
    result = find_contamination(
        make_documents(at_scale, texts),
        benchmark,
        window=4,
        automaton_bytes=automaton_bytes,
    )
    assert collect_by_doc_id(
        result, "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(texts, items, window=4)
    assert ("Exchange" in physical_plan(result)) == (automaton_bytes == 100)


def test_hit_spans_locate_questions_and_answers_in_original_text(spark):
    item = ("quiz", "Which café lies north of the old harbour wall, if any?", "Zoë's")
    benchmark = create_literal_df(
        spark, [item], "item_id string, question string, answer string"
    )
    leak = "WHICH  café\nlies north — of the old"
    texts = [
        f"😀 {prose(1, 100_000)} {leak.replace(' —', ',')} harbour-wall; if any! It is ZOë'S.",
        leak,
        "zoë",
        "s",
    ]
    spans = collect_by_doc_id(
        find_contamination(
            make_documents(spark, texts), benchmark, ["question", "answer"]
        ),
        "hit_spans",
    )
    question = "WHICH  café\nlies north, of the old harbour-wall; if any"
    assert [texts[0][start:end] for start, end in spans[0]] == [question, "ZOë'S"]
    assert spans[1:] == [[], [], []]


@pytest.mark.parametrize("items", [[], [(1, "same again")]])
def test_decontamination_handles_edge_cases_and_clashing_columns(spark, items):
    benchmark = create_literal_df(spark, items, ITEMS_SCHEMA)
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    assert_adds_columns_to_any_table(
        partial(find_contamination, benchmark=benchmark), docs
    )
    clashing_df = with_clashing_columns(docs, "contaminated")
    expected = clashing_df.filter("NOT text <=> 'same again'") if items else clashing_df
    assert_same_rows(drop_contaminated(clashing_df, benchmark), expected)


def test_benchmark_overlap_matches_sql(spark, medium_data):
    report = queries.benchmark_overlap(spark, medium_data)
    assert_matches_sql(report, sql.BENCHMARK_OVERLAP, medium_data)
    assert not report.filter("contaminated").isEmpty()
