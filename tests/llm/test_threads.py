"""Test quote parsing and reply ordering by reconstructing known threads. All messages are synthetic."""

from random import Random

import pytest

from rallynest.llm import queries
from rallynest.llm.quotes import parse_message
from rallynest.llm.schemas import CONVERSATIONS
from rallynest.llm.threads import link_replies, build_transcripts
from rallynest.session import create_literal_df
from rallynest.sources.tables import read_table
from tests.compare import (
    assert_no_orphaned_scratch_tables,
    assert_same_rows,
    physical_plan,
)
from tests.llm import brute_force
from tests.llm.corpus import prose, with_clashing_columns

PARAMETRIZE_LINK_STRATEGIES = pytest.mark.parametrize(
    "short_bytes", [1 << 20, 0], ids=["in_tasks", "by_joins"]
)


def quote_text(text):
    return "Someone wrote:\n" + "\n".join(f"> {line}" for line in text.split("\n"))


def run_link_replies(spark, rows, short_bytes):
    messages = with_clashing_columns(
        create_literal_df(spark, rows, CONVERSATIONS.ddl), "message", "position", "talk"
    )
    return link_replies(messages, short_bytes)


def test_parse_message_extracts_quote_levels_and_strips_attributions():
    message = parse_message(
        "Hi,\r\nToday, Ana wrote:\r\n\r\n > Bo wrote:\r\n>> Tea?\r\n> > > Why\r\n> Yes\r\n2 > 1"
    )
    assert (message.body, message.quote_depth) == ("Hi,\n2 > 1", 3)
    assert sorted((level, size) for level, _, size in message.passages) == [
        (0, 2),
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 3),
    ]
    assert (
        parse_message("She wrote:\r\n  nothing\n").body == "She wrote:\r\n  nothing\n"
    )


@pytest.mark.parametrize("short_bytes", [1 << 20, 3_000], ids=["in_tasks", "mixed"])
def test_reconstructs_arbitrary_reply_trees_from_quotes(
    own_scratch, tmp_path, short_bytes
):
    rng = Random(1)
    reply_trees = [
        {0: None},
        {turn: turn - 1 if turn else None for turn in range(16)},
        {turn: 0 if turn else None for turn in range(40)},
        *(
            {turn: rng.choice([None, *range(turn)]) for turn in range(size)}
            for size in (2, 3, 5, 17)
        ),
    ]
    rows, expected = [], []
    for conv_id, parents in enumerate(reply_trees):
        texts = {}
        order = brute_force.reply_order(parents)
        for turn, parent in parents.items():
            body = prose(turn, 18)
            texts[turn] = (
                body if parent is None else f"{quote_text(texts[parent])}\n\n{body}"
            )
            rows.append((conv_id, turn, "user", texts[turn]))
            position, depth = order[turn]
            expected.append(
                (conv_id, turn, "user", body, parent, depth, position, depth)
            )
    rng.shuffle(rows)
    result = run_link_replies(own_scratch, rows, short_bytes)
    assert_same_rows(result, expected)
    assert_no_orphaned_scratch_tables(result, tmp_path)


@PARAMETRIZE_LINK_STRATEGIES
def test_resolves_parent_for_partial_rewrapped_and_ambiguous_quotes(spark, short_bytes):
    texts = [
        "Shall we meet by the old mill? Bring the maps.",
        "The bridge is closed today.",
        "> SHALL we meet\n> by the old mill\nFine.",
        "> Bring the maps.\nNo.\n> The bridge is closed today.\nA pity.",
        "> Words that nobody wrote.\n>> The bridge is closed today.\nStill?",
        "> A later remark.\nForesight.",
        f"A later remark. {prose(1, 50_000)} The very end.",
        "> The very end.\nAt last.",
    ]
    result = run_link_replies(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)], short_bytes
    )
    ordered = result.orderBy("position").collect()
    assert [row.turn for row in ordered] == [0, 2, 1, 3, 4, 5, 6, 7]
    assert [row.parent_turn for row in ordered] == [None, 0, None, 1, 1, None, None, 6]
    parts = [
        row.messages
        for row in build_transcripts(result, messages_per_row=3)
        .orderBy("part")
        .collect()
    ]
    assert list(map(len, parts)) == [3, 3, 2]
    assert parts[1] == [
        ("user", "No.\nA pity."),
        ("user", "Still?"),
        ("user", "Foresight."),
    ]


@PARAMETRIZE_LINK_STRATEGIES
def test_assigns_positions_to_nulls_ties_and_duplicate_rows(spark, short_bytes):
    rows = [
        (None, None, None, "> hello\nlate"),
        (None, 1, "b", None),
        (None, 1, "a", "hello"),
        (2, 0, "a", ">"),
    ] * 2
    assert_same_rows(
        run_link_replies(spark, rows, short_bytes).select(
            "conv_id", "position", "role", "text", "parent_turn"
        ),
        [
            *((None, position, "a", "hello", None) for position in (0, 3)),
            *((None, position, None, "late", 1) for position in (1, 2)),
            *((None, position, "b", "", None) for position in (4, 5)),
            *((2, position, "a", "", None) for position in (0, 1)),
        ],
    )
    assert run_link_replies(spark, [], short_bytes).collect() == []


def test_in_task_and_join_strategies_break_ties_identically(spark):
    rng = Random(2)

    def generate_message():
        lines = (
            ">" * rng.randrange(3) + rng.choice(["yes", "no", "why", "yes. no", ""])
            for _ in range(3)
        )
        return (
            rng.choice([None, *range(40)]),
            rng.choice([None, 0, 1, 2]),
            rng.choice("ab"),
            "\n".join(lines),
        )

    rows = [generate_message() for _ in range(200)]
    in_task_result = run_link_replies(spark, rows, 1 << 20)
    join_result = run_link_replies(spark, rows, 0)
    assert in_task_result.dtypes == join_result.dtypes
    assert physical_plan(in_task_result).count("Exchange") == 1
    assert_same_rows(in_task_result, join_result)


def test_conversations_without_quotes_are_unchanged(spark, small_data):
    expected = read_table(spark, small_data, CONVERSATIONS).selectExpr(
        "*", "NULL", "0", "turn", "0"
    )
    assert_same_rows(queries.reply_threads(spark, small_data), expected)
