"""Reconstruct conversation threads from messages that quote one another.

Messages are matched on passage hashes. Short conversations are linked and ordered within a task after a single
shuffle. Long conversations are never collected into one task: their passages are matched with distributed joins, and
their messages are ordered by pointer jumping, in a number of passes logarithmic in the conversation length.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from rallynest.llm.documents import annotate, whole_text
from rallynest.llm.quotes import Message, parse_message
from rallynest.llm.replies import REPLIES_SCHEMA, link_conversation
from rallynest.operators.joins import skew_aware_join
from rallynest.operators.ranking import add_row_numbers
from rallynest.sources.scratch import frees_scratch, materialize, release

PARSED_MESSAGE_SCHEMA = "body string, quote_depth int, passages array<struct<level: int, digest: bigint, size: int>>"
# Assumed per-message overhead on top of role and text, so that conversations with many empty messages count as long.
MESSAGE_BYTES = 64


@frees_scratch
def link_replies(
    messages: DataFrame, short_conversation_bytes: int = 1 << 20
) -> DataFrame:
    """Link each ``conv_id, turn, role, text`` message to its parent, strip its quotes and order the replies.

    The source of a quoted passage is the first earlier message in the conversation that contains it unquoted.
    A message's parent is chosen from its outermost quotes with a known source: the most quoted source, with ties
    going to the latest. Returns one row per message with the four input columns, quotes stripped from ``text``, and:

    - ``parent_turn``, null if no quote has a known source, and ``quote_depth``, the maximum quote nesting level;
    - ``position``, the zero-based depth-first preorder index within the conversation, with siblings ordered by turn;
    - ``depth``, the number of ancestors in the thread.

    A conversation without quotes keeps its texts and order. Null text is treated as empty, messages with a null
    ``conv_id`` form one conversation, and null turns sort last. Ties on turn are broken by role and text, and
    duplicate rows are treated as separate messages. Other columns are dropped.

    ``short_conversation_bytes`` caps the size of conversations processed in one task, and does not affect the result.
    """
    # Wrap the id in a struct to make the join key null-safe.
    rows = messages.select(struct("conv_id").alias("talk"), "turn", "role", "text")
    size_bytes = F.sum(
        octet_length(concat_ws("", "role", "text")) + MESSAGE_BYTES
    ).alias("size")
    long_conversations = materialize(
        rows.groupBy("talk")
        .agg(size_bytes)
        .filter(col("size") > short_conversation_bytes)
        .select("talk")
    )
    if long_conversations.isEmpty():
        return _link_in_tasks(rows)
    linked = _link_by_joins(
        skew_aware_join(rows, long_conversations, ["talk"], "left_semi")
    )
    return linked.unionByName(
        _link_in_tasks(skew_aware_join(rows, long_conversations, ["talk"], "left_anti"))
    )


def build_transcripts(linked: DataFrame, messages_per_row: int = 64) -> DataFrame:
    """Aggregate `link_replies` output into ``conv_id, part, messages``, a list of ``role, content`` in reply order.

    Conversations longer than ``messages_per_row`` are split into multiple parts.
    """
    part = floor(col("position") / messages_per_row).alias("part")
    ordered = sort_array(
        collect_list(struct("position", "role", col("text").alias("content")))
    )
    messages = transform(ordered, lambda message: message.dropFields("position"))
    return linked.groupBy("conv_id", part).agg(messages.alias("messages"))


def _link_in_tasks(rows: DataFrame) -> DataFrame:
    sorted_messages = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    conversations = rows.groupBy("talk").agg(sorted_messages.alias("messages"))
    messages = col("messages")

    def build_output_row(reply: Column, index: Column) -> Column:
        return struct(
            *(messages[index][name].alias(name) for name in ("turn", "role")),
            reply["body"].alias("text"),
            messages[reply["parent"]]["turn"].alias("parent_turn"),
            *(reply[name].alias(name) for name in ("quote_depth", "position", "depth")),
        )

    linked = annotate(
        conversations,
        _link_conversations,
        REPLIES_SCHEMA,
        text=transform(messages["text"], whole_text),
    )
    return linked.select("talk.conv_id", inline(transform("replies", build_output_row)))


def _link_conversations(conversations: pa.Array) -> dict:
    return {
        "replies": [link_conversation(texts) for texts in conversations.to_pylist()]
    }


def _link_by_joins(rows: DataFrame) -> DataFrame:
    numbered = add_row_numbers(
        rows, ["talk.conv_id", col("turn").asc_nulls_last(), "role", "text"], "message"
    )
    parsed = materialize(
        annotate(numbered, _parse_messages, PARSED_MESSAGE_SCHEMA).drop("text")
    )
    release(numbered)
    replies = materialize(
        parsed.select("talk", "message").join(_parents(parsed), "message", "left")
    )
    return parsed.join(_compute_reply_order(replies), "message").select(
        "talk.conv_id",
        "turn",
        "role",
        col("body").alias("text"),
        "parent_turn",
        "quote_depth",
        "position",
        "depth",
    )


def _parse_messages(texts: pa.Array) -> dict:
    return dict(zip(Message._fields, zip(*map(parse_message, texts.to_pylist()))))


def _parents(parsed: DataFrame) -> DataFrame:
    """Return the ``parent`` and ``parent_turn`` of each message that has one."""
    passages = parsed.select("talk", "message", "turn", inline("passages"))
    sources = (
        passages.filter("level = 0")
        .groupBy("talk", "digest")
        .agg(F.min("message").alias("parent"), F.min("turn").alias("parent_turn"))
    )
    matched_quotes = skew_aware_join(
        passages.filter("level > 0"), sources, ["talk", "digest"]
    ).filter("parent < message")
    candidates = matched_quotes.groupBy(
        "message", "level", "parent", "parent_turn"
    ).agg(F.sum("size").alias("size"))
    best_candidate = F.max(struct(-col("level"), "size", "parent", "parent_turn"))
    return (
        candidates.groupBy("message")
        .agg(best_candidate.alias("best"))
        .select("message", "best.parent", "best.parent_turn")
    )


def _compute_reply_order(replies: DataFrame) -> DataFrame:
    """Compute each message's preorder position and depth from an Euler tour of its conversation's reply trees.

    Messages are numbered so that siblings are consecutive. Step 2n of the tour enters message n and step 2n + 1
    exits it. Every step has one predecessor and one successor, regardless of how many replies a message has.
    """
    nodes = add_row_numbers(replies, ["talk", "parent", "message"], "node")
    sibling_ranges = nodes.groupBy("talk", "parent").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    parent_nodes = nodes.select(
        col("message").alias("parent"), col("node").alias("above")
    )
    sibling_ranges = materialize(
        sibling_ranges.join(parent_nodes, "parent").unionByName(
            sibling_ranges.filter(col("parent").isNull()), allowMissingColumns=True
        )
    )
    first_children = sibling_ranges.select(
        col("first").alias("node"), lit(True).alias("is_eldest"), "above"
    )
    last_children = sibling_ranges.filter(col("above").isNotNull()).select(
        col("above").alias("node"), "last"
    )
    tour_lengths = nodes.groupBy("talk").agg((2 * count("*")).alias("steps"))
    enriched_nodes = (
        skew_aware_join(nodes, tour_lengths, ["talk"])
        .join(first_children, "node", "left")
        .join(last_children, "node", "left")
    )

    entry_step = 2 * col("node")
    exit_step = 2 * col("node") + 1
    entry_predecessor = when(col("is_eldest"), 2 * col("above")).otherwise(
        entry_step - 1
    )
    exit_predecessor = coalesce(2 * col("last") + 1, entry_step)
    one = lit(1).cast("bigint")
    zero = lit(0).cast("bigint")
    tour = stack(
        lit(2),
        entry_step,
        entry_predecessor,
        one,
        zero,
        exit_step,
        exit_predecessor,
        zero,
        one,
    )
    totals = _compute_running_totals(
        enriched_nodes.select(
            "steps", tour.alias("step", "previous", "entered", "left")
        )
    )
    return nodes.join(totals.filter("step % 2 = 0"), entry_step == col("step")).select(
        "message",
        "parent_turn",
        (col("entered") - 1).alias("position"),
        (col("entered") - col("left") - 1).alias("depth"),
    )


def _compute_running_totals(tour: DataFrame) -> DataFrame:
    """Compute prefix sums of ``entered`` and ``left`` by pointer jumping along the ``previous`` links.

    The jump distance doubles each round. Once it covers all of a tour's ``steps``, that tour is excluded from later
    rounds, so short tours are not reprocessed while the longest one finishes.
    """
    current_df, completed_dfs, jump_distance = materialize(tour), [], 1
    rounds_needed = {
        row[0]
        for row in current_df.select(length(F.bin(col("steps") - 1)))
        .distinct()
        .collect()
    }
    for round_index in range(max(rounds_needed, default=0)):
        active_df = current_df.filter(col("steps") > jump_distance)
        joined_df = active_df.alias("own").join(
            active_df.alias("earlier"), col("own.previous") == col("earlier.step")
        )
        sums = (
            (col(f"own.{name}") + col(f"earlier.{name}")).alias(name)
            for name in ("entered", "left")
        )
        updated_df = joined_df.select(
            "own.steps", "own.step", "earlier.previous", *sums
        )
        next_df = materialize(
            updated_df.unionByName(active_df.filter(col("previous").isNull()))
        )
        if round_index in rounds_needed:
            completed_dfs.append(current_df.filter(col("steps") <= jump_distance))
        else:
            release(current_df)
        current_df, jump_distance = next_df, 2 * jump_distance
    return materialize(reduce(DataFrame.unionByName, completed_dfs, current_df))
