"""Linking and ordering the messages of one short conversation, inside a task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from rallynest.llm.quotes import Message, parse_message

REPLIES_SCHEMA = "replies array<struct<body: string, quote_depth: int, parent: int, position: bigint, depth: bigint>>"


class Reply(NamedTuple):
    """A message without its quotes, the number of the one that it answers, and its place in reply order."""

    body: str
    quote_depth: int
    parent: int | None
    position: int
    depth: int


def link_conversation(texts: list[str]) -> list[Reply]:
    """Describe each message of a conversation, given in the order in which they were written."""
    messages = [parse_message(text) for text in texts]
    parents = list(_parents(messages))
    return [
        Reply(message.body, message.quote_depth, parent, *place)
        for message, parent, place in zip(
            messages, parents, _iter_thread_positions(parents)
        )
    ]


def _parents(messages: list[Message]) -> Iterator[int | None]:
    """Join each message's quoted passages, by their hashes, to the own passages of those before it."""
    sources = {}
    for number, message in enumerate(messages):
        votes = Counter()
        for level, digest, size in message.passages:
            if level and digest in sources:
                votes[level, sources[digest]] += size
        yield (
            max((-level, size, source) for (level, source), size in votes.items())[-1]
            if votes
            else None
        )
        for level, digest, _ in message.passages:
            if not level:
                sources.setdefault(digest, number)


def _iter_thread_positions(parents: list[int | None]) -> Iterator[tuple[int, int]]:
    """Yield each message's position and depth. It takes the next place under its parent, with room for its thread."""
    replies_below = Counter()
    for number in reversed(range(len(parents))):
        replies_below[parents[number]] += 1 + replies_below[number]
    next_under = {None: (0, 0)}
    for number, parent in enumerate(parents):
        position, depth = next_under[parent]
        yield position, depth
        next_under[number] = position + 1, depth + 1
        next_under[parent] = position + 1 + replies_below[number], depth
