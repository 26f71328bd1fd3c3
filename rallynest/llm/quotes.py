"""Parse a message into original and quoted text.

A quoted line starts with one ``>`` per nesting level. Quotes are often rewrapped or truncated, so they are matched to
their source in short passages: individual lines and sentences, normalised to lower-case words without punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import xxhash

QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)*+")
# Matches the end of a quote attribution line ("... wrote:") in English, German, French and Spanish.
ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*+$", re.IGNORECASE
)
MAX_ATTRIBUTION_LENGTH = 200
LINE_END = re.compile(r"\r\n?|\n")
SENTENCE_END = re.compile(r"[.!?](?=\s)|[。！？]")
WORD = re.compile(r"\w+")


class Line(NamedTuple):
    """A line with its quote prefix stripped. Level 0 is unquoted text."""

    level: int
    text: str


class Passage(NamedTuple):
    """The hash of a normalised line or sentence, and its length in characters."""

    level: int
    digest: int
    size: int


class Message(NamedTuple):
    """A message's unquoted body, its maximum quote depth, and its distinct passages at all quote levels."""

    body: str
    quote_depth: int
    passages: list[Passage]


def parse_message(text: str) -> Message:
    """Parse a message into its unquoted body and its passages. Attribution lines are excluded from both."""
    lines = _strip_attributions([_parse_line(line) for line in LINE_END.split(text)])
    blocks = [
        (level, [line.text for line in block])
        for level, block in groupby(lines, lambda line: line.level)
    ]
    passages = {
        passage
        for level, block in blocks
        for passage in _extract_passages(level, block)
    }
    depth = max(line.level for line in lines)
    unquoted_blocks = (
        "\n".join(block).strip("\n") for level, block in blocks if not level
    )
    return Message(
        "\n".join(filter(str.strip, unquoted_blocks)) if depth else text,
        depth,
        sorted(passages),
    )


def _parse_line(line: str) -> Line:
    prefix = QUOTE_MARKS.match(line)[0]
    return Line(prefix.count(">"), line[len(prefix) :])


def _strip_attributions(lines: list[Line]) -> list[Line]:
    content_lines, next_level = [], 0
    for line in reversed(lines):
        if not (
            line.level < next_level
            and len(line.text) <= MAX_ATTRIBUTION_LENGTH
            and ATTRIBUTION.search(line.text)
        ):
            content_lines.append(line)
        if line.text.strip():
            next_level = line.level
    return content_lines[::-1]


def _extract_passages(level: int, lines: list[str]) -> Iterator[Passage]:
    paragraphs = (
        " ".join(paragraph)
        for _, paragraph in groupby(lines, lambda line: bool(line.strip()))
    )
    for passage in {
        *lines,
        *(
            sentence
            for paragraph in paragraphs
            for sentence in SENTENCE_END.split(paragraph)
        ),
    }:
        if normalised := " ".join(WORD.findall(passage.casefold())):
            yield Passage(
                level,
                xxhash.xxh3_64_intdigest(normalised.encode()) >> 1,
                len(normalised),
            )
