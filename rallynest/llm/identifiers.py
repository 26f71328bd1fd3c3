"""Detect direct identifiers (PII) in a text: email addresses, IPv4 addresses, payment cards and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails validation is dropped
without trying a shorter one. All searches run in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind ensures that a match starts only at the first digit of a number.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_A_DIGIT = re.compile(r"[^0-9]")

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A text span in code-point offsets, end exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the identifier spans in a text, ordered by `IDENTIFIER_KINDS` and then by position."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", IP, _is_ip),
            ("card", CARD, _is_card),
            ("phone", PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def canonicalise_identifier(text: str, span: Span) -> str:
    """Return the canonical form of an identifier, so that formatting variants compare equal."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then the longest preceding local part that does not overlap an earlier address."""
    cursor = 0
    for domain in MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, domain.end())


def _extract_digits(value: str) -> str:
    return NOT_A_DIGIT.sub("", value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_digits = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15
