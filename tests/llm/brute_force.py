"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
IDENTIFIERS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

Text = str | None


def words(text: Text) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    """Return all sliding windows of ``size`` items. A shorter, non-empty input yields a single partial window."""
    return [
        tuple(items[start : start + size])
        for start in range(max(len(items) - size + 1, bool(items)))
    ]


def contamination(
    texts: Iterable[Text], items: Iterable[tuple], window: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and matched item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(words(text), window):
            ngram_index[ngram].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for tokens in map(words, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def remove_repeats(
    texts: Iterable[Text], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove all occurrences of duplicated byte windows and return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], remaining)
        )
    return results


def identifiers(text: Text) -> list[tuple[str, int, int]]:
    spans = []
    for pii_type, pattern in IDENTIFIERS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[-1::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 16 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return spans


def duplicate_classes(
    texts: Sequence[Text], threshold: Fraction = Fraction(4, 5)
) -> list[int]:
    """Label each text with the lowest index in its near-duplicate cluster, comparing all pairs that share a shingle."""
    bags = [Counter(sliding_windows(words(text), 5) or [text or ""]) for text in texts]
    shingle_index, labels = defaultdict(list), list(range(len(texts)))
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            shingle_index[shingle].append(doc_id)
    for left, right in {
        pair
        for doc_ids in set(map(tuple, shingle_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        overlap = sum(
            min(bags[left][key], bags[right][key])
            for key in bags[left].keys() & bags[right].keys()
        )
        if labels[left] != labels[right] and overlap >= threshold * (
            bags[left].total() + bags[right].total() - overlap
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def rule_counts(text: Text) -> dict:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def reply_order(parents: dict[int, int | None]) -> dict[int, tuple[int, int]]:
    """Return each turn's position and depth in a pre-order traversal of the reply tree."""

    def get_path_from_root(turn: int | None) -> list[int]:
        return [] if turn is None else [*get_path_from_root(parents[turn]), turn]

    return {
        turn: (position, len(get_path_from_root(turn)) - 1)
        for position, turn in enumerate(sorted(parents, key=get_path_from_root))
    }
