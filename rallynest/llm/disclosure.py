"""Executor-side text sanitisation: extract entities and terms, and redact the revealing terms.

A term is either a word or its stem, the short prefix to which the word can be generalised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from rallynest.llm.arrays import (
    Bags,
    iter_bounded_slices,
    sizes_to_offsets,
    expand_indices,
    to_list_array,
)
from rallynest.llm.identifiers import Span, canonicalise_identifier, find_identifiers
from rallynest.llm.words import Words

# Document frequency per term. A row with a null term holds the total document count.
TERM_COUNTS_SCHEMA = "term bigint, docs bigint"
SANITISED_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int>>, sanitised_text string"
)

STEM_CHARACTERS = 3
TERMS_PER_AGGREGATION = 2_000_000


class Terms:
    """The words outside identifier spans in a batch of texts, each with its word hash and stem hash."""

    def __init__(self, texts: pa.Array, identifiers: list[list[Span]]):
        self.words = words = Words(texts)
        flat_spans = [
            (row, span.start, span.end)
            for row, spans in enumerate(identifiers)
            for span in spans
        ]
        span_rows, *offsets = np.array(flat_spans, np.int64).reshape(-1, 3).T
        starts, ends = words.to_bytes(span_rows, *offsets)
        first_word = np.searchsorted(words.ends, starts, "right")
        span_idx, word_offset = expand_indices(
            np.searchsorted(words.starts, ends) - first_word
        )
        term_idx = np.delete(
            np.arange(len(words.starts)), first_word[span_idx] + word_offset
        )

        self.bounds = np.searchsorted(term_idx, words.bounds)
        self.rows = words.rows[term_idx]
        self.starts = words.starts[term_idx]
        self.ends = words.ends[term_idx]
        stems, is_truncated = words.stems(STEM_CHARACTERS)
        self.hashes = np.column_stack([words.hashes(), stems])[term_idx].view(np.int64)
        self.shortens = is_truncated[term_idx]

    def per_text(self) -> Bags:
        """Return the distinct terms of each text."""
        return Bags.of(self.hashes.ravel(), 2 * self.bounds)


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate batches of ``text`` into `TERM_COUNTS_SCHEMA` rows, flushing whenever the term buffer is full."""
    doc_count, term_buffer = 0, []
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in iter_bounded_slices(batch["text"])
    ):
        identifiers = [find_identifiers(text) for text in texts.to_pylist()]
        term_buffer.append(Terms(texts, identifiers).per_text().tokens)
        doc_count += len(texts)
        if sum(map(len, term_buffer)) + len(term_buffer) >= TERMS_PER_AGGREGATION:
            yield from _aggregate_term_counts(doc_count, term_buffer)
            doc_count, term_buffer = 0, []
    if term_buffer:
        yield from _aggregate_term_counts(doc_count, term_buffer)


def entity_sets(texts: pa.Array) -> dict:
    """Return the distinct hashed ``entities`` of each text."""
    entities = [
        sorted({canonicalise_identifier(text, span) for span in find_identifiers(text)})
        for text in texts.to_pylist()
    ]
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(entity.encode())
            for row in entities
            for entity in row
        ],
        np.uint64,
    )
    return {
        "entities": to_list_array(
            hashes.view(np.int64), sizes_to_offsets([len(row) for row in entities])
        )
    }


def term_sets(texts: pa.Array, everywhere: bool) -> dict:
    """Return the distinct ``terms`` of each text that `Sanitiser` would check for revealing terms."""
    identifiers = [find_identifiers(text) for text in texts.to_pylist()]
    bags = Terms(
        _blank_out_of_scope(texts, identifiers, everywhere), identifiers
    ).per_text()
    return {"terms": to_list_array(bags.tokens, bags.bounds)}


@dataclass(frozen=True)
class Sanitiser:
    """Masks identifiers, and generalises or redacts words found in ``revealing``, a sorted array of term hashes."""

    revealing: np.ndarray
    everywhere: bool

    def __call__(
        self, texts: pa.Array, revealing_per_text: pa.Array | None = None
    ) -> dict:
        """Sanitise the texts. If given, the terms in ``revealing_per_text`` override ``self.revealing``."""
        revealing = (
            self.revealing
            if revealing_per_text is None
            else np.sort(revealing_per_text.flatten().to_numpy())
        )
        strings = texts.to_pylist()
        identifiers = [find_identifiers(text) for text in strings]
        edits = [
            {span: f"[{span.kind.upper()}]" for span in spans} for spans in identifiers
        ]
        if len(revealing):
            terms = Terms(
                _blank_out_of_scope(texts, identifiers, self.everywhere), identifiers
            )
            is_revealing = (
                revealing.take(np.searchsorted(revealing, terms.hashes), mode="clip")
                == terms.hashes
            )
            match_idx = np.flatnonzero(is_revealing[:, 0])
            rows = terms.rows[match_idx]
            starts, ends = terms.words.to_code_points(
                rows, terms.starts[match_idx], terms.ends[match_idx]
            ).tolist()
            has_safe_stem = ~is_revealing[match_idx, 1] & terms.shortens[match_idx]
            for row, start, end, use_stem in zip(rows, starts, ends, has_safe_stem):
                stem = strings[row][start : start + STEM_CHARACTERS]
                edits[row][Span("term", start, end)] = (
                    f"{stem}…" if use_stem else "[TERM]"
                )
        return {
            "spans": [list(spans) for spans in edits],
            "sanitised_text": list(map(_replace_spans, strings, edits)),
        }


def _aggregate_term_counts(
    doc_count: int, term_buffer: list[np.ndarray]
) -> list[pa.RecordBatch]:
    """Return the count of each buffered term, plus the total ``doc_count``, as `TERM_COUNTS_SCHEMA` batches."""
    terms, doc_frequencies = np.unique(np.concatenate(term_buffer), return_counts=True)
    tables = [
        pa.table({"term": terms, "docs": doc_frequencies}),
        pa.table({"docs": [doc_count]}),
    ]
    return pa.concat_tables(tables, promote_options="default").to_batches(
        max_chunksize=1 << 16
    )


def _blank_out_of_scope(
    texts: pa.Array, identifiers: list[list[Span]], everywhere: bool
) -> pa.Array:
    """Blank out texts with no identifiers so that their words are skipped, unless ``everywhere`` is set."""
    if everywhere:
        return texts
    return pa.array(
        [text.as_py() if spans else "" for text, spans in zip(texts, identifiers)],
        pa.string(),
    )


def _replace_spans(text: str, edits: dict[Span, str]) -> str:
    """Replace spans in a text. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span in sorted(edits, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], edits[span]]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
