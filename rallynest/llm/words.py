"""Vectorised word tokenisation for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. A to Z are lower-cased; nothing else is changed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rallynest.llm.arrays import (
    GOLDEN_RATIO_64,
    Bags,
    flatten_bytes,
    hash_spans,
    mix64,
    offsets_to_row_indices,
)

SPACE = ord(" ")
CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
# Byte length of a UTF-8 character, indexed by its lead byte.
CHARACTER_BYTES = np.searchsorted([0x00, 0xC0, 0xE0, 0xF0], np.arange(256), "right")


class Words:
    """Word spans for a batch of non-null texts.

    ``starts`` and ``ends`` are byte offsets into both ``raw``, the concatenated texts, and ``folded``, a copy with
    letters lower-cased and separators replaced by spaces. ``rows`` maps each word to its text index: words
    ``bounds[i]`` to ``bounds[i + 1]`` belong to text i.
    """

    def __init__(self, texts: pa.Array):
        self.raw, self.offsets = flatten_bytes(texts)
        self.folded = np.frombuffer(
            self.raw.tobytes().translate(CASE_FOLD_TABLE), np.uint8
        )
        in_word = self.folded != SPACE
        prev_in_word = np.insert(in_word, 0, False)
        next_in_word = np.append(in_word, False)
        continues_word = prev_in_word & next_in_word
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(next_in_word ^ continues_word)
        self.ends = np.flatnonzero(prev_in_word ^ continues_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.rows = offsets_to_row_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits."""
        return hash_spans(self.folded, self.starts, self.ends)

    def stems(self, num_chars: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's ``num_chars`` prefix, distinctly from whole-word hashes, and flag the truncated words."""
        ends = self.starts
        for _ in range(num_chars):
            ends = np.minimum(
                ends + CHARACTER_BYTES.take(self.folded.take(ends, mode="clip")),
                self.ends,
            )
        return ~hash_spans(self.folded, self.starts, ends), ends < self.ends

    def vocabularies(self) -> Bags:
        """Count each text's hashed words."""
        return Bags.of(self.hashes(), self.bounds)

    def shingles(self, size: int) -> Bags:
        """Count each text's hashed shingles of ``size`` words. A shorter text with any words yields one shingle."""
        positions = np.arange(len(self.starts))
        word_hashes = self.hashes()
        remaining_words = self.bounds[1:][self.rows] - positions
        shingle_hashes = word_hashes
        for shift in range(1, size):
            shingle_hashes = shingle_hashes * GOLDEN_RATIO_64 + np.roll(
                word_hashes, -shift
            ) * (remaining_words > shift)
        valid_starts = np.flatnonzero(
            (remaining_words >= size) | (positions == self.bounds[self.rows])
        )
        return Bags.of(
            mix64(shingle_hashes[valid_starts]),
            np.searchsorted(valid_starts, self.bounds),
        )

    def to_code_points(self, rows: np.ndarray, *positions: np.ndarray) -> np.ndarray:
        """Convert arrays of byte positions in ``raw`` to code point offsets from the start of their texts."""
        code_point_starts = self._code_points()
        return np.searchsorted(code_point_starts, positions) - np.searchsorted(
            code_point_starts, self.offsets[rows]
        )

    def to_bytes(self, rows: np.ndarray, *offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte positions in ``raw``; the inverse of `to_code_points`."""
        code_point_starts = self._code_points()
        return code_point_starts[
            np.searchsorted(code_point_starts, self.offsets[rows]) + np.array(offsets)
        ]

    def _code_points(self) -> np.ndarray:
        return np.flatnonzero(np.append(self.raw & 0xC0 != 0x80, True))
