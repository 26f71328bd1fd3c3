"""Tests for vectorized tokenization, hashing and counting against per-text reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rallynest.llm.arrays import iter_bounded_slices, merge_spans
from rallynest.llm.words import Words
from tests.llm import brute_force

TEXTS = st.lists(st.text("abAB1 ._\0éÉ😀", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
def test_word_offsets_map_back_to_original_text(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    starts, ends = words.to_code_points(words.rows, words.starts, words.ends)
    lowercased = [text.encode().lower().decode() for text in texts]
    actual = [
        (row, lowercased[row][start:end])
        for row, start, end in zip(words.rows, starts, ends)
    ]
    assert actual == [
        (row, word)
        for row, text in enumerate(texts)
        for word in brute_force.words(text)
    ]
    assert words.to_bytes(words.rows, ends).tolist() == [words.ends.tolist()]
    pairs = {(word, word_hash) for (_, word), word_hash in zip(actual, words.hashes())}
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS, st.integers(1, 5))
def test_shingles_are_counted_within_each_text(texts, size):
    bags = Words(pa.array(texts)).shingles(size)
    for text, start, end in zip(texts, bags.bounds, bags.bounds[1:]):
        expected = Counter(brute_force.sliding_windows(brute_force.words(text), size))
        assert sorted(bags.counts[start:end]) == sorted(expected.values())
        assert (
            bags.tokens[start:end].tolist()
            == Words(pa.array([text])).shingles(size).tokens.tolist()
        )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + sizes)
    covered = [
        offset
        for start, end in zip(merged_starts, merged_ends)
        for offset in range(start, end)
    ]
    assert covered == sorted(
        {offset for start, size in spans for offset in range(start, start + size)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_slices_respect_limits_except_for_single_oversized_text():
    texts = pa.array(["ab", "cd", "e", "far too long", "", "", "", "f"])
    actual = [
        texts[row_slice].to_pylist()
        for row_slice in iter_bounded_slices(texts, most_bytes=4, most_rows=3)
    ]
    assert actual == [["ab", "cd"], ["e"], ["far too long"], ["", "", ""], ["f"]]
