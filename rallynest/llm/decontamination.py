"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Benchmark items and documents are both normalised to their `Words`, with a single space on either side of each word.
The automaton holds every word n-gram of the items, so one scan of a document finds all matches, including overlaps.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    make_valid_utf8,
    octet_length,
    struct,
)

from rallynest.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    to_list_array,
    merge_spans,
    to_struct_array,
)
from rallynest.llm.documents import annotate, attach, text_key, unused_column_name
from rallynest.llm.words import CASE_FOLD_TABLE, SPACE, Words
from rallynest.sources.scratch import frees_scratch, materialize

CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, contaminated boolean, item_ids array<string>, "
    "hit_words array<struct<first: int, last: int>>, hit_spans array<struct<start: int, end: int>>"
)

# Maps each normalised n-gram to the ids of the benchmark items that contain it.
Patterns = dict[str, set[str | None]]


@frees_scratch
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document that are part of a ``window``-word n-gram shared with a benchmark item.

    ``benchmark`` has an ``item_id`` and the text ``columns``, such as a question and an answer. A text shorter than
    ``window`` words must match in full, and one with no words matches nothing. The added columns are:

    - ``n_words`` and ``n_hit``, the total and flagged word counts, and ``contaminated``, true if any word is flagged;
    - ``item_ids``, the distinct ids of the matched items, sorted as strings; an item with a null id only flags words;
    - ``hit_words``, the ranges of flagged words as word indices, and ``hit_spans``, the same ranges as code-point
      offsets in the original text, end exclusive.

    Null and empty texts have no words. All rows and columns are preserved, but result columns overwrite input columns
    of the same name. A benchmark whose n-grams fit in ``automaton_bytes`` takes one scan and no shuffle; the automaton
    needs roughly 40 times that much memory per task. A larger benchmark is split into batches of that size, which
    takes one scan per batch and gives the same result.
    """
    pattern_batches = _iter_pattern_batches(benchmark, columns, window, automaton_bytes)
    patterns, hit_dfs = next(pattern_batches), []
    for next_patterns in pattern_batches:
        matched_df = annotate(
            docs.select("text"), PatternScanner(patterns), CONTAMINATION_SCHEMA
        ).filter("contaminated")
        hit_dfs.append(
            materialize(
                matched_df.select(
                    text_key().alias("key"), "item_ids", "hit_words"
                ).distinct()
            )
        )
        patterns = next_patterns
    if not hit_dfs:
        return annotate(docs, PatternScanner(patterns), CONTAMINATION_SCHEMA)
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "hit_words")
    )
    hits_col = unused_column_name(docs)
    joined_df = attach(
        docs,
        text_key(),
        reduce(DataFrame.union, hit_dfs).groupBy("key").agg(*agg_exprs),
        hits_col,
    )
    return annotate(
        joined_df, PatternScanner(patterns), CONTAMINATION_SCHEMA, col(hits_col)
    ).drop(hits_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` flags with the given ``options``, leaving the rest unchanged."""
    annotated_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return annotated_df.filter(~col("contaminated")).select("row.*")


class PatternScanner:
    """Scans texts for a set of patterns. The automaton is built lazily inside the task."""

    def __init__(self, patterns: Patterns):
        self.patterns = list(patterns)
        self.items = [ids - {None} for ids in patterns.values()]
        self.sizes = np.array(
            [pattern.count(" ") - 1 for pattern in patterns], np.int64
        )
        self.automaton = None

    def __call__(self, texts: pa.Array, prior_hits: pa.Array | None = None) -> dict:
        """Compute the contamination columns for each text, merging in ``prior_hits`` from other scanners."""
        words = Words(texts)
        pattern_ids, last = self._matches(words)
        first = last - self.sizes[pattern_ids] + 1
        item_ids = [set() for _ in range(len(texts))]
        for row, pattern_id in set(
            zip(words.rows[last].tolist(), pattern_ids.tolist())
        ):
            item_ids[row] |= self.items[pattern_id]
        if prior_hits is not None:
            word_ranges = prior_hits.field("hit_words")
            row_offsets = words.bounds[list_parent_indices(word_ranges)]
            first = np.append(
                first, word_ranges.flatten().field("first").to_numpy() + row_offsets
            )
            last = np.append(
                last, word_ranges.flatten().field("last").to_numpy() + row_offsets
            )
            for ids, prior_ids in zip(
                item_ids, prior_hits.field("item_ids").to_pylist()
            ):
                ids.update(prior_ids or ())
        return {
            "item_ids": [sorted(ids) for ids in item_ids],
            **_describe_hits(words, first, last),
        }

    def _matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern id and last word index of every match that lies within a single text."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for pattern_id, pattern in enumerate(self.patterns):
                self.automaton.add_word(pattern, pattern_id)
            self.automaton.make_automaton()
        delimited = np.insert(words.folded, words.offsets, SPACE)
        is_word_byte = delimited != SPACE
        normalised = (
            delimited[is_word_byte | np.insert(is_word_byte[:-1], 0, True)]
            .tobytes()
            .decode("latin-1")
        )
        matches = np.fromiter(
            self.automaton.iter(normalised) if self.patterns else (),
            np.dtype((np.int64, 2)),
        )
        space_after_word = np.cumsum(words.ends - words.starts + 1)
        last = np.searchsorted(space_after_word, matches[:, 0])
        pattern = matches[:, 1]
        is_same_row = words.rows[last] == words.rows[last - self.sizes[pattern] + 1]
        return pattern[is_same_row], last[is_same_row]


def _describe_hits(words: Words, first: np.ndarray, last: np.ndarray) -> dict:
    """Merge the matched word ranges and map them back to offsets in the original texts."""
    # Shift each range by its row index so that ranges from adjacent texts are never merged.
    shift = words.rows[first]
    num_texts = len(words.bounds) - 1
    starts, ends = merge_spans(first + shift, last + shift + 1)
    rows = np.searchsorted(words.bounds + np.arange(num_texts + 1), starts, "right") - 1
    first, last = starts - rows, ends - rows - 1
    start, end = words.to_code_points(rows, words.starts[first], words.ends[last])
    offsets = sizes_to_offsets(np.bincount(rows, minlength=num_texts))
    hit_counts = np.bincount(rows, ends - starts, num_texts).astype(np.int64)
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": hit_counts,
        "contaminated": hit_counts > 0,
        "hit_words": to_list_array(
            to_struct_array(
                first=first - words.bounds[rows], last=last - words.bounds[rows]
            ),
            offsets,
        ),
        "hit_spans": to_list_array(to_struct_array(start=start, end=end), offsets),
    }


def _iter_pattern_batches(
    benchmark: DataFrame, columns: Sequence[str], window: int, max_bytes: int
) -> Iterator[Patterns]:
    """Yield all item n-grams in one or more size-limited batches, fetching one partition to the driver at a time."""
    texts = explode(array(*map(make_valid_utf8, columns))).alias("text")
    items_df = (
        benchmark.select(col("item_id").cast("string"), texts)
        .filter(col("text") != "")
        .distinct()
    )
    num_partitions = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / max_bytes
    )
    patterns, batch_bytes = defaultdict(set), 0
    for item_id, text in items_df.repartition(
        num_partitions, "item_id", "text"
    ).toLocalIterator():
        words = text.encode().translate(CASE_FOLD_TABLE).split()
        for start in range(max(len(words) - window + 1, bool(words))):
            pattern = b" ".join([b"", *words[start : start + window], b""]).decode(
                "latin-1"
            )
            if patterns and batch_bytes + len(pattern) > max_bytes:
                yield patterns
                patterns, batch_bytes = defaultdict(set), 0
            patterns[pattern].add(item_id)
            batch_bytes += len(pattern)
    yield patterns
