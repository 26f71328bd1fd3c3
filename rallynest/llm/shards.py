"""Executor-side steps for finding duplicate windows: split texts into passages, search each shard, and merge shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rallynest.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    iter_bounded_slices,
    sizes_to_offsets,
    mark_run_starts,
    sliding_uint64_view,
    expand_indices,
    flatten_bytes,
    hash_spans,
    list_parent_indices,
    merge_spans,
    mix64,
    offsets_to_row_indices,
)
from rallynest.llm.documents import KEY_BYTES
from rallynest.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array

LOCATIONS_SCHEMA = "key binary, start int, length int, anchor bigint, sightings int"
PASSAGES_SCHEMA = (
    "key binary, start int, copies bigint, anchor bigint, shards bigint, bytes binary"
)
SPANS_SCHEMA = "key binary, start int, end int"
# Each row is either a repeated span of a text, or a sorted run of windows to merge within its cell (hash bucket).
SHARD_RESULTS_SCHEMA = f"{SPANS_SCHEMA}, cell bigint, run binary"

MIN_WINDOW_BYTES = 8
BLOCK_BYTES = 1 << 16
MAX_WINDOWS_PER_PASSAGE = 1024
CELLS_PER_SHARD = 4


def locate_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Locate the passages in ``key, bytes`` rows. A passage is a run of consecutive windows with the same anchor.

    ``sightings`` is the number of distinct positions at which the passage's windows selected that anchor. A text
    shorter than one window yields a single row with ``sightings`` set to 0.
    """
    for batch in batches:
        for rows in iter_bounded_slices(batch["bytes"], BLOCK_BYTES):
            data, offsets = flatten_bytes(batch["bytes"][rows])
            short_rows = np.flatnonzero(np.diff(offsets) < window)
            locations = [(short_rows, *[np.zeros_like(short_rows)] * 4)]
            for block_start in range(0, len(data) - window + 1, BLOCK_BYTES):
                locations.append(
                    _passages_in_block(
                        data[block_start : block_start + BLOCK_BYTES + window - 1],
                        offsets - block_start,
                        window,
                    )
                )
            row, start, length, anchor, occurrences = map(
                np.concatenate, zip(*locations)
            )
            start, length, occurrences = (
                values.astype(np.int32) for values in (start, length, occurrences)
            )
            key = batch["key"][rows].take(row)
            yield pa.record_batch(
                dict(
                    key=key,
                    start=start,
                    length=length,
                    anchor=anchor,
                    sightings=occurrences,
                )
            )


def cut_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``key, copies, bytes, passages`` rows into one row per passage, with its slice of the text's bytes."""
    for batch in batches:
        for rows in iter_bounded_slices(batch["bytes"]):
            texts = batch[rows]
            data, offsets = flatten_bytes(texts["bytes"])
            row = list_parent_indices(texts["passages"])
            start, length, anchor, shard_counts = texts["passages"].flatten().flatten()
            buffer, positions = (
                data.tobytes(),
                (offsets[row] + start.to_numpy()).tolist(),
            )
            passage_bytes = [
                buffer[pos : pos + size]
                for pos, size in zip(positions, length.to_numpy().tolist())
            ]
            columns = dict(
                key=texts["key"].take(row),
                start=start,
                copies=texts["copies"].take(row),
            )
            yield pa.record_batch(
                dict(
                    columns,
                    anchor=anchor,
                    shards=shard_counts,
                    bytes=pa.array(passage_bytes, pa.binary()),
                )
            )


def search_shards(
    batches: Iterable[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Search passages sorted by ``group`` for duplicate windows, one shard at a time. Groups are never split."""
    for passages in _rebatch_by_group(batches, shard_bytes):
        shard = Shard(passages, window)
        yield from pa.concat_tables(
            [shard.repeated_spans(), shard.runs()], promote_options="default"
        ).to_batches()


def merge_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge ``cell, run`` rows, sorted by cell, and yield the spans of windows that occur in more than one run."""
    buffer, n_buffered = [], 0
    for duplicates in _find_shared_windows(batches, _record_type(window)):
        buffer.append(duplicates)
        n_buffered += len(duplicates)
        if n_buffered >= BLOCK_BYTES:
            yield _window_spans(np.concatenate(buffer), window)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _window_spans(np.concatenate(buffer), window)


class Shard:
    """A suffix array over a batch of passages, filtered to suffixes that start with a complete window.

    Identical passages are stored once. Suffixes with the same ``interval`` id start with the same window.
    """

    def __init__(self, passages: pa.RecordBatch, window: int):
        self.passages, self.window = passages, window
        encoded = passages["bytes"].dictionary_encode()
        self.content = encoded.indices.to_numpy()
        self.data, self.offsets = flatten_bytes(encoded.dictionary)
        suffix_array = build_suffix_array(self.data)
        interval = np.cumsum(build_lcp_array(self.data, suffix_array) < window)
        content_ids = offsets_to_row_indices(self.offsets)[suffix_array]
        in_bounds = np.flatnonzero(
            suffix_array + window <= self.offsets[1:][content_ids]
        )
        self.order = suffix_array[in_bounds]
        self.interval = interval[in_bounds]
        self.home = content_ids[in_bounds]

    def repeated_spans(self) -> pa.Table:
        """Return the text spans covered by windows that occur more than once in this shard."""
        copies = np.bincount(self.content, self.passages["copies"].to_numpy())
        repeated_positions = self.order[
            np.bincount(self.interval, copies[self.home])[self.interval] > 1
        ]
        starts, ends = merge_spans(repeated_positions, repeated_positions + 1)
        span_offsets = np.searchsorted(starts, self.offsets)
        row, index_in_row = expand_indices(np.diff(span_offsets)[self.content])
        span = span_offsets[self.content[row]] + index_in_row
        shift = self.passages["start"].to_numpy()[row] - self.offsets[self.content[row]]
        start = starts[span] + shift
        end = ends[span] + shift + self.window - 1
        return pa.table(
            dict(
                key=self.passages["key"].take(row),
                start=np.int32(start),
                end=np.int32(end),
            )
        )

    def runs(self) -> pa.Table:
        """Hash-partition the distinct windows of anchors that span multiple shards into one sorted run per cell."""
        first_row_by_content = np.unique(self.content, return_index=True)[1]
        shard_counts = self.passages["shards"].to_numpy()
        needs_merge = (
            mark_run_starts(self.interval)
            & (shard_counts[first_row_by_content] > 1)[self.home]
        )
        position = self.order[needs_merge]
        row = first_row_by_content[self.home[needs_merge]]
        bucket = hash_spans(self.data, position, position + self.window) % np.uint64(
            CELLS_PER_SHARD * shard_counts[row]
        )
        cell = self.passages["anchor"].to_numpy()[row] ^ mix64(bucket).view(np.int64)
        cell_order = np.argsort(cell, kind="stable")
        position = position[cell_order]
        row = row[cell_order]
        cell = cell[cell_order]

        records = np.empty(len(row), _record_type(self.window))
        records["window"] = sliding_window_view(self.data, self.window)[position].view(
            f"S{self.window}"
        )[:, 0]
        records["key"] = flatten_bytes(self.passages["key"])[0].view(f"V{KEY_BYTES}")[
            row
        ]
        records["start"] = (
            self.passages["start"].to_numpy()[row]
            + position
            - self.offsets[self.content[row]]
        )
        run_starts = np.flatnonzero(mark_run_starts(cell))
        return pa.table(
            dict(
                cell=cell[run_starts],
                run=to_binary_array(records, np.append(run_starts, len(row))).cast(
                    pa.binary()
                ),
            )
        )


def _passages_in_block(
    block: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, length, anchor and anchor occurrence count of each passage that starts in a byte block."""
    hashes, anchor_positions = _find_anchors(block, window)
    # Group windows into segments by text, anchor position, and whether they fit within the text.
    is_start = mark_run_starts(anchor_positions)
    boundaries = np.concatenate([offsets, offsets - window + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    segment_starts = np.flatnonzero(is_start)
    sizes = np.diff(segment_starts, append=len(is_start))
    row = np.searchsorted(offsets, segment_starts, "right") - 1
    in_bounds = segment_starts + window <= offsets[row + 1]
    segment_starts = segment_starts[in_bounds]
    sizes = sizes[in_bounds]
    row = row[in_bounds]
    anchor = hashes[anchor_positions[segment_starts]].view(np.int64)
    # Periodic text repeats the same anchor, so merge consecutive segments that share one, up to a bounded length.
    is_start = mark_run_starts(anchor) | mark_run_starts(row)
    is_start |= mark_run_starts(
        (segment_starts - np.maximum.accumulate(segment_starts * is_start))
        // MAX_WINDOWS_PER_PASSAGE
    )
    first_segments = np.flatnonzero(is_start)
    n_windows = np.diff(
        sizes_to_offsets(sizes)[np.append(first_segments, len(is_start))]
    )
    start = segment_starts[first_segments] - offsets[row[first_segments]]
    return (
        row[first_segments],
        start,
        n_windows + window - 1,
        anchor[first_segments],
        np.diff(first_segments, append=len(is_start)),
    )


def _find_anchors(block: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all half-window substrings, and the position of each window's leftmost minimum hash."""
    anchor_length = max(MIN_WINDOW_BYTES, window // 2)
    hashes = mix64(sliding_uint64_view(block)[: len(block) - 7])
    for step in _doubling_steps(8, anchor_length):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * GOLDEN_RATIO_64 + hashes[
            step:
        ]
    # Pack each position into the low bits of its hash, so that a single minimum gives both hash and position.
    position_mask = np.uint64((1 << (BLOCK_BYTES + window).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - anchor_length + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    return hashes, (minima & position_mask).view(np.int64)


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted passages into shards that end at the first ``group`` boundary after reaching ``shard_bytes``."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = np.flatnonzero(mark_run_starts(rows["group"].to_numpy()))
        byte_offsets = sizes_to_offsets(pc.binary_length(rows["bytes"]).to_numpy())[
            group_starts
        ]
        start = 0
        while (
            end := np.searchsorted(byte_offsets, byte_offsets[start] + shard_bytes)
        ) < len(group_starts):
            yield rows[group_starts[start] : group_starts[end]]
            start = end
        remainder = rows[group_starts[start] :]
    if remainder is not None:
        yield remainder


def _find_shared_windows(
    batches: Iterable[pa.RecordBatch], record_type: np.dtype
) -> Iterator[np.ndarray]:
    """Merge each cell's runs and yield duplicates. Similar-sized runs merge first, so a window is copied O(log n) times."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["cell"].to_numpy().tolist(), batch["run"])
    )
    for _, runs in groupby(rows, itemgetter(0)):
        stack = []
        for _, run in runs:
            stack.append(np.frombuffer(run.as_py(), record_type))
            yield from _merge_run_stack(stack, whole=False)
        yield from _merge_run_stack(stack, whole=True)


def _merge_run_stack(stack: list[np.ndarray], whole: bool) -> Iterator[np.ndarray]:
    while len(stack) > 1 and (whole or len(stack[-2]) <= 2 * len(stack[-1])):
        merged, duplicates = merge_runs(stack.pop(-2), stack.pop())
        stack.append(merged)
        if len(duplicates):
            yield duplicates


def _record_type(window: int) -> np.dtype:
    return np.dtype(
        [("window", f"S{window}"), ("key", f"V{KEY_BYTES}"), ("start", "<i4")]
    )


def _window_spans(records: np.ndarray, window: int) -> pa.RecordBatch:
    key = to_binary_array(records["key"].copy(), np.arange(len(records) + 1)).cast(
        pa.binary()
    )
    start = records["start"].copy()
    return pa.record_batch(dict(key=key, start=start, end=start + np.int32(window)))
