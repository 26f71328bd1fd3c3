"""NumPy and Arrow helpers for vectorised text processing inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Bags(NamedTuple):
    """One multiset per row: ``tokens[bounds[i]:bounds[i + 1]]`` are row i's sorted tokens, aligned with ``counts``."""

    tokens: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> Bags:
        """Build the multisets by counting the occurrences of each value in each row."""
        values = values.copy()
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_run_start = mark_run_starts(values)
        is_run_start[offsets[offsets < len(values)]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            values[run_starts],
            np.diff(run_starts, append=len(values)),
            np.searchsorted(run_starts, offsets),
        )


def iter_bounded_slices(
    texts: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = 10_000
) -> Iterator[slice]:
    """Yield row slices of texts or text lists, capped in size to limit memory. An oversized row gets its own slice."""
    offsets, start = _byte_offsets(texts), 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + most_rows)
        yield slice(start, end)
        start = end


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    if pa.types.is_list(texts.type):
        return _byte_offsets(texts.flatten())[
            sizes_to_offsets(texts.value_lengths().to_numpy())
        ]
    return sizes_to_offsets(pc.binary_length(texts).to_numpy())


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of non-null strings or binaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_parent_indices(values: pa.ListArray) -> np.ndarray:
    """Return the row index of every value in ``values.flatten()``. Null lists are treated as empty."""
    return offsets_to_row_indices(
        sizes_to_offsets(values.value_lengths().fill_null(0).to_numpy())
    )


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair (i, j) with ``0 <= j < sizes[i]`` as two parallel arrays."""
    offsets = sizes_to_offsets(sizes)
    rows = offsets_to_row_indices(offsets)
    return rows, np.arange(len(rows)) - offsets[rows]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded little-endian uint64 view at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span to 64 bits, eight bytes at a time."""
    blocks = sliding_uint64_view(data)
    sizes = ends - starts
    hashes = mix64(
        (blocks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(sizes > 8)
    span_idx, block_idx = expand_indices((sizes[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    byte_offset = 8 * (block_idx + 1)
    tail_blocks = (
        blocks[starts[span_idx] + byte_offset]
        & LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - byte_offset, 8)]
    )
    np.add.at(
        hashes, span_idx, mix64(mix64(tail_blocks) + byte_offset.astype(np.uint64))
    )
    return hashes
