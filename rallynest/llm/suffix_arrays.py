"""Build suffix and longest common prefix (LCP) arrays for a shard of bytes, and merge sorted runs across shards."""

from __future__ import annotations

import numpy as np

from rallynest.llm.arrays import mark_run_starts, sliding_uint64_view


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start of every suffix of ``data`` in sorted order (Larsson and Sadakane, "Faster suffix sorting").

    Suffixes are grouped by their first eight bytes and ranked by their group's start index. Each prefix-doubling
    round sorts only the groups that still have ties, by the rank of the suffix following the known common prefix.
    """
    size = len(data)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    unsorted = np.arange(size)
    suffixes = np.arange(size)
    keys = sliding_uint64_view(data)[:size].byteswap()
    depth = 8
    while len(unsorted):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = mark_run_starts(keys[sort_order])
        groups = np.maximum.accumulate(unsorted * is_group_start)
        suffix_array[unsorted], ranks[suffixes] = suffixes, groups
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        groups = groups[tied]
        # Suffixes that end before this depth sort ahead of the rest of their group, shortest first.
        next_starts = suffixes + depth
        keys = groups * 2 * size + np.where(
            next_starts < size,
            size + ranks.take(next_starts, mode="clip"),
            size - 1 - suffixes,
        )
        depth *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length in bytes with its predecessor in ``suffix_array`` (Kasai et al., CPM 2001).

    Kasai's algorithm visits suffixes in text order, using the previous LCP minus one as a lower bound. The bound is
    exact when a pair is just the previous pair advanced by one matching byte. Only the remaining pairs are compared,
    in one vectorised batch, and their lengths are then propagated in text order.
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.insert(suffix_array, 0, size)[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def merge_runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two record arrays, each sorted and unique on its ``window`` field, using binary search.

    Returns the deduplicated merged run, and the records from both inputs whose window occurs in both.
    """
    insert_at = np.searchsorted(left["window"], right["window"])
    is_duplicate = (
        left["window"][np.minimum(insert_at, len(left) - 1)] == right["window"]
    )
    return np.insert(
        left, insert_at[~is_duplicate], right[~is_duplicate]
    ), np.concatenate([left[insert_at[is_duplicate]], right[is_duplicate]])


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    blocks = sliding_uint64_view(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    depth = 0
    while len(active):
        diff_bits = blocks[left[active] + depth] ^ blocks[right[active] + depth]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        depth += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > depth)]
    return np.minimum(lengths, max_lengths)
