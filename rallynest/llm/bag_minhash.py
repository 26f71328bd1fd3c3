"""Multiset signatures whose per-component collision probability equals the weighted Jaccard similarity.

Implements BagMinHash (Ertl, KDD 2018). Weights are counts, so the discrete weight levels are 1, 2, 3 and so on. Each
(token, level) pair has a Poisson process of rate 1, seeded only by that pair, and each of its points is assigned to one
signature component. A bag contains the levels up to each token's count, and each component stores the earliest point
from those levels. Two bags match in a component if and only if its earliest point in their union is also in their
intersection.

The processes are not simulated individually. Levels form binary trees, and the process for a range of levels is split
only while its first point is within the time horizon, so a token with a very large count adds little extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rallynest.llm.arrays import (
    GOLDEN_RATIO_64,
    Bags,
    expand_indices,
    mix64,
    offsets_to_row_indices,
)

UNSET = np.iinfo(np.uint64).max
# Arbitrary salts used to derive independent random draws from the state of one process.
COIN, LOWER, UPPER, MARK = mix64(np.arange(4, dtype=np.uint64))


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Return ``signature_size`` 32-bit components for each bag. All empty bags get the same signature.

    Points are sampled up to a time horizon by which all components are likely to be set. The horizon is doubled for
    bags that still have an unset component, so the result is the same as for unbounded processes.
    """
    rows = offsets_to_row_indices(bags.bounds)
    weights = np.bincount(rows, bags.counts, len(bags.bounds) - 1)
    horizon = signature_size * (np.log(signature_size) + 3) / np.maximum(weights, 1)
    # Each entry packs a point's time into the high 32 bits and its random id into the low 32 bits.
    earliest = np.full((len(weights), signature_size), UNSET, np.uint64)
    pending = weights > 0
    while pending.any():
        token_mask = pending[rows]
        levels = _find_active_levels(
            bags.tokens[token_mask], bags.counts[token_mask], rows[token_mask], horizon
        )
        for row, time, state in _generate_points(*levels, horizon):
            point_hash = mix64(state ^ MARK)
            component = ((point_hash >> 32) * np.uint64(signature_size) >> 32).view(
                np.int64
            )
            entry = (
                time.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | point_hash & 0xFFFFFFFF
            )
            np.minimum.at(earliest.ravel(), row * signature_size + component, entry)
        pending &= (earliest == UNSET).any(axis=1)
        horizon *= 2
    return earliest.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal-sized LSH bands and hash each band with its own seed."""
    keys = np.broadcast_to(
        mix64(np.arange(num_bands, dtype=np.uint64)), (len(signatures), num_bands)
    )
    for components in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys ^ components)
    return keys.view(np.int64)


def _find_active_levels(
    token: np.ndarray, count: np.ndarray, row: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the row, first arrival time and state of each level in a bag that has a point within the bag's horizon.

    The trees cover the levels (0, 1], (1, 2], (2, 4], (4, 8] and so on. When a range is split, a random half inherits
    its first point. The process is memoryless, so the other half samples a new waiting time from that point.
    """
    token_idx, tree_idx = expand_indices(1 + np.frexp(count - 1)[1])
    low = (1 << tree_idx) >> 1
    width = np.maximum(low, 1)
    count = count[token_idx]
    row = row[token_idx]
    state = mix64(mix64(token)[token_idx] + tree_idx.astype(np.uint64))
    time = _sample_exponential(state) / width
    levels = []
    while len(row):
        is_active = (time <= horizon[row]) & (low < count)
        leaves = np.flatnonzero(is_active & (width == 1))
        internal_nodes = np.flatnonzero(is_active & (width > 1))
        levels.append((row[leaves], time[leaves], state[leaves]))
        parent = np.tile(internal_nodes, 2)
        is_upper = np.repeat([False, True], len(internal_nodes))
        inherits_point = (mix64(state[parent] ^ COIN) >> 63) == is_upper
        width = width[parent] // 2
        count = count[parent]
        row = row[parent]
        low = low[parent] + width * is_upper
        state = mix64(state[parent] ^ np.where(is_upper, UPPER, LOWER))
        time = time[parent] + np.where(
            inherits_point, 0, _sample_exponential(state) / width
        )
    return [np.concatenate(column) for column in zip(*levels)]


def _generate_points(
    row: np.ndarray, time: np.ndarray, state: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple]:
    """Yield the row, time and state of each level's points within the horizon, doubling the sample size each round."""
    yield row, time, state
    num_draws = 1
    while len(row):
        states = mix64(
            state
            + np.arange(num_draws, 2 * num_draws, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        times = time + np.cumsum(_sample_exponential(states), axis=0)
        within_horizon = times <= horizon[row]
        point_idx = np.flatnonzero(within_horizon)
        yield np.tile(row, num_draws)[point_idx], times.ravel()[
            point_idx
        ], states.ravel()[point_idx]
        active_idx = np.flatnonzero(within_horizon[-1])
        row = row[active_idx]
        time = times[-1][active_idx]
        state = state[active_idx]
        num_draws = 2 * num_draws


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    """Convert random bits to an exponentially distributed waiting time with mean 1."""
    return -np.log(((state >> 12).view(np.int64) + 0.5) * 2.0**-52)
