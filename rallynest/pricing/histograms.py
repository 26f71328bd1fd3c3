"""NumPy routines for histogram-based gradient boosting, run by each task on its blocks of training rows.

A block is a pair of arrays with one column per training row: the bin of each feature, and the residual of each fit.
The module imports nothing from rallynest and is pickled by value, so executors need only NumPy and Arrow.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = tuple[np.ndarray, np.ndarray]
BoostingRound = Mapping[int, tuple[np.ndarray, int, np.ndarray]]
ROWS_PER_BLOCK = 50_000
# A joint histogram over several features is only faster if it fits in the CPU cache.
MAX_JOINT_CELLS = 1 << 15
MAX_JOINT_CELLS_PER_NODE = 1 << 12


def bin_rows(
    batches: Iterable[pa.RecordBatch],
    borders: Sequence[np.ndarray],
    sizes: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Bin scaled numeric features and label slots, and serialize them with ``log_price`` as one ``block`` per batch.

    Numeric features use ``borders`` as bin edges. A categorical feature's bin is its label code, or the feature's
    cardinality if the label has no slot.
    """
    slot_offsets = np.cumsum([len(borders), *sizes])
    bin_dtype = np.min_scalar_type(max(*map(len, borders), *sizes))
    for batch in batches:
        *feature_cols, targets = (column.to_numpy() for column in batch.columns)
        bins = [
            np.searchsorted(thresholds, values)
            for thresholds, values in zip(borders, feature_cols)
        ]
        for slots, offset, size in zip(
            feature_cols[len(borders) :], slot_offsets, sizes
        ):
            bins.append(np.where(slots < 0, size, slots - offset))
        yield pa.record_batch(
            {"block": [pickle.dumps((np.array(bins, bin_dtype), targets))]}
        )


def open_blocks(packed: Iterable[Sequence[bytes]], fits: int) -> Iterator[Block]:
    """Deserialize and concatenate `bin_rows` output into blocks, initializing each fit's residuals to the log price."""
    bins, targets = [], []

    def build_block() -> Block:
        return np.hstack(bins), np.tile(np.hstack(targets), (fits, 1))

    for (payload,) in packed:
        for buffer, chunk in zip((bins, targets), pickle.loads(payload)):
            buffer.append(chunk)
        if sum(map(len, targets)) >= ROWS_PER_BLOCK:
            yield build_block()
            bins, targets = [], []
    if targets:
        yield build_block()


def tally(
    blocks: Iterable[Block],
    levels: Mapping[int, tuple[np.ndarray, np.ndarray]],
    depth: int,
    widths: Sequence[int],
) -> Iterator[dict[int, np.ndarray]]:
    """Count rows and sum residuals by node and bin. ``levels`` maps each fit to its split rules and requested nodes.

    Features are bundled into joint histograms so that one update per row covers several; the per-feature histograms
    are the marginals. Each cell is a complex number (real: count, imaginary: sum), so one addition updates both.
    """
    max_nodes = max(len(nodes) for _, nodes in levels.values())
    bundles = _bundle_features(
        widths, min(MAX_JOINT_CELLS_PER_NODE, MAX_JOINT_CELLS // max_nodes)
    )
    shapes = [[widths[feature] for feature in bundle] for bundle in bundles]
    joint_hists = {
        fit: [np.zeros((len(nodes), *shape), complex) for shape in shapes]
        for fit, (_, nodes) in levels.items()
    }
    for bins, residuals in blocks:
        bundle_bins = [
            _joint_bins(bins[bundle], shape) for bundle, shape in zip(bundles, shapes)
        ]
        split_cache = {}
        if not depth:
            _update_root_histograms(joint_hists, bundle_bins, residuals)
            continue
        for fit, (rules, nodes) in levels.items():
            row_indices, node_positions = _select_node_rows(
                nodes, *_assign_rows_to_nodes(bins, rules, depth, split_cache)
            )
            increments = np.ones(len(row_indices), complex)
            increments.imag = residuals[fit].take(row_indices)
            for joint_bins, hist in zip(bundle_bins, joint_hists[fit]):
                offsets = node_positions * np.min_scalar_type(hist.size).type(
                    hist[0].size
                )
                np.add.at(
                    hist.reshape(-1),
                    (offsets + joint_bins.take(row_indices)).astype(np.intp),
                    increments,
                )
    yield {
        fit: _marginal_histograms(hists, bundles) for fit, hists in joint_hists.items()
    }


def add_tallies(
    some: Mapping[int, np.ndarray], others: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Merge two `tally` results by summing each fit's histograms."""
    return {fit: hist + others[fit] for fit, hist in some.items()}


def subtract_trees(block: Block, trees: BoostingRound) -> Block:
    """Subtract each new tree's predictions from its fit's residuals. Trees are (rules, depth, weighted predictions)."""
    bins = block[0]
    residuals = block[1].copy()
    split_cache = {}
    for fit, (rules, depth, predictions) in trees.items():
        residuals[fit] -= predictions.take(
            _assign_rows_to_nodes(bins, rules, depth, split_cache)[0]
        )
    return bins, residuals


def squared_errors(block: Block, rounds: Sequence[BoostingRound]) -> np.ndarray:
    """Return each fit's row count, followed by its sum of squared residuals after each boosting round."""
    totals = [np.full(len(block[1]), block[1].shape[1])]
    for trees in rounds:
        block = subtract_trees(block, trees)
        totals.append(np.einsum("ij,ij->i", block[1], block[1]))
    return np.stack(totals, axis=1)


def _update_root_histograms(
    joint_hists: Mapping[int, Sequence[np.ndarray]],
    bundle_bins: Sequence[np.ndarray],
    residuals: np.ndarray,
) -> None:
    """Add a block to each fit's joint root histograms. All roots have the same rows, so counts are computed once."""
    for bundle_idx, joint_bins in enumerate(bundle_bins):
        cell_indices = joint_bins.astype(np.intp)
        counts = np.bincount(cell_indices)
        for fit, hists in joint_hists.items():
            hists[bundle_idx].reshape(-1)[: len(counts)] += counts + 1j * np.bincount(
                cell_indices, residuals[fit]
            )


def _bundle_features(widths: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group features, in descending order of bin count, into bundles of at most ``max_cells`` bin combinations."""
    bundles = []
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for bundle in bundles:
            if (
                math.prod(widths[member] for member in bundle) * widths[feature]
                <= max_cells
            ):
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles


def _joint_bins(bins: np.ndarray, widths: Sequence[int]) -> np.ndarray:
    """Encode each row's combination of bins as a flat index."""
    flat_indices = bins[0].astype(
        np.promote_types(bins.dtype, np.min_scalar_type(math.prod(widths)))
    )
    for feature_bins, width in zip(bins[1:], widths[1:]):
        flat_indices *= width
        flat_indices += feature_bins
    return flat_indices


def _marginal_histograms(
    joint_hists: Sequence[np.ndarray], bundles: Sequence[Sequence[int]]
) -> np.ndarray:
    """Marginalize joint histograms into per-feature histograms and concatenate them in feature order."""
    feature_hists = {}
    for hist, bundle in zip(joint_hists, bundles):
        for feature in bundle:
            feature_hists[feature] = hist.reshape(*hist.shape[:2], -1).sum(axis=2)
            hist = hist.sum(axis=1)
    marginals = np.concatenate(
        [feature_hists[feature] for feature in sorted(feature_hists)], axis=1
    )
    return np.stack([marginals.real, marginals.imag])


def _assign_rows_to_nodes(
    bins: np.ndarray,
    rules: np.ndarray,
    depth: int,
    split_cache: dict[tuple, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's node ID at ``depth``, and a bitset of the rows in each node at that depth.

    The root is 1, and node n has children 2n and 2n + 1. A split rule is a feature with the start and length of the
    bin range that goes right. Below a leaf, all rows go left. ``split_cache`` stores the rows that each rule sends
    right, so a rule is evaluated on these ``bins`` only once across all nodes and trees.
    """
    row_count, rules = bins.shape[1], list(map(tuple, rules.tolist()))
    for feature, start, length in set(rules[1 : 1 << depth]) - split_cache.keys():
        # Bins are unsigned, so values below start wrap around to a large number and fail the range check.
        split_cache[feature, start, length] = np.packbits(
            bins[feature] - start < length
        )
    node_ids = np.ones(row_count, np.min_scalar_type((2 << depth) - 1))
    node_bitsets = np.packbits(np.ones(row_count, bool))[None]
    for level in range(depth):
        right_bitsets = node_bitsets & np.array(
            [split_cache[rule] for rule in rules[1 << level : 2 << level]]
        )
        node_bitsets = np.concatenate(
            [node_bitsets ^ right_bitsets, right_bitsets], axis=1
        ).reshape(2 << level, -1)
        node_ids += node_ids
        node_ids += _in_any_bitset(right_bitsets, row_count).view(np.uint8)
    return node_ids, node_bitsets


def _select_node_rows(
    nodes: np.ndarray, node_ids: np.ndarray, node_bitsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the rows in ``nodes`` from `_assign_rows_to_nodes` output, with each row's node position in ``nodes``."""
    row_indices = np.flatnonzero(
        _in_any_bitset(node_bitsets[nodes - len(node_bitsets)], len(node_ids))
    )
    node_positions = np.zeros(2 * len(node_bitsets), node_ids.dtype)
    node_positions[nodes] = np.arange(len(nodes))
    return row_indices, (
        node_positions.take(node_ids.take(row_indices))
        if len(nodes) > 1
        else node_positions[:1]
    )


def _in_any_bitset(bitsets: np.ndarray, row_count: int) -> np.ndarray:
    """Return a boolean mask of the rows present in any of the bitsets."""
    return np.unpackbits(np.bitwise_or.reduce(bitsets), count=row_count).view(bool)
