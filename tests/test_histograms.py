"""Tests for the vectorized boosting routines against a row-by-row reference, using random bins."""

import numpy as np
import pytest

from rallynest.pricing import histograms

ROWS = 403


def make_random_level(widths, depth):
    """Return a random (bins, residuals) block and the split rules of a tree in which some nodes are leaves."""
    rng = np.random.default_rng(depth)
    bins = np.array(
        [rng.integers(width, size=ROWS) for width in widths],
        np.min_scalar_type(max(widths) - 1),
    )
    splits = np.zeros((1 << depth, 3), int)
    for node in np.flatnonzero(rng.random(len(splits)) < 0.9):
        feature = rng.integers(len(widths))
        start_bin = rng.integers(widths[feature])
        splits[node] = feature, start_bin, rng.integers(widths[feature] - start_bin)
    return (bins, rng.normal(size=(1, ROWS))), splits


def find_node(row, splits, depth):
    node = 1
    for _ in range(depth):
        feature, start_bin, num_bins = splits[node]
        node = 2 * node + int(start_bin <= row[feature] < start_bin + num_bins)
    return node


@pytest.mark.parametrize("depth", [0, 1, 4, 7, 9])
@pytest.mark.parametrize(
    "widths", [[32, 1, 7, 32, 48, 5], [16, 16], [256, 1, 3], [4, 70_000]]
)
def test_histograms_and_residuals_match_row_by_row_reference(widths, depth):
    (bins, residuals), splits = make_random_level(widths, depth)
    row_nodes = [find_node(row, splits, depth) for row in bins.T]
    target_nodes = sorted(set(row_nodes))[::-2]
    expected = np.zeros((2, len(target_nodes), sum(widths)))
    for row, node, residual in zip(bins.T, row_nodes, residuals[0]):
        if node in target_nodes:
            expected[
                :, target_nodes.index(node), row + np.cumsum([0, *widths[:-1]])
            ] += [[2], [2 * residual]]
    (actual,) = histograms.tally(
        [(bins, residuals)] * 2, {0: (splits, np.array(target_nodes))}, depth, widths
    )
    np.testing.assert_allclose(actual[0], expected, rtol=0, atol=1e-12)

    _, updated_residuals = histograms.subtract_trees(
        (bins, residuals), {0: (splits, depth, np.arange(2 << depth))}
    )
    np.testing.assert_array_equal(updated_residuals, residuals - row_nodes)


def test_single_row_scan_covers_multiple_features(monkeypatch):
    widths = [32] * 8
    scan_sizes = []
    bincount = np.bincount
    block, splits = make_random_level(widths, 0)
    monkeypatch.setattr(
        np, "bincount", lambda x, *args: scan_sizes.append(len(x)) or bincount(x, *args)
    )
    list(histograms.tally([block], {0: (splits, np.array([1]))}, 0, widths))
    assert 0 < sum(scan_sizes) <= len(widths) * ROWS


def test_root_row_counts_are_computed_once_for_all_models(monkeypatch):
    widths = [32, 32]
    scan_sizes = []
    bincount = np.bincount
    (bins, residuals), splits = make_random_level(widths, 0)
    residuals = residuals * np.arange(4)[:, None]
    monkeypatch.setattr(
        np, "bincount", lambda x, *args: scan_sizes.append(len(x)) or bincount(x, *args)
    )
    (actual,) = histograms.tally(
        [(bins, residuals)], dict.fromkeys(range(4), (splits, np.array([1]))), 0, widths
    )
    assert sum(scan_sizes) == (1 + 4) * ROWS
    for model_index, model_residuals in enumerate(residuals):
        expected = [
            bincount(bins[0], weights, 32) for weights in (None, model_residuals)
        ]
        np.testing.assert_allclose(
            actual[model_index][:, 0, :32], expected, rtol=0, atol=1e-12
        )
