"""Test that batched forest traversal bounds memory usage and matches row-by-row traversal."""

import tracemalloc

import numpy as np
import pytest

from tarnwatch.models.paths import Trees

N_FEATURES = 18


def make_full_forest(n_trees: int, depth: int) -> Trees:
    """Build a forest of complete binary trees with random splits and values."""
    rng = np.random.default_rng(1)
    tree_size = 2 ** (depth + 1) - 1
    nodes = np.arange(n_trees * tree_size, dtype=np.int32)
    offsets = nodes % tree_size
    left, right = (
        np.where(offsets < tree_size // 2, nodes + offsets + i, nodes) for i in (1, 2)
    )
    feature = rng.integers(N_FEATURES, size=len(nodes), dtype=np.int32)
    threshold, value, cover = rng.random((3, len(nodes)))
    return Trees(
        nodes[::tree_size],
        np.ones(n_trees),
        feature,
        threshold,
        left,
        right,
        value,
        cover,
    )


def test_disagreement_bounds_peak_memory_and_matches_row_by_row_traversal():
    trees = make_full_forest(50, 10)
    rows = np.random.default_rng(2).random((5000, N_FEATURES))

    def predict_row(row: np.ndarray, node: int) -> float:
        while trees.left[node] != node:
            goes_left = row[trees.feature[node]] <= trees.threshold[node]
            node = trees.left[node] if goes_left else trees.right[node]
        return trees.value[node]

    tracemalloc.start()
    actual = trees.disagreement(rows)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 24 * len(rows) * len(trees.roots)
    for i in (0, 1023, 1024, 4999):
        predictions = [predict_row(rows[i], root) for root in trees.roots]
        assert actual[i] == pytest.approx(
            [agg(predictions) for agg in (np.mean, np.var, min, max)]
        )
