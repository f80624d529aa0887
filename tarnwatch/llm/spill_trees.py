"""A forest of random-projection spill trees, where vectors near a split go to both children.

The hyperplanes are derived from a seed, so trees are never stored and any task can route any vector.
A leaf id encodes the vector dimension, the tree index, and one bit per split on the leaf's path. A
branch is a subtree spanning the lowest levels; its id is its leaves' id without those levels' bits.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tarnwatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    prefix_sums,
    to_struct_array,
    normalize_by_dimension,
)

# The leaves of a branch must fit in a 64-bit bitmask.
MAX_BRANCH_LEVELS = 6

_MIN_TREES = 8
_DEPTHS = range(2, 33)
_N_PLANES = 512

# Spill margin, as a fraction of the distance between two vectors at the similarity threshold.
_SPILL_FACTOR = 0.25

# Dot products of multiples of this step are exact, so all tasks assign a vector to the same leaves.
_QUANTIZATION_STEP = 2.0**-20


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


@lru_cache(maxsize=4)
def _random_hyperplanes(seed: int, length: int) -> np.ndarray:
    return _quantize(
        np.random.default_rng([seed, length]).standard_normal((length, _N_PLANES))
    )


@dataclass(frozen=True)
class SpillForest:
    """Spill forest parameters; ``margin`` is the spill threshold on a Gaussian random projection."""

    n_trees: int
    depth: int
    margin: float
    seed: int

    def descend(
        self, embeddings: pa.ListArray, trees: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector index and leaf id for every leaf reached in ``trees``, sorted by vector."""
        index_chunks = [np.empty(0, int)]
        leaf_chunks = [np.empty(0, np.uint64)]
        for rows, unit_vectors in normalize_by_dimension(embeddings):
            length = unit_vectors.shape[1]
            projections = _quantize(unit_vectors) @ _random_hyperplanes(
                self.seed, length
            )
            row = np.repeat(np.arange(len(rows)), len(trees))
            node = np.tile(
                np.array(trees, np.uint64) + length * self.n_trees, len(rows)
            )
            for level in range(self.depth):
                projection = projections[
                    row, mix64(node + mix64(GOLDEN_GAMMA + level)) % _N_PLANES
                ]
                child_mask = np.column_stack(
                    [projection <= self.margin, projection >= -self.margin]
                )
                parent_idx, child_bit = np.nonzero(child_mask)
                row = row[parent_idx]
                node = 2 * node[parent_idx] + child_bit.astype(np.uint64)
            index_chunks.append(rows[row])
            leaf_chunks.append(node)
        vector_idx = np.concatenate(index_chunks)
        order = np.argsort(vector_idx, kind="stable")
        return vector_idx[order], np.concatenate(leaf_chunks).view(np.int64)[order]

    def leaves(self, embeddings: pa.ListArray) -> pa.ListArray:
        """Return each vector's leaf ids in all trees. Vectors of different dimensions share no leaf."""
        vector_idx, leaf_ids = self.descend(embeddings, range(self.n_trees))
        return _group_by_owner(vector_idx, leaf_ids, len(embeddings))

    def branches(
        self, embeddings: pa.ListArray, trees: range, levels: int
    ) -> pa.ListArray:
        """Return, per vector, each ``branch`` of height ``levels`` and a bitmask of leaves ``reached``."""
        vector_idx, leaf_ids = self.descend(embeddings, trees)
        branch_ids, leaf_bits = np.divmod(leaf_ids, 2**levels)
        starts = np.flatnonzero(
            np.diff(vector_idx, prepend=-1) | np.diff(branch_ids, prepend=-1)
        )
        assignments = to_struct_array(
            branch=branch_ids[starts],
            reached=np.bitwise_or.reduceat(1 << leaf_bits, starts),
        )
        return _group_by_owner(vector_idx[starts], assignments, len(embeddings))

    def met_before(self, embeddings: pa.ListArray, leaf_id: int) -> np.ndarray:
        """Return a boolean matrix of the vector pairs in a leaf that also share a leaf with a lower id."""
        tree = (leaf_id >> self.depth) % self.n_trees
        vector_idx, leaf_ids = self.descend(embeddings, range(tree + 1))
        earlier_leaves, column_idx = np.unique(
            leaf_ids[leaf_ids < leaf_id], return_inverse=True
        )
        membership = np.zeros((len(embeddings), len(earlier_leaves)), np.float32)
        membership[vector_idx[leaf_ids < leaf_id], column_idx] = 1
        return membership @ membership.T > 0


def _group_by_owner(
    vector_idx: np.ndarray, values: np.ndarray | pa.Array, n_vectors: int
) -> pa.ListArray:
    return to_list_array(
        prefix_sums(np.bincount(vector_idx, minlength=n_vectors)), values
    )


def plan_forest(
    sample: pa.ListArray,
    n_rows: int,
    min_cosine: float,
    recall: float,
    leaf_rows: int,
    seed: int,
) -> SpillForest:
    """Choose the depth, tree count and spill margin of a forest.

    The depth is set so that a vector shares a leaf with about ``leaf_rows`` dissimilar vectors. The
    tree count is set so that a pair at exactly ``min_cosine`` collides with probability ``recall``,
    regardless of data size and distribution. More similar pairs are more likely to collide.
    """
    cosines = np.concatenate(
        [[], *((u @ u.T).ravel() for _, u in normalize_by_dimension(sample))]
    )
    collision_probs = (
        1 - np.arccos(np.maximum(cosines[cosines < min_cosine], -1)) / np.pi
    )
    collision_budget = leaf_rows * len(sample) ** 2
    depth = next(
        (d for d in _DEPTHS if n_rows * (collision_probs**d).sum() <= collision_budget),
        _DEPTHS[-1],
    )

    # A split separates two vectors if half their projected distance exceeds the margin plus their
    # midpoint's distance from the hyperplane.
    half_distance = math.sqrt((1 - min_cosine) / 2)
    midpoint_norm = math.sqrt((1 + min_cosine) / 2)
    margin = _SPILL_FACTOR * 2 * half_distance
    angles = np.linspace(0, np.pi / 2, 10_000)
    clearance = np.maximum(
        half_distance * np.cos(angles) - midpoint_norm * np.sin(angles), 1e-30
    )
    separation_prob = np.exp(-0.5 * (margin / clearance) ** 2).mean()
    required_trees = math.log1p(-recall) / math.log1p(-((1 - separation_prob) ** depth))
    return SpillForest(max(_MIN_TREES, math.ceil(required_trees)), depth, margin, seed)
