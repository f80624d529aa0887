"""Minimal perfect hashing of 64-bit keys, with Spark tree aggregation of dense per-slot counts.

The hash is a cascade of bitmaps (Limasset, Rizk, Chikhi and Peterlongo, 2017). Each key sets a bit
in the first bitmap where it has no collision, and its slot is the number of preceding set bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnwatch.llm.arrays import (
    GOLDEN_GAMMA,
    UINT64_MASK,
    to_list_array,
    mix64,
    prefix_sums,
)
from tarnwatch.operators.columns import with_columns

# Maximum number of count vectors merged at each node of the aggregation tree.
FAN_IN = 16

_BITS_PER_KEY = 2
_COUNT_VECTOR_SCHEMA = "branch int, counts array<bigint>"


class PerfectHash:
    """Map n distinct keys to slots 0 to n - 1. ``keys`` stores the key for each slot."""

    def __init__(self, keys: np.ndarray):
        unique_keys = np.unique(np.asarray(keys, np.int64))
        bitmaps, pending = [], unique_keys
        while len(pending):
            size = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(pending, len(bitmaps), size)
            bitmaps.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~bitmaps[-1][positions]]
        self._sizes = [len(bitmap) for bitmap in bitmaps]
        all_bits = np.concatenate([np.zeros(0, bool), *bitmaps])
        self._words = np.packbits(all_bits, bitorder="little").view("<u8")
        self._set_before = prefix_sums(np.bitwise_count(self._words))
        self.keys = np.empty_like(unique_keys)
        self.keys[self._unverified_slots(unique_keys)] = unique_keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or -1 for unknown keys."""
        slots = self._unverified_slots(keys)
        return np.where(np.append(self.keys, 0)[slots] == keys, slots, -1)

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self._sizes):
            word, bit = np.divmod(
                offset + _bit_positions(keys[pending], level, size), 64
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._set_before[word] + np.bitwise_count(prefix_bits)
            )[is_set] - 1
            pending, offset = pending[~is_set], offset + size
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = (level + 1) * GOLDEN_GAMMA & UINT64_MASK
    return (mix64(keys.astype(np.uint64) + salt) % size).astype(np.int64)


def sum_by_slot(key_counts: DataFrame, perfect_hash: PerfectHash) -> np.ndarray:
    """Sum ``n`` by the slot of ``key`` over the materialized rows, ignoring unknown keys.

    Each task builds one dense count vector. The vectors are merged by tree aggregation, so no
    reducer or driver has to merge more than :data:`FAN_IN` at once, regardless of key skew.
    """

    def to_vector_table(
        branch: pa.Array | pa.ChunkedArray, counts: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {"branch": branch[:1], "counts": to_list_array([0, len(counts)], counts)}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(perfect_hash) + 1, np.int64)
        branch = None
        for batch in filter(len, batches):
            np.add.at(
                counts,
                perfect_hash.slots(batch["key"].to_numpy()),
                batch["n"].to_numpy(),
            )
            branch = batch["branch"]
        if branch is not None:
            yield from to_vector_table(branch, counts[:-1]).to_batches()

    def merge_vectors(vectors: pa.Table) -> pa.Table:
        return to_vector_table(
            vectors["branch"], sum(row.values.to_numpy() for row in vectors["counts"])
        )

    vectors = with_columns(key_counts, branch="spark_partition_id()").mapInArrow(
        aggregate_partition, _COUNT_VECTOR_SCHEMA
    )
    max_branch_id = key_counts.rdd.getNumPartitions() - 1
    while max_branch_id > 0:
        rekeyed = with_columns(vectors, branch=f"int(branch DIV {FAN_IN})")
        vectors = rekeyed.groupBy("branch").applyInArrow(
            merge_vectors, _COUNT_VECTOR_SCHEMA
        )
        max_branch_id //= FAN_IN
    root_vectors = (row.values.to_numpy() for row in vectors.toArrow()["counts"])
    return sum(root_vectors, np.zeros(len(perfect_hash), np.int64))
