"""Small numpy and Arrow building blocks for the work inside a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

UINT64_MASK = 2**64 - 1

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(value: np.ndarray | int) -> np.ndarray | int:
    """Scramble unsigned 64-bit numbers; an array and a plain integer give the same results."""
    value = (value ^ value >> 30) * _FIRST_MULTIPLIER & UINT64_MASK
    value = (value ^ value >> 27) * _SECOND_MULTIPLIER & UINT64_MASK
    return value ^ value >> 31


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Zero and the sum of every prefix: the bounds of consecutive ranges of these sizes."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=sums[1:])
    return sums


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive ranges, the number of its range and its place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - prefix_sums(sizes)[owners]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices, each of whose sizes pass ``limit`` by its last entry at most."""
    starts = np.flatnonzero(np.diff(prefix_sums(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def to_list_array(
    bounds: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """One list for each range of ``values`` between neighbouring ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long columns as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def normalize_by_dimension(
    embeddings: pa.ListArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, the numbers of its vectors and those vectors scaled to length 1."""
    lengths = embeddings.value_lengths().to_numpy()
    groups = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            embeddings.take(rows).flatten().to_numpy().astype(float).reshape(-1, length)
        )
        # Dividing by the largest part first keeps the squares from overflowing or vanishing.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        groups.append((rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
    return groups
