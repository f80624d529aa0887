"""Minimizers: content-defined sampling, so identical byte strings select the same positions.

The minimizer of a window is the position whose k-gram (its next few bytes) has the smallest hash,
with ties going to the leftmost position (Roberts, Hayes, Hunt, Mount and Yorke, 2004).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tarnwatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    prefix_sums,
    to_struct_array,
)
from tarnwatch.llm.portions import split_at_offsets

_WORD_BYTES = 8


class TextBuffer:
    """A buffer of concatenated texts, under 4 GB in total. Text ``i`` starts at ``bounds[i]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.bounds = prefix_sums(np.array([len(text) for text in texts], np.int64))
        self.size = int(self.bounds[-1])
        self._data = b"".join([*texts, bytes(_WORD_BYTES)])
        self._words = np.ndarray(self.size, "<u8", self._data, strides=(1,))

    def starts(self, length: int) -> np.ndarray:
        """Return the positions with at least ``length`` bytes remaining in their text."""
        remaining_bytes = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            self.size
        )
        return np.flatnonzero(remaining_bytes >= length)

    def origins(self, positions: np.ndarray) -> np.ndarray:
        """Return the start offset of the text containing each position."""
        return self.bounds[np.searchsorted(self.bounds, positions, "right") - 1]

    def minimizers(self, window_size: int, seed_bytes: int) -> np.ndarray:
        """Return the minimizer of the window starting at each position, for seeds up to 8 bytes."""
        seeds = self._words << 8 * (_WORD_BYTES - seed_bytes)
        min_keys = mix64(seeds + GOLDEN_GAMMA) >> 32 << 32 | np.arange(
            self.size, dtype=np.uint64
        )
        covered = 1
        while step := min(covered, window_size - covered):
            min_keys[:-step] = np.minimum(min_keys[:-step], min_keys[step:])
            covered += step
        return min_keys.astype(np.uint32).astype(np.int64)

    def hashes(self, positions: np.ndarray, n_words: int) -> np.ndarray:
        """Return a signed 64-bit hash of the ``8 * n_words`` bytes starting at each position."""
        hashes = np.zeros(len(positions), np.uint64)
        for word_index in range(n_words):
            hashes = mix64(hashes + self._words[positions + _WORD_BYTES * word_index])
        return hashes.view(np.int64)

    def between(self, offsets: np.ndarray) -> pa.BinaryArray:
        """Return the bytes from each ascending offset to the next, or to the end of the buffer."""
        return split_at_offsets(self._data, np.append(offsets, self.size)).cast(
            pa.binary()
        )

    def by_text(
        self, positions: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.ListArray:
        """Group records into one list per text by their ``positions``, which must be ascending."""
        return to_list_array(
            np.searchsorted(positions, self.bounds), to_struct_array(**fields)
        )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1
