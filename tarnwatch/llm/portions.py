"""Group a task's texts into large chunks so each distinct word is processed once per chunk."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tarnwatch.llm.texts import SLICE_BYTES, iter_text_slices

TextSlice = tuple[pa.RecordBatch, list[bytes]]


def chunk_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[list[TextSlice]]:
    """Buffer a task's row slices, yielding a chunk whenever they reach ``limit`` bytes."""
    chunk, chunk_bytes = [], 0
    for other_columns, texts in iter_text_slices(batches, min(limit, SLICE_BYTES)):
        # Copy the rows, since a zero-copy slice would keep the whole batch in memory.
        chunk.append((other_columns.take(np.arange(len(texts))), texts))
        chunk_bytes += other_columns.nbytes + sum(map(len, texts))
        if chunk_bytes >= limit:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices between consecutive ``offsets``, which must be sorted and non-empty."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(
    arrays: list[pa.LargeBinaryArray],
) -> tuple[pa.LargeBinaryArray, list[np.ndarray]]:
    """Return a shared dictionary of distinct words, and each array as indices into it."""
    encoded = pa.concat_arrays(arrays).dictionary_encode()
    ends = np.cumsum([len(array) for array in arrays])
    return encoded.dictionary, np.split(encoded.indices.to_numpy(), ends[:-1])
