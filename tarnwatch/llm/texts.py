"""Executor-side text utilities: size-bounded batching, word tokenization and word hashing."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarnwatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    prefix_sums,
    slice_by_size,
    expand_ranges,
)
from tarnwatch.operators.columns import with_columns

# Target bytes of text per slice. An oversized text is never split; it ends its slice.
SLICE_BYTES = 2**19

# Spark's default Arrow batches hold up to 64 MB, and each task keeps several copies off-heap.
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 2**20


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first pattern it matches, or 0 if none match."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in indexed_patterns
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges into one newline-delimited buffer.

    Text ``i`` starts at byte ``offsets[i]`` and spans words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(
        cls, texts: Sequence[bytes], class_table: bytes, keep_case: bool = False
    ) -> "Words":
        """Split texts into words, where a word is a run of bytes of the same nonzero class.

        ASCII letters are lowercased unless ``keep_case`` is set.
        """
        # Pad the buffer so that an 8-byte read is safe at any position in a word.
        data = b"\n".join([b"", *texts, b"\n" * 7])
        data = data if keep_case else data.lower()
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        transitions = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[transitions])
        starts = transitions[start_indices]
        offsets = prefix_sums(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        return cls(
            data,
            starts,
            transitions[start_indices + 1],
            offsets,
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) // 8
        word_idx, chunk_idx = expand_ranges(n_chunks)
        bytes_left = (lengths[word_idx] - 8 * chunk_idx).view(np.uint64)
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = windows[self.starts[word_idx] + 8 * chunk_idx] << (
            64 - 8 * np.minimum(bytes_left, 8)
        )
        sums = prefix_sums(mix64(chunks + bytes_left * GOLDEN_GAMMA), np.uint64)
        return np.diff(sums[prefix_sums(n_chunks)])


def encode_text_utf8(df: DataFrame) -> DataFrame:
    """Cast ``text`` to UTF-8 binary for Python workers, replacing nulls with empty values.

    Also sets an Arrow batch size limit suited to text, unless the session already has one.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)
    return with_columns(df, text="binary(coalesce(string(text), ''))")


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield a partition's non-text columns and texts in slices of about ``limit`` bytes of text."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice].drop_columns("text"), batch["text"][
                row_slice
            ].to_pylist()


def map_texts(
    df: DataFrame, func: Callable[..., Sequence], result_ddl: str, *arg_cols: str
) -> DataFrame:
    """Apply ``func`` to ``text``, replacing that column with those declared in ``result_ddl``.

    ``func`` receives a slice's texts as bytes, followed by the columns named in ``arg_cols``, and
    returns one array per declared column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType([*df.drop("text").schema, *result_schema])

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in iter_text_slices(batches):
            results = func(texts, *(passthrough[name] for name in arg_cols))
            yield pa.record_batch([*passthrough.columns, *results], names=schema.names)

    return encode_text_utf8(df).mapInArrow(map_partition, schema)
