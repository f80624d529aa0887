"""Random-indexing word vectors, pooled into one feature vector per text.

Each word has a fixed, sparse index vector with a few random +1/-1 entries. Its context vector is
the sum of its neighbours' index vectors across the corpus (Kanerva, Kristoferson and Holst, 2000).
Words are hashed into a fixed number of rows, so the table size is independent of the corpus. All
sums use integer arithmetic, so the result is deterministic regardless of partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tarnwatch.llm.texts import (
    Words,
    encode_text_utf8,
    build_byte_class_table,
    iter_text_slices,
)
from tarnwatch.runtime import get_parallelism

# Case is preserved and punctuation runs count as words, since both are strong quality signals.
_TOKEN_BYTE_CLASSES = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)

_SIGNS = (1, -1, 1, -1)
_TABLE_BLOCKS = 64
_TASKS_PER_CORE = 4
_WORDS_AT_ONCE = 8192
_SELF_CONTEXT_WINDOW = 2


@dataclass(frozen=True)
class RandomIndex:
    """Random indexing parameters: table shape, context words per side (``reach``) and seed."""

    n_rows: int = 2**16
    dimensions: int = 64
    reach: int = 2
    seed: int = 0

    def rows_of(self, texts: Sequence[bytes]) -> tuple[Words, np.ndarray]:
        """Tokenize ``texts`` and return the words and the table row that each hashes to."""
        words = Words.find(texts, _TOKEN_BYTE_CLASSES, keep_case=True)
        return words, (words.hashes() % self.n_rows).view(np.int64)

    def places(self) -> np.ndarray:
        """Return the dimension assigned to each entry of ``_SIGNS`` in each row's index vector."""
        rng = np.random.default_rng(self.seed)
        return rng.integers(
            self.dimensions, size=(len(_SIGNS), self.n_rows), dtype=np.int16
        )


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per row of a :class:`RandomIndex`."""

    index: RandomIndex
    vectors: np.ndarray

    def pool(self, texts: Sequence[bytes]) -> np.ndarray:
        """Pool all words of each text into one feature vector, which is zero if there are none.

        The features are the mean word vector, its squared norm, the log word count, and the
        similarity of words one and two positions apart: the mean cosine similarity and the mean
        of its eighth power, to which only near-identical vectors contribute.
        """
        words, rows = self.index.rows_of(texts)
        vector_sums = np.zeros((len(texts), self.index.dimensions))
        similarity_sums = np.zeros((len(texts), _SELF_CONTEXT_WINDOW, 2))
        for text_idx, text_rows in enumerate(np.split(rows, words.bounds[1:-1])):
            for start in range(0, len(text_rows), _WORDS_AT_ONCE):
                chunk = self.vectors.take(
                    text_rows[start : start + _WORDS_AT_ONCE + _SELF_CONTEXT_WINDOW],
                    axis=0,
                )
                vector_sums[text_idx] += np.einsum("ij->j", chunk[:_WORDS_AT_ONCE])
                for distance, acc in enumerate(similarity_sums[text_idx], 1):
                    shifted = chunk[distance : distance + _WORDS_AT_ONCE]
                    cosines = np.einsum("ij,ij->i", chunk[: len(shifted)], shifted)
                    acc += cosines.sum(), (((cosines**2) ** 2) ** 2).sum()
        counts = np.diff(words.bounds)[:, None]
        means = vector_sums / np.maximum(counts, 1)
        mean_similarities = similarity_sums.reshape(len(texts), -1) / np.maximum(
            counts, 1
        )
        features = [means, (means**2).sum(axis=1), np.log1p(counts), mean_similarities]
        return np.column_stack(features).astype(np.float32)


def fit_word_vectors(
    docs: DataFrame, index: RandomIndex = RandomIndex()
) -> WordVectors:
    """Fit word vectors on all words in the ``text`` column, treating nulls as empty.

    Each word vector combines the word's normalized context and index vectors, so words used in
    similar contexts are close together but remain distinguishable.
    """
    # Each task emits one table, so scale the partition count with the cluster, not the corpus.
    texts_df = encode_text_utf8(docs.select("text")).coalesce(
        _TASKS_PER_CORE * get_parallelism(docs.sparkSession)
    )
    schema = "block bigint, sums binary"
    partial_sums_df = texts_df.mapInArrow(
        lambda batches: _compute_context_sums(batches, index), schema
    )
    context_vectors = np.zeros((index.n_rows, index.dimensions), np.float32)
    blocks = np.array_split(context_vectors.reshape(-1), _TABLE_BLOCKS)
    for block, sums in (
        partial_sums_df.groupBy("block")
        .applyInArrow(_merge_block_sums, schema)
        .collect()
    ):
        blocks[block][:] = _decompress_block(sums)

    index_vectors = np.zeros_like(context_vectors)
    for sign, dims in zip(_SIGNS, index.places()):
        index_vectors[np.arange(index.n_rows), dims] += sign
    return WordVectors(
        index,
        _l2_normalize(_l2_normalize(context_vectors) + _l2_normalize(index_vectors)),
    )


def _compute_context_sums(
    batches: Iterator[pa.RecordBatch], index: RandomIndex
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial context vector sums as compressed blocks."""
    sums = np.zeros(index.n_rows * index.dimensions, np.int64)
    dims_by_sign = index.places()
    for _, texts in iter_text_slices(batches):
        words, rows = index.rows_of(texts)
        remaining = words.remaining()
        for distance in range(1, index.reach + 1):
            positions = np.flatnonzero(remaining > distance)
            left = rows[positions]
            right = rows[positions + distance]
            row_offsets = np.concatenate([left, right]) * index.dimensions
            neighbours = np.concatenate([right, left])
            for sign, dims in zip(_SIGNS, dims_by_sign):
                np.add.at(sums, row_offsets + dims[neighbours], sign)
    for block, values in enumerate(np.array_split(sums, _TABLE_BLOCKS)):
        if values.any():
            yield _compress_block(block, values)


def _merge_block_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_sums = (
        _decompress_block(sums.as_py()) for batch in batches for sums in batch["sums"]
    )
    yield _compress_block(key[0].as_py(), sum(partial_sums))


def _compress_block(block: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [block], "sums": [zstandard.compress(values.tobytes(), 1)]}
    )


def _decompress_block(sums: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(sums), np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
