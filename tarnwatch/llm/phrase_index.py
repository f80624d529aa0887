"""Build a positional inverted index of a corpus and run phrase queries against it.

The index is a document-partitioned Parquet table. Each row is a shard covering a few megabytes of
documents, with their distinct ``terms`` and the ``positions`` of each term. This keeps posting
lists short even for the most frequent words, and neither indexing nor searching needs a shuffle.

A search starts from the postings of a window's rarest term, shifted back by that term's offset in
the window, and intersects them with the postings of the other terms, rarest first.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tarnwatch.errors import InputError
from tarnwatch.llm.arrays import (
    to_list_array,
    prefix_sums,
    slice_by_size,
    expand_ranges,
)
from tarnwatch.llm.documents import select_keyed_text
from tarnwatch.llm.texts import (
    Words,
    encode_text_utf8,
    build_byte_class_table,
    iter_text_slices,
)
from tarnwatch.operators.columns import select_columns
from tarnwatch.runtime import materialize, materialize_with_metrics, create_scratch_dir

WINDOW_WORDS = 10

# Target bytes of document text per shard, and of query item text per index scan.
SHARD_BYTES = 4 * 2**20
ITEM_BLOCK_BYTES = 4 * 2**20

_CANDIDATES_AT_ONCE = 2**19
_ITEM_OVERHEAD_BYTES = 32

_WORD_BYTE_CLASSES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SEPARATORS = bytes(byte for byte in range(256) if not _WORD_BYTE_CLASSES[byte])

_SHARD_SCHEMA = (
    "doc_id array<bigint>, text_hash array<bigint>, n_words array<bigint>, "
    "terms array<string>, counts array<int>, positions array<int>"
)
_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, item_id string, start bigint, end bigint, exact boolean"

# Parquet v2 delta-encodes the ascending positions. Rows are large, so the writer must check its
# buffer sizes after every row, and each row group holds only a few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 * 2**20),
}


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Index every word in ``text`` and write the index to a new ``path`` (default: scratch space).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null
    text has no words. All rows are indexed, including duplicates and rows with a null id.
    """
    spark = docs.sparkSession
    path = path or f"{create_scratch_dir(spark)}/phrase_index"
    shards = encode_text_utf8(select_keyed_text(docs)).mapInArrow(
        partial(_build_inverted_shards, limit=SHARD_BYTES), _SHARD_SCHEMA
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(path)
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`build_index`."""
    return spark.read.schema(_SHARD_SCHEMA).parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and ``n_words`` of every indexed row."""
    return index.selectExpr("inline(arrays_zip(doc_id, text_hash, n_words))")


def find_matches(
    index: DataFrame, items: DataFrame, *, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Search the indexed documents for word windows from ``items`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item. A shorter item forms a single window, and
    an item with no words has none. A window matches if its words appear in order with at most
    ``slop`` intervening words in total.

    Returns ``doc_id``, ``text_hash``, ``item_id`` as a string, the word offsets ``start`` and
    ``end`` (zero-based, end-exclusive) and whether the match is ``exact``. Overlapping matches with
    the same item and ``exact`` flag are merged. Items are deduplicated and sent to the executors in
    blocks of bounded size.
    """
    if window < 1 or slop < 0:
        raise InputError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    items, metrics = materialize_with_metrics(
        encode_text_utf8(
            select_columns(items, "text", item_id="string(item_id)")
        ).distinct(),
        n_bytes=f"coalesce(sum(length(text) + {_ITEM_OVERHEAD_BYTES}), 1)",
    )
    n_blocks = math.ceil(metrics.n_bytes / ITEM_BLOCK_BYTES)

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).toArrow()
        search_fn = partial(
            _search_shards, windows=_Windows.of(block, window), slop=slop
        )
        return materialize(index.mapInArrow(search_fn, _MATCH_SCHEMA))

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _encode_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Tokenize and dictionary-encode texts into per-text word bounds, vocabulary and term ids."""
    words = Words.find(texts, _WORD_BYTE_CLASSES)
    offsets = prefix_sums(words.ends - words.starts, np.int32)
    buffers = map(pa.py_buffer, (offsets, words.data.translate(None, _SEPARATORS)))
    encoded = pa.StringArray.from_buffers(len(words), *buffers).dictionary_encode()
    return words.bounds, encoded.dictionary, encoded.indices.to_numpy()


def _build_inverted_shards(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches, limit):
        bounds, terms, term_ids = _encode_terms(texts)
        postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
        shard = {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "n_words": np.diff(bounds),
            "terms": terms,
            "counts": np.bincount(term_ids).astype(np.int32),
            "positions": postings.astype(np.int32),
        }
        yield pa.record_batch(
            {
                name: to_list_array([0, len(values)], values)
                for name, values in shard.items()
            }
        )


@dataclass(frozen=True)
class _Windows:
    """Distinct query windows for an item block, as ranges of ``words`` mapped to their items."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Windows":
        bounds, terms, term_ids = _encode_terms(block["text"].to_pylist())
        widths = np.clip(np.diff(bounds), 1, width)
        item_idx, offset = expand_ranges(np.diff(bounds) - widths + 1)
        starts = bounds[item_idx] + offset
        lengths = widths[item_idx]
        window_terms = np.column_stack(
            [
                np.where(i < lengths, term_ids.take(starts + i, mode="clip"), -1)
                for i in range(width)
            ]
        )
        _, first_idx, window_ids = np.unique(
            window_terms, axis=0, return_index=True, return_inverse=True
        )
        window_ids, item_idx = np.divmod(
            np.unique(window_ids.ravel() << 32 | item_idx), 2**32
        )
        item_bounds = prefix_sums(np.bincount(window_ids))
        item_ids = block["item_id"].combine_chunks()
        return cls(
            item_ids,
            terms,
            term_ids,
            starts[first_idx],
            lengths[first_idx],
            item_bounds,
            item_idx,
        )


class _Postings:
    """Posting lists for a single shard."""

    def __init__(self, counts: np.ndarray, positions: np.ndarray):
        self.counts, self.positions = counts, positions
        self.bounds = prefix_sums(counts)
        keys = np.repeat(np.arange(len(counts)) << 32, counts) | positions
        self.keys = np.append(keys, np.iinfo(np.int64).max)

    def next_at(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or 2**31 if none."""
        base = terms << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + min_positions)] - base, 2**31
        )

    def occurrences(
        self, terms: np.ndarray, lengths: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row, start and end of every match of the windows in ``terms``, in chunks.

        Chunks are bounded in size. Rows for short windows are padded by repeating the last term.
        """
        offsets_by_freq = np.minimum(
            np.argsort(self.counts[terms], axis=1), lengths[:, None] - 1
        )
        rarest = terms[np.arange(len(terms)), offsets_by_freq[:, 0]]
        n_candidates = self.counts[rarest].astype(np.int64) * (slop + 1)
        for chunk in slice_by_size(n_candidates, _CANDIDATES_AT_ONCE):
            row, candidate_idx = expand_ranges(n_candidates[chunk])
            row += chunk.start
            posting_idx, shift = np.divmod(candidate_idx, slop + 1)
            start = (
                self.positions[self.bounds[rarest[row]] + posting_idx]
                - offsets_by_freq[row, 0]
                - shift
            )
            row, start = row[start >= 0], start[start >= 0]
            for offsets in offsets_by_freq.T[1:]:
                expected_pos = start + offsets[row]
                is_match = (
                    self.next_at(terms[row, offsets[row]], expected_pos)
                    <= expected_pos + slop
                )
                row, start = row[is_match], start[is_match]
            if slop:
                yield self._in_order(terms, lengths, row, start, slop)
            else:
                yield row, start, start + lengths[row]

    def _in_order(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        row: np.ndarray,
        start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates whose terms occur in order within ``slop``, with their earliest end."""
        end = start
        for offset, column in enumerate(terms.T):
            end = np.where(
                offset < lengths[row], self.next_at(column[row], end) + 1, end
            )
        is_match = (self.next_at(terms[row, 0], start) == start) & (
            end - start <= lengths[row] + slop
        )
        return row[is_match], start[is_match], end[is_match]


def _search_shards(
    batches: Iterator[pa.RecordBatch], windows: _Windows, slop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard = {name: batch[name][row].values for name in batch.schema.names}
            bounds = prefix_sums(shard["n_words"].to_numpy())
            if not (matches := list(_iter_match_spans(shard, bounds, windows, slop))):
                continue
            group, start, end = _merge_overlapping_ranges(
                *np.concatenate(matches, axis=1)
            )
            doc_idx = np.searchsorted(bounds, start, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"].take(doc_idx),
                    "text_hash": shard["text_hash"].take(doc_idx),
                    "item_id": windows.item_ids.take(group // 2),
                    "start": start - bounds[doc_idx],
                    "end": end - bounds[doc_idx],
                    "exact": group % 2 == 1,
                }
            )


def _iter_match_spans(
    shard: dict[str, pa.Array], bounds: np.ndarray, windows: _Windows, slop: int
) -> Iterator[np.ndarray]:
    """Yield a shard's matches in chunks of group (``2 * item_idx + exact``), start and end."""
    postings = _Postings(shard["counts"].to_numpy(), shard["positions"].to_numpy())
    shard_term_ids = pc.index_in(windows.terms, shard["terms"]).fill_null(-1).to_numpy()
    query_term_ids = shard_term_ids.astype(np.int64)[windows.words]
    cum_missing = prefix_sums(query_term_ids < 0)
    candidates = np.flatnonzero(
        cum_missing[windows.starts + windows.lengths] == cum_missing[windows.starts]
    )
    for chunk in slice_by_size(windows.lengths[candidates], _CANDIDATES_AT_ONCE):
        window_ids = candidates[chunk]
        lengths = windows.lengths[window_ids]
        offsets = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
        terms = query_term_ids[windows.starts[window_ids, None] + offsets]
        for row, start, end in postings.occurrences(terms, lengths, slop):
            spans = np.stack(
                [2 * window_ids[row] + (end - start == lengths[row]), start, end]
            )
            within_doc = end <= bounds[np.searchsorted(bounds, start, "right")]
            group, start, end = _merge_overlapping_ranges(*spans[:, within_doc])
            item_starts = windows.item_bounds[group // 2]
            span_idx, item_offset = expand_ranges(
                windows.item_bounds[group // 2 + 1] - item_starts
            )
            item_idx = windows.items[item_starts[span_idx] + item_offset]
            yield _merge_overlapping_ranges(
                2 * item_idx + group[span_idx] % 2, start[span_idx], end[span_idx]
            )


def _merge_overlapping_ranges(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge overlapping ranges within each group and return their group, start and end.

    Adjacent ranges that do not overlap are not merged.
    """
    starts = np.sort(group << 32 | start)
    ends = np.sort(group << 32 | end)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return np.stack(
        [*np.divmod(starts[is_boundary[:-1]], 2**32), ends[is_boundary[1:]] % 2**32]
    )
