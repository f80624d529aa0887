"""Exact substring deduplication: removes all occurrences of long repeats using a suffix array.

Suffixes are ranked by distributed prefix doubling (:mod:`tarnwatch.llm.doubling`). One row per byte
would take about twenty times the corpus size in each step, so two optimizations shrink the array.
Neither changes the result, and every repeat is verified by comparing bytes, not hashes.

* A prefilter drops text that cannot be repeated: each substring selects a half-length window based
  on its content, and if that half's hash is unique, so is the substring. The remaining segments
  are deduplicated before ranking.
* Suffixes start only at minimizers, and the phrases between minimizers serve as symbols. Equal
  substrings have equal minimizers, so each is a core of whole phrases between two short margins.

A shared prefix that reaches the length threshold is a repeat. The substrings at the boundaries of
repeats need one more sort, keyed by the two overlapping ranks that identify their core, after which
their margins are compared byte by byte (:mod:`tarnwatch.llm.string_margins`).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnwatch.errors import InputError
from tarnwatch.llm.documents import (
    DOC_KEY_COLUMNS,
    attach_results,
    select_keyed_text,
    join_results,
    merge_spans,
)
from tarnwatch.llm.doubling import doubled_ranks, rank_duplicate_keys
from tarnwatch.llm.minimizers import TextBuffer, find_runs
from tarnwatch.llm.string_margins import CORE_KEY_COLUMNS, find_repeats_around_cores
from tarnwatch.llm.texts import encode_text_utf8, map_texts
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.skew import fan_out_join, spread
from tarnwatch.sources.outputs import Outputs

MIN_BYTES = 400

# Texts are processed in overlapping blocks, each covering this many substring start offsets.
BLOCK_BYTES = 2**17

_MIN_BYTES_LOWER_BOUND = 16
_HALVES_SCHEMA = "halves array<struct<half: bigint, start: int, end: int>>"
_PHRASES_SCHEMA = "phrases array<struct<place: int, symbol: binary>>"
_SPANS_AND_CORES_SCHEMA = (
    "spans array<struct<start: int, end: int>>, cores array<struct<"
    "n_phrases: int, first_rank: bigint, last_rank: bigint, is_asked: boolean,"
    " core_start: int, core_end: int, first_start: int, last_start: int>>"
)


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find the spans of each full text covered by substrings of ``min_bytes`` that occur more than once.

    Returns ``doc_id``, ``text_hash`` and the maximal ``spans``, as UTF-8 byte offsets ``start`` and
    ``end`` (exclusive), for documents that have any. Occurrences may overlap or be in the same
    document, but never cross documents. All occurrences are reported, so no tie-breaking is needed.

    Null and empty texts have no spans, and very long texts are processed in blocks. Duplicate rows
    count as one document, while identical texts with different ids, including a null id, count
    separately. Other columns are not read, and empty input returns no rows.
    """
    if min_bytes < _MIN_BYTES_LOWER_BOUND:
        raise InputError(f"A repeat must have at least {_MIN_BYTES_LOWER_BOUND} bytes.")
    scratch_writer = Outputs(docs.sparkSession)
    scanner = _Strings(min_bytes)
    segments = scratch_writer.table(
        "stretches",
        _find_candidate_segments(
            _split_into_blocks(docs, min_bytes), scanner, scratch_writer
        ),
    )
    location_hash = f"xxhash64({', '.join(DOC_KEY_COLUMNS)}, offset)"
    distinct_segments = aggregate_by(
        segments,
        ["digest", "text"],
        is_copied=f"min({location_hash}) < max({location_hash})",
    )
    sequences = scratch_writer.table(
        "sequences",
        with_columns(
            distinct_segments,
            sequence="monotonically_increasing_id()",
            size="length(text)",
        ),
    )

    whole_segment_spans = select_columns(
        sequences.where("is_copied"), "sequence", start="0", end="size"
    )
    spans = _find_spans_in_segments(sequences, scanner, scratch_writer).unionByName(
        whole_segment_spans
    )
    spans_with_digest = spans.join(
        sequences.select("sequence", "digest").hint("merge"), "sequence"
    )
    doc_spans = fan_out_join(
        segments.drop("text"), spans_with_digest.drop("sequence"), ["digest"]
    )
    return merge_spans(
        with_columns(doc_spans, start="offset + start", end="offset + end")
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans that :func:`find_repeated_spans` finds in the original input from every text.

    For each row, returns ``doc_id``, the text's ``n_bytes``, the ``removed`` spans and the remaining
    bytes as ``kept``. Removal may split a multi-byte character, which ``make_valid_utf8`` can repair.
    Null texts are treated as empty.
    """
    docs_with_spans = select_columns(
        attach_results(
            docs.select("doc_id", "text"), find_repeated_spans(docs, min_bytes)
        ),
        "doc_id",
        n_bytes="bigint(coalesce(octet_length(string(doc.text)), 0))",
        removed="coalesce(spans, array())",
        text="doc.text",
    )
    return map_texts(docs_with_spans, _remove_spans, "kept binary", "removed")


def _split_into_blocks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping blocks, each keyed as a separate document.

    Each block has its ``offset`` and the source text's hash in ``whole``. Every substring of
    ``min_bytes`` is fully contained in exactly one block.
    """
    eligible_docs = encode_text_utf8(select_keyed_text(docs)).where(
        f"length(text) >= {min_bytes}"
    )
    return select_columns(
        with_columns(
            eligible_docs,
            offset=f"explode(sequence(0, length(text) - {min_bytes}, {BLOCK_BYTES}))",
        ),
        "doc_id",
        "offset",
        whole="text_hash",
        text_hash="xxhash64(text_hash, offset)",
        text=f"substring(text, offset + 1, {BLOCK_BYTES + min_bytes - 1})",
    )


def _find_candidate_segments(
    blocks: DataFrame, scanner: "_Strings", scratch_writer: Outputs
) -> DataFrame:
    """Return the text segments covering all substrings whose selected half has a non-unique hash."""
    hashed_blocks = map_texts(
        blocks.select(*DOC_KEY_COLUMNS, "text"), scanner.halves, _HALVES_SCHEMA
    )
    sketches = scratch_writer.table(
        "halves", with_columns(hashed_blocks, n_halves="size(halves)")
    )
    halves = sketches.selectExpr(*DOC_KEY_COLUMNS, "inline(halves)")
    duplicate_halves = rank_duplicate_keys(
        halves.dropna(subset="half"), ["half"], _total(sketches, "n_halves")
    )
    candidate_spans = duplicate_halves.drop("rank").unionByName(
        halves.where("half IS NULL").drop("half")
    )
    block_spans = join_results(blocks, merge_spans(candidate_spans)).selectExpr(
        "*", "inline(spans)"
    )
    segments = select_columns(
        block_spans,
        "doc_id",
        text_hash="whole",
        offset="offset + start",
        text="substring(text, start + 1, end - start)",
    )
    return with_columns(segments, digest="unhex(sha2(text, 256))")


def _find_spans_in_segments(
    sequences: DataFrame, scanner: "_Strings", scratch_writer: Outputs
) -> DataFrame:
    """Return ranges covering the repeated substrings in a materialized table of distinct segments."""
    texts = sequences.select("sequence", "text")
    symbols = map_texts(texts, scanner.phrases, _PHRASES_SCHEMA).selectExpr(
        "sequence", "inline(phrases)"
    )
    ranks = doubled_ranks(
        symbols, 2 * _total(sequences, "size") // scanner.reach, scanner.length
    )
    ranks_by_sequence = aggregate_by(
        spread(ranks.drop("n_bytes"), "sequence"),
        ["sequence"],
        ranks="collect_list(struct(level, place, rank))",
    )
    texts_with_ranks = texts.join(ranks_by_sequence.hint("merge"), "sequence")
    scanned = map_texts(
        texts_with_ranks, scanner.verdicts, _SPANS_AND_CORES_SCHEMA, "ranks"
    )
    spans_and_cores = scratch_writer.table("verdicts", scanned.drop("ranks"))
    boundary_spans = _find_spans_around_cores(
        spans_and_cores.selectExpr("sequence", "inline(cores)"), texts, scanner
    )
    return spans_and_cores.selectExpr("sequence", "inline(spans)").unionByName(
        boundary_spans
    )


def _find_spans_around_cores(
    cores: DataFrame, texts: DataFrame, scanner: "_Strings"
) -> DataFrame:
    """Find repeated substrings around the cores flagged ``is_asked`` by comparing all their occurrences."""
    unresolved_keys = cores.where("is_asked").select(*CORE_KEY_COLUMNS).distinct()
    cores_with_text = fan_out_join(cores, unresolved_keys, CORE_KEY_COLUMNS).join(
        texts.hint("merge"), "sequence"
    )
    left_margin = "substring(text, first_start + 1, core_start - first_start)"
    right_margin = (
        f"substring(text, core_end + 1, last_start + {scanner.length} - core_end)"
    )
    occurrences = select_columns(
        cores_with_text,
        *CORE_KEY_COLUMNS,
        beside=f"concat({left_margin}, {right_margin})",
        lead="core_start - first_start",
        n_strings="last_start - first_start + 1",
        sequence="IF(is_asked, sequence, NULL)",
        start="IF(is_asked, first_start, NULL)",
    )
    return find_repeats_around_cores(occurrences.distinct(), scanner.length)


def _total(df: DataFrame, column: str) -> int:
    return df.selectExpr(f"coalesce(sum({column}), 0)").first()[0]


@dataclass(frozen=True)
class _Strings:
    """Executor-side operations on the substrings of ``length`` bytes in a batch of texts."""

    length: int

    @property
    def reach(self) -> int:
        """Minimizer window size, small enough that every substring contains a phrase."""
        return (self.length - 8) // 2

    @property
    def _seed_bytes(self) -> int:
        return min(self.reach, 8)

    @property
    def _choosing_bytes(self) -> int:
        """Number of bytes that determine the minimizer of one window."""
        return self.reach + self._seed_bytes - 1

    def halves(self, texts: Sequence[bytes]) -> list[pa.Array]:
        """Return the hash of each selected half and the byte range of the substrings that select it.

        From its third occurrence in the batch onward, a half is known to be repeated. Its hash is
        then set to null so that adjacent ranges in highly repetitive text can be merged.
        """
        buffer = TextBuffer(texts)
        n_words = self.length // 16
        starts = buffer.starts(self.length)
        minimizers = buffer.minimizers(self.length - 8 * n_words + 1, self._seed_bytes)[
            starts
        ]
        run_first, run_last = find_runs(minimizers)
        hashes = buffer.hashes(minimizers[run_first], n_words)
        is_known_repeat = pd.Series(hashes).groupby(hashes).cumcount().to_numpy() > 1
        text_offsets = buffer.origins(starts[run_first])
        merged_first, merged_last = find_runs(
            text_offsets, np.where(is_known_repeat, -1, run_first)
        )
        range_starts = starts[run_first[merged_first]]
        text_offsets = text_offsets[merged_first]
        ranges = _cast_to_int32(
            start=range_starts - text_offsets,
            end=starts[run_last[merged_last]] + self.length - text_offsets,
        )
        return [
            buffer.by_text(
                range_starts,
                half=pa.array(hashes[merged_first], mask=is_known_repeat[merged_first]),
                **ranges,
            )
        ]

    def _parse(self, buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase start offsets and, for each byte offset, the index of its minimizer."""
        starts = buffer.starts(self._choosing_bytes)
        minimizers = buffer.minimizers(self.reach, self._seed_bytes)[starts]
        run_first, run_last = find_runs(minimizers)
        minimizer_idx = np.zeros(buffer.size, np.int64)
        minimizer_idx[starts] = np.repeat(
            np.arange(len(run_first)), run_last - run_first + 1
        )
        return minimizers[run_first], minimizer_idx

    def phrases(self, texts: Sequence[bytes]) -> list[pa.Array]:
        """Split each text into phrases, the bytes between consecutive minimizers."""
        buffer = TextBuffer(texts)
        boundaries, _ = self._parse(buffer)
        text_offsets = buffer.origins(boundaries)
        phrase_idx = np.flatnonzero(text_offsets[1:] == text_offsets[:-1])
        positions = _cast_to_int32(
            place=phrase_idx - np.searchsorted(boundaries, text_offsets[phrase_idx])
        )
        return [
            buffer.by_text(
                boundaries[phrase_idx],
                **positions,
                symbol=buffer.between(boundaries).take(phrase_idx),
            )
        ]

    def verdicts(self, texts: Sequence[bytes], ranks: pa.ListArray) -> list[pa.Array]:
        """Return the spans confirmed as repeats by shared ``ranks``, and the non-unique cores.

        Each core includes the start offsets of its substrings. ``is_asked`` is true if they extend
        beyond the confirmed spans, in which case their margins still need to be compared.
        """
        buffer = TextBuffer(texts)
        boundaries, minimizer_idx = self._parse(buffer)
        level, position, rank = (
            field.to_numpy() for field in ranks.flatten().flatten()
        )
        rank_counts = ranks.value_lengths().to_numpy()
        phrase_idx = (
            np.repeat(np.searchsorted(boundaries, buffer.bounds[:-1]), rank_counts)
            + position
        )
        span_starts = boundaries[phrase_idx]
        span_ends = boundaries[phrase_idx + 2**level]
        is_long_enough = span_ends - span_starts >= self.length
        span_starts = np.sort(span_starts[is_long_enough])
        span_ends = np.sort(span_ends[is_long_enough])

        # A prefix always ends before the end of its text, so merged spans never cross texts.
        merged_first, merged_last = find_runs(
            np.cumsum(span_starts > np.append(-1, span_ends[:-1]))
        )
        span_starts = span_starts[merged_first]
        span_ends = span_ends[merged_last]
        text_offsets = buffer.origins(span_starts)
        spans = buffer.by_text(
            span_starts,
            **_cast_to_int32(
                start=span_starts - text_offsets, end=span_ends - text_offsets
            ),
        )

        starts = buffer.starts(self.length)
        start_idx = minimizer_idx[starts]
        end_idx = minimizer_idx[starts + self.length - self._choosing_bytes]
        first, last = find_runs(start_idx, end_idx)
        start_idx = start_idx[first]
        end_idx = end_idx[first]
        first = starts[first]
        last = starts[last]
        rank_table = np.full((self.length.bit_length() + 1, len(boundaries)), -1)
        rank_table[level, phrase_idx] = rank
        core_level = np.frexp(end_idx - start_idx)[1] - 1
        first_rank = rank_table[core_level, start_idx]
        last_rank = rank_table[core_level, end_idx - 2**core_level]
        confirmed_end = np.append(0, span_ends)[
            np.searchsorted(span_starts, first, "right")
        ]
        text_offsets = buffer.origins(first)
        cores = {
            **_cast_to_int32(n_phrases=end_idx - start_idx),
            "first_rank": first_rank,
            "last_rank": last_rank,
            "is_asked": confirmed_end < last + self.length,
            **_cast_to_int32(
                core_start=boundaries[start_idx] - text_offsets,
                core_end=boundaries[end_idx] - text_offsets,
            ),
            **_cast_to_int32(
                first_start=first - text_offsets, last_start=last - text_offsets
            ),
        }
        is_shared = (first_rank >= 0) & (last_rank >= 0)
        shared_cores = {name: column[is_shared] for name, column in cores.items()}
        return [spans, buffer.by_text(first[is_shared], **shared_cores)]


def _cast_to_int32(**columns: np.ndarray) -> dict[str, np.ndarray]:
    return {name: column.astype(np.int32) for name, column in columns.items()}


def _remove_spans(texts: Sequence[bytes], removed: pa.ListArray) -> list[pa.Array]:
    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        offsets = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    return [pa.array(map(remove_from_text, texts, removed.to_pylist()), pa.binary())]
