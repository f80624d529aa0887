"""Align two tokenizers over a corpus, for example to transfer a model between vocabularies.

Two tokens are linked when they end at the same byte offset. The first pass collects the distinct
linked id pairs. One token of each pair is a suffix of the other, so the number of pairs is bounded
by the vocabularies regardless of corpus size. A minimal perfect hash maps each pair to a slot, and
dense count vectors over the slots are summed by tree aggregation. The second pass realigns each
document and looks up its links in the broadcast counts. Texts and links are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tarnwatch.errors import InputError
from tarnwatch.llm.arrays import to_list_array, prefix_sums
from tarnwatch.llm.perfect_hash import PerfectHash, sum_by_slot
from tarnwatch.llm.portions import TextSlice, dictionary_encode_words, chunk_batches
from tarnwatch.llm.texts import encode_text_utf8
from tarnwatch.llm.tokenizer_pair import (
    AlignedTokenGroups,
    TokenizerPair,
    split_space_prefixed_words,
)
from tarnwatch.operators.columns import select_columns, require_columns
from tarnwatch.sources.outputs import Outputs

# Bytes of text per chunk. The distinct words of a chunk are tokenized together.
PORTION_BYTES = 2**24

# Maximum number of id pairs held in memory by the driver and each task, at 17 bytes per pair.
MAX_PAIRS = 2**23

_ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, groups string,"
    " link_counts array<bigint>, link_is_best array<boolean>"
)


@dataclass(frozen=True)
class LinkCounts:
    """Each id pair's link count and whether it is the highest for its B id, indexed by slot."""

    pairs: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each link's count and ``is_best`` flag, or 0 and false for unseen pairs."""
        slots = self.pairs.slots(links)
        return np.append(self.counts, 0)[slots], np.append(self.is_best, False)[slots]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary mapping as ``a_id``, ``b_id``, ``n_links`` and ``is_best``."""
        a_id, b_id = np.divmod(self.pairs.keys, 2**32)
        columns = {
            "a_id": a_id,
            "b_id": b_id,
            "n_links": self.counts,
            "is_best": self.is_best,
        }
        return spark.createDataFrame(pa.table(columns))


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """Count linked id pairs over the full text of every row, including duplicate rows."""
    if tokenizers.most_pairs > MAX_PAIRS:
        raise InputError(
            f"These vocabularies allow more than {MAX_PAIRS} linked pairs."
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, PORTION_BYTES):
            groups, encoded_slices = _align_chunk(chunk, tokenizers)
            groups_per_word = np.diff(groups.word_bounds)
            word_counts = np.bincount(
                np.concatenate([word_ids for word_ids, _ in encoded_slices]),
                minlength=len(groups_per_word),
            )
            links = pa.table(
                {"key": groups.links(), "n": np.repeat(word_counts, groups_per_word)}
            )
            observed_links = links.filter(pc.greater(links["n"], 0))
            totals = observed_links.group_by("key", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from totals.rename_columns({"n_sum": "n"}).to_batches()

    partial_counts = _select_texts(docs).mapInArrow(
        count_batches, "key bigint, n bigint"
    )
    stored_counts = Outputs(docs.sparkSession).table("link_tallies", partial_counts)
    pairs = PerfectHash(
        stored_counts.select("key").distinct().toArrow()["key"].to_numpy()
    )
    counts = sum_by_slot(stored_counts, pairs)
    b_ids = pairs.keys % 2**32
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    return LinkCounts(pairs, counts, counts == max_counts[b_ids])


def align_documents(
    docs: DataFrame, tokenizers: TokenizerPair, counts: LinkCounts | None = None
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and align the tokens.

    For each row, returns ``doc_id``, the token counts ``n_a`` and ``n_b``, and the ``groups`` of
    tokens between shared token boundaries, as decimal ids in the format ``a1,a2|b1;a3|b2,b3``.
    Each group ends with one link. ``link_counts`` holds that pair's corpus frequency, and
    ``link_is_best`` whether it is the most frequent pair for its B id, including ties. Frequencies
    come from ``docs`` unless ``counts`` from another corpus are given.

    A text has no tokens if it is null, empty or does not round-trip through either tokenizer. Long
    texts are processed word by word without truncation. Duplicate rows are each counted and get the
    same result, null ids pass through, other columns are not read, and empty input returns no rows.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        counts or count_links(docs, tokenizers)
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, PORTION_BYTES):
            groups, encoded_slices = _align_chunk(chunk, tokenizers)
            link_stats = [
                to_list_array(groups.word_bounds, stat)
                for stat in broadcast_counts.value.look_up(groups.links())
            ]
            token_offsets = (groups.a_bounds, groups.b_bounds)
            tokens_per_word = [
                np.diff(offsets[groups.word_bounds]) for offsets in token_offsets
            ]
            serialized_groups = groups.written()
            for (passthrough, _), (word_ids, offsets) in zip(chunk, encoded_slices):
                token_counts = (
                    np.diff(prefix_sums(n[word_ids])[offsets]) for n in tokens_per_word
                )
                groups_by_text = pc.binary_join(
                    to_list_array(offsets, serialized_groups.take(word_ids)), ";"
                )
                stats_by_word = (stat.take(word_ids) for stat in link_stats)
                stats_by_text = (
                    to_list_array(stat.offsets.take(offsets), stat.values)
                    for stat in stats_by_word
                )
                columns = [
                    passthrough["doc_id"],
                    *token_counts,
                    groups_by_text,
                    *stats_by_text,
                ]
                yield pa.record_batch(
                    columns,
                    names=[field.split()[0] for field in _ALIGNMENT_SCHEMA.split(",")],
                )

    return _select_texts(docs).mapInArrow(align_batches, _ALIGNMENT_SCHEMA)


def parse_groups(groups_col: str = "groups") -> str:
    """Return SQL that parses serialized groups into an array of structs of ``a`` and ``b`` ids."""
    a_ids, b_ids = (
        f"CAST(split(split_part(g, '|', {side}), ',') AS array<int>)" for side in (1, 2)
    )
    groups_expr = f"array_remove(split({groups_col}, ';'), '')"
    return f"transform({groups_expr}, g -> named_struct('a', {a_ids}, 'b', {b_ids}))"


def _select_texts(docs: DataFrame) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "documents")
    return encode_text_utf8(select_columns(docs, doc_id="bigint(doc_id)", text="text"))


def _align_chunk(
    chunk: list[TextSlice], tokenizers: TokenizerPair
) -> tuple[AlignedTokenGroups, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the groups of a chunk's distinct words, and each slice's word ids and text offsets.

    If any word of a text has no groups, all words of that text are dropped.
    """
    words, offsets_by_slice = zip(
        *(split_space_prefixed_words(texts) for _, texts in chunk)
    )
    distinct_words, word_ids_by_slice = dictionary_encode_words(list(words))
    groups = tokenizers.align(distinct_words)
    is_unaligned = np.diff(groups.word_bounds) == 0
    encoded_slices = []
    for word_ids, offsets in zip(word_ids_by_slice, offsets_by_slice):
        is_fully_aligned = np.diff(prefix_sums(is_unaligned[word_ids])[offsets]) == 0
        words_per_text = np.diff(offsets)
        encoded_slices.append(
            (
                word_ids[np.repeat(is_fully_aligned, words_per_text)],
                prefix_sums(words_per_text * is_fully_aligned),
            )
        )
    return groups, encoded_slices
