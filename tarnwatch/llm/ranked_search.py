"""Ranked lexical search: exact BM25 top-k over an impact-sorted index, with no random access.

The corpus is indexed into shards of bounded size without a shuffle, so posting lists stay short
even for a term that occurs in every document. Each list holds one shard's documents in descending
order of impact.

A task scans the posting lists for one shard and query sequentially (NRA: Fagin, Lotem and Naor,
2003). A document's accumulated score is its lower bound. Its upper bound adds the next impact of
every list in which it could still appear. The scan continues until the bounds converge for every
document that could enter or tie with the top k. Spark then merges the per-shard results. A sample
of shards is searched first, and its scores set thresholds that let the others terminate early.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarnwatch.errors import InputError
from tarnwatch.llm.arrays import to_list_array, prefix_sums, expand_ranges
from tarnwatch.llm.portions import (
    TextSlice,
    dictionary_encode_words,
    chunk_batches,
    split_at_offsets,
)
from tarnwatch.llm.texts import (
    Words,
    encode_text_utf8,
    build_byte_class_table,
    map_texts,
)
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    require_columns,
    aggregate_by,
)
from tarnwatch.operators.skew import fan_out_join, spread
from tarnwatch.runtime import materialize, materialize_with_metrics, get_parallelism
from tarnwatch.sources.outputs import Outputs

TOP_K = 10

# Target bytes of text per shard, and target number of query terms per task.
SHARD_BYTES = 2**24
BLOCK_TERMS = 100_000

# About one in this many shards is searched first, to set the score thresholds.
_SHARD_SAMPLE_STRIDE = 8

# Number of postings in the first read of a list, and the growth factor for each subsequent read.
_INITIAL_READ_SIZE = 32
_READ_GROWTH_FACTOR = 3

_TERM_BYTE_CLASSES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_POSTINGS_SCHEMA = (
    "shard bigint, term binary, n_docs int, docs array<int>, impacts array<int>,"
    " doc_ids array<bigint>"
)

# The empty term holds a shard's document list: each document's id and minimum possible impact.
_DOC_LIST_TERM = "X''"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, stored as integers so that scores are exact and rankings are stable."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise InputError(
                "BM25 needs a k1 of at least 0 and a b from 0 to 100 percent."
            )

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the length normalization ``k1 * (1 - b + b * dl / avgdl)``, scaled by 1,000."""
        relative_lengths = self.b_percent * lengths.astype(object) * n_docs // n_terms
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def build_impact_index(
    docs: DataFrame, folder: str | None = None, scoring: Bm25Params = Bm25Params()
) -> DataFrame:
    """Index each ``text`` in full and store the result as ``impact_index`` in ``folder``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every
    row with at least one term is a document, including duplicates and rows with a null id; null and
    empty texts are skipped. A very long text closes its shard rather than being split. Other columns
    are ignored, and empty input produces an empty index.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    docs_df = select_columns(docs, "text", doc_id="bigint(doc_id)")
    lengths_df = map_texts(docs_df.select("text"), _count_terms, "n bigint")
    n_docs, n_terms = lengths_df.selectExpr("count_if(n > 0)", "sum(n)").first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, SHARD_BYTES):
            yield from _build_shard(chunk, scoring, n_docs, n_terms)

    numbered_df = encode_text_utf8(
        with_columns(docs_df, row_no="monotonically_increasing_id()")
    )
    postings_df = numbered_df.mapInArrow(index_partition, _POSTINGS_SCHEMA)
    return Outputs(docs.sparkSession, folder).table("impact_index", postings_df)


def search(index: DataFrame, items: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return the ``top_k`` documents with a positive score, using each item's ``text`` as a query.

    The output has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Terms are weighted by
    their frequency in the query. Ties are broken by ascending ``doc_id``, nulls last. Items are
    deduplicated, but different texts with the same id or a null id are ranked separately. Null or
    empty text matches nothing, other columns are ignored, and empty input or an empty index returns
    no rows.
    """
    if top_k < 1:
        raise InputError("At least one document must be asked for.")
    require_columns(items, ["item_id", "text"], "The table of items")
    distinct_items_df = select_columns(items, "item_id", text="string(text)").distinct()
    queries_df = materialize(
        with_columns(distinct_items_df, query="monotonically_increasing_id()")
    )
    tokenized_df = map_texts(
        queries_df.select("query", "text"), _list_terms, "terms array<binary>"
    )
    terms_df = select_columns(
        tokenized_df, "query", term=f"explode(array_append(terms, {_DOC_LIST_TERM}))"
    )
    query_terms_df, metrics = materialize_with_metrics(
        aggregate_by(terms_df, ["query", "term"], repeats="count(*)")
    )

    matched_df = fan_out_join(index, query_terms_df.select("term").distinct(), ["term"])
    postings_df = Outputs(index.sparkSession).table("postings", matched_df)
    weights_df = materialize(_compute_term_weights(query_terms_df, postings_df))
    n_blocks = max(math.ceil(metrics.n_rows / BLOCK_TERMS), 1)

    def find_candidates(shards_df: DataFrame, min_scores_df: DataFrame) -> DataFrame:
        thresholds_df = select_columns(
            min_scores_df, "query", term=_DOC_LIST_TERM, weight="coalesce(score, 1L)"
        )
        return _search_shards(
            shards_df, weights_df.unionByName(thresholds_df), n_blocks, top_k
        )

    is_sampled = f"pmod(xxhash64(shard), {_SHARD_SAMPLE_STRIDE}) = 0"
    sample_hits_df = find_candidates(
        postings_df.filter(is_sampled), with_columns(queries_df, score="1L")
    )
    sample_top_k_df = materialize(_merge_top_k(sample_hits_df, top_k))
    kth_scores_df = queries_df.join(
        sample_top_k_df.filter(f"rank = {top_k}"), "query", "left"
    )
    remaining_hits_df = find_candidates(
        postings_df.filter(f"NOT {is_sampled}"), kth_scores_df
    )
    top_k_df = _merge_top_k(
        remaining_hits_df.unionByName(sample_top_k_df.drop("rank")), top_k
    )
    return top_k_df.join(queries_df, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _compute_term_weights(
    query_terms_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Weight each ``query`` and ``term`` by IDF times query frequency, dropping zero weights."""
    [n_docs] = (
        postings_df.filter(f"term = {_DOC_LIST_TERM}")
        .selectExpr("coalesce(sum(n_docs), 0)")
        .first()
    )
    idf_expr = f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(n_docs) + 1)))"
    idf_df = aggregate_by(
        postings_df.filter(f"term != {_DOC_LIST_TERM}"), ["term"], rarity=idf_expr
    )
    joined_df = fan_out_join(query_terms_df, idf_df.filter("rarity > 0"), ["term"])
    return select_columns(joined_df, "query", "term", weight="rarity * repeats")


def _search_shards(
    postings_df: DataFrame, weights_df: DataFrame, n_blocks: int, top_k: int
) -> DataFrame:
    """Return the top k per shard and query. A query's document-list weight is its minimum score."""

    def search_group(shard: pa.Table) -> pa.Table:
        return _search_shard(
            shard.sort_by("term").combine_chunks().to_batches()[0], top_k
        )

    blocked_df = with_columns(weights_df, block=f"pmod(xxhash64(query), {n_blocks})")
    term_queries_df = aggregate_by(
        blocked_df, ["term", "block"], askers="collect_list(struct(query, weight))"
    )
    partitioned_df = spread(
        fan_out_join(postings_df, term_queries_df, ["term"]), "shard", "block"
    )
    output_schema = "query bigint, doc_id bigint, score bigint"
    return partitioned_df.groupBy("shard", "block").applyInArrow(
        search_group, output_schema
    )


def _merge_top_k(candidates_df: DataFrame, top_k: int) -> DataFrame:
    """Merge top-k lists in two stages, so no task receives results from every other task."""
    n_buckets = math.isqrt(get_parallelism(candidates_df.sparkSession))
    ranked_df = with_columns(candidates_df, heat=f"spark_partition_id() % {n_buckets}")
    for partition_cols in ("query, heat", "query"):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_cols} ORDER BY score DESC, doc_id NULLS LAST)"
        ranked_df = with_columns(ranked_df, rank=rank_expr).filter(f"rank <= {top_k}")
    return ranked_df.drop("heat")


def _tokenize(texts: Sequence[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of all terms in ``texts``, and the term count of each text."""
    words = Words.find(texts, _TERM_BYTE_CLASSES)
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    return split_at_offsets(words.data, offsets).take(
        2 * np.arange(len(words))
    ), np.diff(words.bounds)


def _count_terms(texts: Sequence[bytes]) -> list[np.ndarray]:
    return [np.diff(Words.find(texts, _TERM_BYTE_CLASSES, keep_case=True).bounds)]


def _list_terms(texts: Sequence[bytes]) -> list[pa.Array]:
    terms, lengths = _tokenize(texts)
    return [to_list_array(prefix_sums(lengths), terms.cast(pa.binary()))]


def _compute_impacts(
    frequencies: np.ndarray | int, length_norms: np.ndarray
) -> np.ndarray:
    """Return the saturated term frequencies, scaled by one million."""
    return (10**9 * frequencies // (1000 * frequencies + length_norms)).astype(np.int32)


def _build_shard(
    chunk: list[TextSlice], scoring: Bm25Params, n_docs: int, n_terms: int
) -> list[pa.RecordBatch]:
    """Build a shard's document list and impact-sorted postings, numbering documents in id order."""
    terms, lengths = zip(*(_tokenize(texts) for _, texts in chunk))
    vocabulary, term_ids = dictionary_encode_words(list(terms))
    if not len(vocabulary):
        return []
    lengths = np.concatenate(lengths)
    rows = pa.concat_batches([other_columns for other_columns, _ in chunk]).filter(
        lengths > 0
    )
    lengths = lengths[lengths > 0]
    id_order = pc.sort_indices(rows["doc_id"]).to_numpy()
    length_norms = scoring.damping(lengths[id_order], n_docs, n_terms)

    term_doc_keys = np.concatenate(term_ids, dtype=np.int64) << 32
    term_doc_keys |= np.repeat(np.argsort(id_order), lengths)
    term_doc_keys, frequencies = np.unique(term_doc_keys, return_counts=True)
    term_idx = term_doc_keys >> 32
    doc_idx = term_doc_keys.astype(np.int32)
    impacts = _compute_impacts(frequencies, length_norms[doc_idx])
    order = np.argsort((term_idx << 32) - impacts, kind="stable")

    list_sizes = np.append(len(rows), np.bincount(term_idx)).astype(np.int32)
    offsets = prefix_sums(list_sizes)
    all_docs = np.arange(len(rows), dtype=np.int32)
    shard = {
        "shard": np.full(len(list_sizes), rows["row_no"][0].as_py()),
        "term": pa.concat_arrays([pa.array([b""]), vocabulary.cast(pa.binary())]),
        "n_docs": list_sizes,
        "docs": to_list_array(offsets, np.append(all_docs, doc_idx[order])),
        "impacts": to_list_array(
            offsets, np.append(_compute_impacts(1, length_norms), impacts[order])
        ),
        "doc_ids": to_list_array(
            np.minimum(offsets, len(rows)), rows["doc_id"].take(id_order)
        ),
    }
    return [pa.record_batch(shard)]


def _search_shard(shard: pa.RecordBatch, top_k: int) -> pa.Table:
    """Run all queries joined to a shard's terms. The first row must be the shard's document list."""
    docs, impacts = (shard[name].flatten().to_numpy() for name in ("docs", "impacts"))
    offsets = prefix_sums(shard["n_docs"].to_numpy())
    query_ids, weights = (
        field.to_numpy() for field in shard["askers"].flatten().flatten()
    )
    row_idx, _ = expand_ranges(shard["askers"].value_lengths().to_numpy())
    query_order = np.argsort(query_ids, kind="stable")
    results = []
    for query_entries in np.split(
        query_order, np.flatnonzero(np.diff(query_ids[query_order])) + 1
    ):
        doc_list_entry = query_entries[0]
        terms = query_entries[1:]
        reader = PostingsReader(
            docs,
            impacts,
            offsets[row_idx[terms]],
            offsets[row_idx[terms] + 1],
            weights[terms],
        )
        top_docs, scores = reader.top_documents(
            impacts[: offsets[1]], top_k, weights[doc_list_entry]
        )
        results.append(
            (np.full(len(top_docs), query_ids[doc_list_entry]), top_docs, scores)
        )
    result_query_ids, top_docs, scores = map(np.concatenate, zip(*results))
    doc_ids = shard["doc_ids"].flatten().take(top_docs)
    return pa.table({"query": result_query_ids, "doc_id": doc_ids, "score": scores})


@dataclass
class PostingsReader:
    """Reads one query's posting lists: the ranges ``cursors`` to ``ends``, with their ``weights``."""

    docs: np.ndarray
    impacts: np.ndarray
    cursors: np.ndarray
    ends: np.ndarray
    weights: np.ndarray

    def top_documents(
        self, min_impacts: np.ndarray, top_k: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k documents that score at least ``min_score``, and their exact scores.

        Ties are broken by document number. A document can no longer appear in a list once that
        list's impacts fall below the document's entry in ``min_impacts``.
        """
        lower_bounds = np.zeros(len(min_impacts), np.int64)
        candidates = np.arange(len(lower_bounds))
        seen_lists = seen_docs = np.zeros(0, np.int64)
        needs_read = np.ones(len(self.ends), bool)
        read_size = _INITIAL_READ_SIZE
        while True:
            list_idx, posting_idx = self._advance(np.where(needs_read, read_size, 0))
            np.add.at(
                lower_bounds,
                self.docs[posting_idx],
                self.weights[list_idx] * self.impacts[posting_idx],
            )
            seen_lists = np.append(seen_lists, list_idx)
            seen_docs = np.append(seen_docs, self.docs[posting_idx])

            # Add each list's maximum remaining gain, except where the document was already seen.
            next_impacts = self.impacts.take(self.cursors, mode="clip") * (
                self.cursors < self.ends
            )
            max_gains = self.weights * next_impacts
            impact_order = np.argsort(-next_impacts)
            n_eligible_lists = np.searchsorted(
                -next_impacts[impact_order], -min_impacts[candidates], "right"
            )
            affects_bound = next_impacts[seen_lists] >= min_impacts[seen_docs]
            seen_lists = seen_lists[affects_bound]
            seen_docs = seen_docs[affects_bound]
            upper_bounds = lower_bounds.copy()
            upper_bounds[candidates] += prefix_sums(max_gains[impact_order])[
                n_eligible_lists
            ]
            np.subtract.at(upper_bounds, seen_docs, max_gains[seen_lists])

            current_top_k = _select_top_k(candidates, lower_bounds, top_k)
            threshold = lower_bounds[current_top_k[-1]]
            wins_tie = candidates <= current_top_k[-1]
            max_scores = upper_bounds[candidates]
            candidates = candidates[
                (max_scores >= min_score) & (max_scores + wins_tie > threshold)
            ]
            unresolved = candidates[upper_bounds[candidates] > lower_bounds[candidates]]
            if not len(unresolved):
                top_docs = current_top_k[lower_bounds[current_top_k] >= min_score]
                return top_docs, lower_bounds[top_docs]

            n_eligible_docs = np.searchsorted(
                np.sort(min_impacts[unresolved]), next_impacts, "right"
            )
            matched_lists = seen_lists[np.isin(seen_docs, unresolved, kind="table")]
            needs_read = n_eligible_docs > np.bincount(
                matched_lists, minlength=len(next_impacts)
            )
            read_size *= _READ_GROWTH_FACTOR

    def _advance(self, read_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors and return the list index and position of each posting read."""
        steps = np.minimum(read_sizes, self.ends - self.cursors)
        list_idx, offset = expand_ranges(steps)
        posting_idx = self.cursors[list_idx] + offset
        self.cursors = self.cursors + steps
        return list_idx, posting_idx


def _select_top_k(
    sorted_docs: np.ndarray, scores: np.ndarray, top_k: int
) -> np.ndarray:
    """Return the top k of ``sorted_docs`` by descending score, keeping input order for ties."""
    doc_scores = scores[sorted_docs]
    if len(doc_scores) > top_k:
        sorted_docs = sorted_docs[
            doc_scores >= np.partition(doc_scores, -top_k)[-top_k]
        ]
    return sorted_docs[np.argsort(-scores[sorted_docs], kind="stable")[:top_k]]
