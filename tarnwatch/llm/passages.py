"""Remove paragraphs and passages that duplicate content from an earlier document.

Near-duplicate paragraphs are found with MinHash LSH over word shingles. Candidate pairs are
verified by exact Jaccard similarity, and each connected component is kept only in its first
document. A paragraph shorter than a shingle matches paragraphs with the same words.

LSH cannot detect a passage embedded in otherwise different paragraphs, since those paragraphs
remain dissimilar. Such passages are found by exact matching of content-defined windows (winnowing:
Schleimer, Wilkerson and Aiken, 2003), which are selected consistently wherever the passage occurs.
Matching windows are only seeds: each is extended word by word to the longest match with any
earlier document. Shingles, paragraphs and windows are compared by 64-bit hashes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tarnwatch.errors import InputError
from tarnwatch.llm.agreement import (
    DOC_KEY_STRUCT,
    find_longest_context_matches,
    to_doc_sort_keys,
    sort_key,
)
from tarnwatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    prefix_sums,
    to_struct_array,
    expand_ranges,
)
from tarnwatch.llm.components import with_group_representative
from tarnwatch.llm.documents import (
    DOC_KEY_COLUMNS,
    attach_results,
    join_distinct_documents,
    select_keyed_text,
    join_results,
    merge_spans,
    prefilter_by_doc_id,
)
from tarnwatch.llm.minhash import Banding, find_band_collisions, find_verified_links
from tarnwatch.llm.repeats import find_repeated_rows
from tarnwatch.llm.texts import NON_SPACE, Words, map_texts
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.skew import fan_out_join
from tarnwatch.runtime import materialize, passing_table
from tarnwatch.sources.outputs import Outputs

# Shorter duplicates, such as a closing brace or the answer "Yes.", also occur in unrelated texts.
MIN_CUT_WORDS = 26

# Size limit for the per-task caches used to skip duplicate paragraphs and contexts.
_MAX_CACHE_SIZE = 2**18

_OCCURRENCE_COLUMNS = "doc_id, text_hash, start, end"
_UNITS_SCHEMA = (
    "paragraphs array<struct<node: bigint, start: int, end: int, bands: array<bigint>>>, "
    "windows array<struct<node: bigint, start: int, end: int, word: int>>"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_CONTEXTS_SCHEMA = (
    "contexts array<struct<node: bigint, start: int, end: int,"
    " side: int, is_asked: boolean, context: binary, sort_key: binary>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for duplicate detection.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Every non-blank line is a paragraph,
    as is a run of lines with fewer than ``min_words`` words each, such as hard-wrapped text.

    Two paragraphs match if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``similarity``; a pair exactly at the threshold is detected with probability
    ``recall``. A verbatim passage is always detected if it has at least ``passage_words`` words,
    and never if it has fewer than ``min_words``. Detected passages are matched in full.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    min_words: int = 26
    passage_words: int = 50

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.shingle_words
            <= self.min_words
            <= self.passage_words
            < 2 * self.min_words
        ):
            raise InputError(
                "Need shingle_words <= min_words <= passage_words < 2 * min_words."
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a passage can extend beyond its outermost window."""
        return self.passage_words - self.min_words


def find_repeats(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Find every occurrence of a duplicated paragraph or passage, scanning each text in full.

    Returns ``doc_id``, ``text_hash``, the UTF-8 byte offsets ``start`` and ``end``, the ``kind``
    (``paragraph`` or ``passage``), a ``class_id`` shared by all duplicates, and ``is_first``.
    ``is_first`` flags the occurrences in the class's document with the lowest id (nulls first), so
    content repeated only within one document is retained. A passage is returned as overlapping
    windows that together cover it.

    Null and empty texts produce no occurrences, duplicate rows count as one document, other columns
    are not read, and empty input returns no rows.
    """
    keyed_docs = select_keyed_text(docs)
    scratch_writer = Outputs(docs.sparkSession)
    banding = Banding.tuned(matching.similarity, matching.recall)
    sketch_fn = partial(_sketch_texts, matching=matching, banding=banding, banded=set())
    with passing_table(map_texts(keyed_docs, sketch_fn, _UNITS_SCHEMA)) as units:
        windows = _explode_units(units, "windows", "node", "start", "end", "word")
        seeds = find_repeated_rows(windows, ["node"], DOC_KEY_COLUMNS)
        collisions = find_band_collisions(
            _explode_units(units, "paragraphs", "node", "bands")
        )
        candidates = scratch_writer.table(
            "suspects", _find_candidate_paragraphs(units, collisions)
        )

    lsh_candidates = candidates.filter("collides")
    with passing_table(
        _build_shingle_sets(keyed_docs, lsh_candidates, matching.shingle_words)
    ) as shingle_sets:
        edges = materialize(
            find_verified_links(collisions, shingle_sets, matching.similarity)
        )
    grouped = with_group_representative(candidates, edges, _OCCURRENCE_COLUMNS)

    location_columns = (*DOC_KEY_COLUMNS, "start", "end")
    paragraph_matches = select_columns(
        grouped.filter("group_size > 1"),
        *location_columns,
        kind="'paragraph'",
        class_id="xxhash64(leader)",
        is_first="doc_id <=> leader.doc_id AND text_hash = leader.text_hash",
    )
    passage_matches = select_columns(
        seeds.drop("word", "first_place").unionByName(
            _extend_seeds(keyed_docs, seeds, matching)
        ),
        *location_columns,
        kind="'passage'",
        class_id="node",
        is_first="first_owner",
    )
    return paragraph_matches.union(passage_matches)


def remove_repeats(
    docs: DataFrame,
    matching: MatchConfig = MatchConfig(),
    min_cut_words: int = MIN_CUT_WORDS,
) -> DataFrame:
    """Remove the duplicates found by :func:`find_repeats` from all but their first document.

    Duplicate spans separated only by whitespace are grouped. A group is removed if it has at least
    ``min_cut_words`` words or covers the whole text, so a short line is only removed together with
    the content around it.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the ``removed`` ranges
    (UTF-8 byte offsets into the original), the duplicate ranges that were kept (``spared``), and
    ``has_repeats``, which is also true for the first document. Whitespace on one side of a removed
    span is dropped too, so a paragraph is removed with its line break.

    Texts with nothing to remove, including nulls, are unchanged, and long texts are not truncated.
    Duplicate rows get identical results, other columns are not read, and empty input returns no
    rows.
    """
    repeats = with_columns(
        find_repeats(docs, matching), start="IF(is_first, NULL, start)"
    )
    annotated = select_columns(
        attach_results(docs.select("doc_id", "text"), merge_spans(repeats)),
        "doc_id",
        repeated="coalesce(spans, array())",
        has_repeats="spans IS NOT NULL",
        is_null="doc.text IS NULL",
        text="doc.text",
    )
    spans_type = "array<struct<start: int, end: int>>"
    schema = f"rest binary, removed {spans_type}, spared {spans_type}"
    deduped = map_texts(
        annotated, partial(_remove_spans, min_words=min_cut_words), schema, "repeated"
    )
    decoded = with_columns(deduped, text="IF(is_null, NULL, string(rest))")
    return decoded.select("doc_id", "text", "removed", "spared", "has_repeats")


def _explode_units(units: DataFrame, column: str, *fields: str) -> DataFrame:
    arrays = select_columns(
        units, *DOC_KEY_COLUMNS, **{field: f"{column}.{field}" for field in fields}
    )
    return arrays.selectExpr(
        *DOC_KEY_COLUMNS, f"inline(arrays_zip({', '.join(fields)}))"
    )


def _find_candidate_paragraphs(units: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return occurrences of paragraphs that repeat or have an LSH band collision (``collides``)."""
    paragraphs = _explode_units(units, "paragraphs", "node", "start", "end")
    node_refs = select_columns(paragraphs, "node", collides="false").union(
        select_columns(collisions, "node", collides="true")
    )
    node_stats = aggregate_by(
        node_refs, ["node"], collides="bool_or(collides)", n_mentions="count(*)"
    )
    return fan_out_join(
        paragraphs, node_stats.filter("n_mentions > 1").drop("n_mentions"), ["node"]
    )


def _find_boundary_seeds(seeds: DataFrame, matching: MatchConfig) -> DataFrame:
    """Find seeds near the boundary of a seeded range, excluding those in their first document.

    ``side`` (-1 for left, 1 for right) is the direction in which the passage may extend beyond all
    seeds.
    """
    later_seeds = (
        seeds.filter("NOT first_owner")
        .select(*DOC_KEY_COLUMNS, "node", "word")
        .distinct()
    )
    window_spec = f"PARTITION BY {', '.join(DOC_KEY_COLUMNS)} ORDER BY word"
    with_boundaries = with_columns(
        later_seeds,
        opens=f"(word - lag(word) OVER ({window_spec}) <= {matching.min_words}) IS NOT TRUE",
        closes=f"(lead(word) OVER ({window_spec}) - word <= {matching.min_words}) IS NOT TRUE",
    )
    margin = max(matching.reach - 1, 0)
    with_sides = with_columns(
        with_boundaries,
        is_left=f"bool_or(opens) OVER ({window_spec} RANGE BETWEEN {margin} PRECEDING AND CURRENT ROW)",
        is_right=f"bool_or(closes) OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND {margin} FOLLOWING)",
    )
    side_expr = "explode(sequence(IF(is_left, -1, 1), IF(is_right, 1, -1), 2))"
    return select_columns(
        with_sides.filter("is_left OR is_right"),
        *DOC_KEY_COLUMNS,
        "node",
        "word",
        side=side_expr,
    )


def _extend_seeds(
    keyed_docs: DataFrame, seeds: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Extend each boundary seed outward over the adjacent words that are also duplicated.

    Seeds are compared with all earlier occurrences, since the first may not be the longest match.
    """
    queries = materialize(_find_boundary_seeds(seeds, matching))
    query_sides = aggregate_by(
        queries, ["node", "side"], latest=f"max({DOC_KEY_STRUCT})"
    )
    occurrences = fan_out_join(
        seeds.select(*DOC_KEY_COLUMNS, "node", "word"), query_sides, ["node"]
    )
    request_expr = "4L * word + 2 * int(side > 0)"
    requests = select_columns(
        occurrences.filter(f"{DOC_KEY_STRUCT} < latest"),
        *DOC_KEY_COLUMNS,
        part=request_expr,
    ).union(select_columns(queries, *DOC_KEY_COLUMNS, part=f"{request_expr} + 1"))
    doc_requests = materialize(
        aggregate_by(requests, DOC_KEY_COLUMNS, parts="collect_set(part)")
    )
    reader = _ContextReader(matching)
    contexts = map_texts(
        join_distinct_documents(keyed_docs, doc_requests),
        reader.contexts,
        _CONTEXTS_SCHEMA,
        "parts",
        *DOC_KEY_COLUMNS,
    )
    return select_columns(
        find_longest_context_matches(
            contexts.selectExpr(*DOC_KEY_COLUMNS, "inline(contexts)")
        ),
        *DOC_KEY_COLUMNS,
        "node",
        start="IF(side < 0, start - n_bytes, start)",
        end="IF(side > 0, end + n_bytes, end)",
        first_owner="false",
    )


class _ContextReader:
    """Per-task reader for the text adjacent to windows.

    Among identical reference (non-query) contexts, only the earliest document's is needed.
    """

    def __init__(self, matching: MatchConfig):
        self._matching = matching
        self._earliest: dict[int, tuple] = {}

    def contexts(
        self, texts: Sequence[bytes], requests: pa.ListArray, *doc_key_arrays: pa.Array
    ) -> list[pa.Array]:
        """Return the requested windows, each with up to ``reach`` words of context on one side.

        Left contexts are reversed so that every context reads outward from its window. A request
        packs the index of the window's first word with two low bits: the side (bit 1) and whether
        the window is a query to extend (bit 0).
        """
        matching = self._matching
        words = Words.find(texts, NON_SPACE)
        text_idx, _ = expand_ranges(requests.value_lengths().to_numpy())
        packed = requests.flatten().to_numpy()
        first = words.bounds[text_idx] + (packed >> 2)
        is_right = packed >> 1 & 1
        last = first + matching.min_words - 1
        leftmost = np.maximum(
            first - matching.reach * (1 - is_right), words.bounds[text_idx]
        )
        rightmost = np.minimum(
            last + matching.reach * is_right, words.bounds[text_idx + 1] - 1
        )
        starts, ends = words.starts[leftmost], words.ends[rightmost]

        doc_keys = to_doc_sort_keys(*doc_key_arrays)
        spans = zip(
            text_idx.tolist(), is_right.tolist(), starts.tolist(), ends.tolist()
        )
        is_new = [
            self._is_new(doc_keys[i], side, words.data[lo:hi])
            for i, side, lo, hi in spans
        ]
        selected = np.flatnonzero(np.array(is_new, bool) | packed & 1)

        starts = np.where(is_right, words.ends[last], starts)[selected].tolist()
        ends = np.where(is_right, ends, words.starts[first])[selected].tolist()
        sides = (2 * is_right[selected] - 1).astype(np.int32)
        context_bytes = [
            words.data[lo:hi][::side]
            for lo, hi, side in zip(starts, ends, sides.tolist())
        ]
        context, keys = (
            pa.array(values, pa.binary())
            for values in (context_bytes, map(sort_key, context_bytes))
        )
        context = pc.if_else(
            pc.equal(*map(pc.binary_length, (context, keys))), None, context
        )
        hashes = words.hashes()
        shingles = _hash_shingles(hashes, matching.shingle_words)
        build_units = _make_unit_builder(
            words, hashes, shingles, matching.shingle_words
        )
        extra_fields = {
            "side": sides,
            "is_asked": packed[selected] & 1 == 1,
            "context": context,
            "sort_key": keys,
        }
        return [build_units(first[selected], last[selected] + 1, **extra_fields)]

    def _is_new(self, doc_key: tuple, side: int, span_bytes: bytes) -> bool:
        cache_key = xxhash.xxh3_64_intdigest(span_bytes, side)
        if self._earliest.get(cache_key, doc_key) < doc_key:
            return False
        if len(self._earliest) >= _MAX_CACHE_SIZE:
            self._earliest.clear()
        self._earliest[cache_key] = doc_key
        return True


def _build_shingle_sets(
    keyed_docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the distinct shingles of each candidate ``node`` from one of its occurrences."""
    representatives = aggregate_by(
        candidates, ["node"], place=f"min(struct({_OCCURRENCE_COLUMNS}))"
    )
    spans_expr = "collect_list(struct(node, start, end))"
    doc_spans = materialize(
        aggregate_by(
            representatives.select("node", "place.*"), DOC_KEY_COLUMNS, parts=spans_expr
        )
    )

    def compute_shingle_sets(
        texts: Sequence[bytes], span_lists: pa.ListArray
    ) -> list[pa.Array]:
        texts_with_spans = zip(texts, span_lists.to_pylist())
        words = Words.find(
            [
                text[s["start"] : s["end"]]
                for text, spans in texts_with_spans
                for s in spans
            ],
            NON_SPACE,
        )
        span_shingles = np.split(
            _hash_shingles(words.hashes(), shingle_words).view(np.int64),
            words.bounds[1:-1],
        )
        shingle_sets = [
            np.unique(hashes[: len(hashes) - shingle_words + 1])
            for hashes in span_shingles
        ]
        structs = to_struct_array(
            node=span_lists.flatten().field("node"), shingles=pa.array(shingle_sets)
        )
        return [
            to_list_array(prefix_sums(span_lists.value_lengths().to_numpy()), structs)
        ]

    source_docs = join_results(
        prefilter_by_doc_id(keyed_docs, doc_spans), doc_spans
    ).filter("parts IS NOT NULL")
    schema = "sets array<struct<node: bigint, shingles: array<bigint>>>"
    shingled = map_texts(
        source_docs.select("text", "parts"), compute_shingle_sets, schema, "parts"
    )
    return shingled.selectExpr("inline(sets)").dropDuplicates(["node"])


def _hash_shingles(hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hash the shingle starting at each word, including those that cross a text boundary."""
    padded = np.append(hashes, np.zeros(shingle_words, np.uint64))
    shingles = np.zeros(len(hashes), np.uint64)
    for offset in range(shingle_words):
        shingles = shingles * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    return mix64(shingles)


def _hash_phrases(
    hashes: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive hash of the words in each range."""
    phrase_idx, position = expand_ranges(stop - first)
    terms = mix64(
        hashes[first[phrase_idx] + position] + position.view(np.uint64) * GOLDEN_GAMMA
    )
    return np.diff(prefix_sums(terms, np.uint64)[prefix_sums(stop - first)])


def _make_unit_builder(
    words: Words, hashes: np.ndarray, shingles: np.ndarray, shingle_words: int
) -> Callable[..., pa.Array]:
    """Return a function that converts word ranges to per-text lists of hashes and byte offsets.

    The ranges must be ordered by text.
    """
    shingle_sums = prefix_sums(shingles, np.uint64)
    text_indices = words.text_numbers()
    shingle_overlap = shingle_words - 1

    def build_units(
        first: np.ndarray, stop: np.ndarray, **extra_fields: pa.Array
    ) -> pa.Array:
        offsets = words.offsets[text_indices[first]]
        nodes = (
            shingle_sums[np.maximum(stop - shingle_overlap, first)]
            - shingle_sums[first]
        )
        is_short = stop - first < shingle_words
        nodes[is_short] = _hash_phrases(hashes, first[is_short], stop[is_short])
        structs = to_struct_array(
            node=nodes.view(np.int64),
            start=(words.starts[first] - offsets).astype(np.int32),
            end=(words.ends[stop - 1] - offsets).astype(np.int32),
            **extra_fields,
        )
        return to_list_array(np.searchsorted(offsets, words.offsets), structs)

    return build_units


def _sketch_texts(
    texts: Sequence[bytes], matching: MatchConfig, banding: Banding, banded: set[int]
) -> list[pa.Array]:
    """Extract each text's paragraphs, with their LSH band keys, and its winnowed windows.

    Band keys are omitted for paragraphs already in the task's ``banded`` cache.
    """
    words = Words.find(texts, NON_SPACE)
    hashes = words.hashes()
    shingles = _hash_shingles(hashes, matching.shingle_words)
    build_units = _make_unit_builder(words, hashes, shingles, matching.shingle_words)
    shingle_overlap = matching.shingle_words - 1

    first, stop = _find_paragraph_ranges(words, matching)
    nodes = build_units(first, stop).flatten().field("node").to_numpy().tolist()
    needs_bands = (stop - first > shingle_overlap) & np.array(
        [node not in banded for node in nodes], bool
    )
    if len(banded) >= _MAX_CACHE_SIZE:
        banded.clear()
    banded.update(nodes)
    band_keys = banding.keys(
        shingles, first[needs_bands], stop[needs_bands] - shingle_overlap
    )
    bands = to_list_array(prefix_sums(needs_bands) * banding.n_bands, band_keys.ravel())
    anchors = _select_window_anchors(words, shingles, matching)
    word_offsets = (anchors - words.bounds[words.text_numbers()[anchors]]).astype(
        np.int32
    )
    windows = build_units(anchors, anchors + matching.min_words, word=word_offsets)
    return [build_units(first, stop, bands=bands), windows]


def _find_paragraph_ranges(
    words: Words, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of all lines and runs of short lines, sorted by start."""
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_bounds = np.unique(np.searchsorted(words.starts, newlines))
    line_lengths = np.diff(line_bounds)
    shingle_overlap = matching.shingle_words - 1
    is_long = line_lengths >= matching.min_words
    run_bounds = np.unique(
        np.concatenate(
            [words.bounds, line_bounds[:-1][is_long], line_bounds[1:][is_long]]
        )
    )
    longest_line = np.maximum.reduceat(
        line_lengths, np.searchsorted(line_bounds, run_bounds[:-1])
    )
    # Skip runs dominated by a single line; otherwise the run and the line would match each other.
    longest_share = (longest_line - shingle_overlap) / np.maximum(
        np.diff(run_bounds) - shingle_overlap, 1
    )
    keep_run = (longest_line < np.diff(run_bounds)) & (
        longest_share < matching.similarity
    )
    first = np.concatenate([line_bounds[:-1], run_bounds[:-1][keep_run]])
    stop = np.concatenate([line_bounds[1:], run_bounds[1:][keep_run]])
    order = np.argsort(first, kind="stable")
    return first[order], stop[order]


def _select_window_anchors(
    words: Words, shingles: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Select window start positions by winnowing.

    In every span of ``passage_words`` words, pick the minimum shingle hash among the positions
    that leave room for a full window.
    """
    packed = (shingles >> 32 << 32 | np.arange(len(words), dtype=np.uint64)).view(
        np.int64
    )
    rolling_min = packed.copy()
    for offset in range(1, matching.passage_words - matching.min_words + 1):
        np.minimum(rolling_min[:-offset], packed[offset:], out=rolling_min[:-offset])
    anchors = rolling_min[words.remaining() >= matching.passage_words] % 2**32
    return anchors[np.diff(anchors, prepend=-1) > 0]


def _remove_spans(
    texts: Sequence[bytes], repeated: pa.ListArray, min_words: int
) -> list[pa.Array]:
    """Return the remaining text, removed spans and retained duplicate spans for each text."""
    classified = [
        _classify_spans(text, spans, min_words)
        for text, spans in zip(texts, repeated.to_pylist())
    ]
    removed, retained = (
        [by_removal[is_removed] for by_removal in classified]
        for is_removed in (True, False)
    )
    remaining_texts = pa.array(map(_apply_cuts, texts, removed), pa.binary())
    return [
        remaining_texts,
        pa.array(removed, _SPANS_TYPE),
        pa.array(retained, _SPANS_TYPE),
    ]


def _classify_spans(
    text: bytes, spans: list[dict[str, int]], min_words: int
) -> dict[bool, list]:
    """Split sorted duplicate spans into those to remove (``True``) and to retain (``False``).

    Spans separated only by whitespace are classified together.
    """
    groups, by_removal = [], {True: [], False: []}
    for span in spans:
        if not groups or text[groups[-1][-1]["end"] : span["start"]].strip():
            groups.append([])
        groups[-1].append(span)
    n_bytes = len(text.strip())
    for group in groups:
        group_text = text[group[0]["start"] : group[-1]["end"]]
        by_removal[
            len(group_text) == n_bytes
            or len(group_text.split(None, min_words)) >= min_words
        ] += group
    return by_removal


def _apply_cuts(text: bytes, cuts: list[dict[str, int]]) -> bytes:
    prefix_end, *segment_ends = (*(cut["start"] for cut in cuts), len(text))
    result = bytearray(text[:prefix_end])
    for cut, segment_end in zip(cuts, segment_ends):
        while result.endswith((b" ", b"\t")):
            result.pop()
        segment = text[cut["end"] : segment_end]
        result += segment.lstrip() if result.endswith(b"\n") or not result else segment
    return bytes(result)
