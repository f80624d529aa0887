"""Groups near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Neighbours are found by multi-index hashing (Norouzi, Punjani and Fleet, 2012). The 64 bits are split
into segments, each with a hash table of the distinct fingerprints. Two close fingerprints must be
even closer in some segment, so each probes a small Hamming ball around its segments, fetches those
buckets (cells) and verifies the full distance. Oversized cells are recursively indexed on their
remaining bits, which keeps fetched cells small without missing any pair.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tarnwatch.errors import InputError
from tarnwatch.functions.values import case_when
from tarnwatch.llm.arrays import prefix_sums, expand_ranges
from tarnwatch.llm.components import spanning_links, with_group_representative
from tarnwatch.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_ORDER_FIELDS,
    attach_results,
    select_keyed_text,
    exclude_documents,
)
from tarnwatch.llm.texts import NON_SPACE, Words, map_texts
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    records,
    aggregate_by,
)
from tarnwatch.operators.skew import fan_out_join, lookup_join
from tarnwatch.runtime import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Cells with more fingerprints than this are re-indexed, unless only a few unindexed bits remain.
CELL_ROWS = 256
_MIN_SEGMENT_BITS = 8
_MAX_SUPPORTED_DISTANCE = 15

_HASH_SEED = 42
_CELL_KEY = ("indexed", "cell")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint`` of each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, duplicates included, so a tie leaves it unset. A text
    with fewer than ``shingle_words`` words is one shingle. Null and blank texts have fingerprint zero.
    """
    simhash_batch = partial(_simhash_texts, shingle_words=shingle_words)
    return map_texts(select_keyed_text(docs), simhash_batch, "fingerprint bigint")


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns the columns of :func:`compute_fingerprints` for each row, plus ``component_id`` (the
    group's minimum id), ``group_size`` (its row count) and ``is_leader`` (true for its representative).
    Duplicate rows get identical results. A null id is linked like any other, but is the leader only
    if all ids in its group are null. Other columns are not read, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise InputError("shingle_words must be at least 1.")
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words).withColumnRenamed(
            "fingerprint", "node"
        )
    )
    edges = spanning_links(find_hamming_neighbours(fingerprints, max_distance))
    return select_columns(
        with_group_representative(fingerprints, edges, DOC_ORDER_FIELDS),
        *DOC_KEY_COLUMNS,
        "group_size",
        "is_leader",
        fingerprint="node",
        component_id="leader.doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`simhash_groups`.

    If several rows share the leader's id and text, keep the one whose JSON serialization sorts first.
    """
    groups = simhash_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    doc_counts = aggregate_by(
        groups.filter("group_size > 1"), [*DOC_KEY_COLUMNS, "is_leader"], n="count(*)"
    )
    duplicates, metrics = materialize_with_metrics(
        doc_counts.filter("n > 1 OR NOT is_leader"),
        n_repeated_leaders="count_if(is_leader)",
    )
    unique_docs = exclude_documents(docs, duplicates)
    if not metrics.n_repeated_leaders:
        return unique_docs
    leader_copies = attach_results(docs, duplicates.filter("is_leader")).filter(
        "is_leader"
    )
    return unique_docs.union(
        aggregate_by(
            leader_copies, DOC_KEY_COLUMNS, doc="min_by(doc, to_json(doc))"
        ).select("doc.*")
    )


def find_hamming_neighbours(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return rows of a 64-bit ``node`` and its ``neighbours`` within Hamming distance ``max_distance``.

    Every pair of distinct values within that distance is listed in at least one direction.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise InputError(
            f"max_distance must lie between 0 and {_MAX_SUPPORTED_DISTANCE}."
        )
    # ``indexed`` is the bitmask a table is keyed on; a probe looks up those bits of ``target``.
    entries = select_columns(
        materialize(nodes.select("node").distinct()), "node", indexed="0L"
    )
    probes = with_columns(entries, target="node")
    masks, matches = [0], []
    while masks:
        entries = _index_fingerprints(entries, masks, max_distance)
        probes = _expand_probes(probes, masks, max_distance)
        cell_sizes = aggregate_by(entries, _CELL_KEY, n_members="count(*)")
        oversized_cells, metrics = materialize_with_metrics(
            cell_sizes.filter(
                f"n_members > {CELL_ROWS} AND bit_count(~indexed) > {_MIN_SEGMENT_BITS}"
            ),
            masks="collect_set(indexed)",
        )
        if masks := sorted(metrics.masks):
            join_sides = [
                materialize(lookup_join(df, oversized_cells, _CELL_KEY))
                for df in (entries, probes)
            ]
            matches.append(
                _verify_probes(
                    *(df.filter("n_members IS NULL") for df in join_sides), max_distance
                )
            )
            entries, probes = (df.filter("n_members IS NOT NULL") for df in join_sides)
        else:
            matches.append(_verify_probes(entries, probes, max_distance))
    return reduce(DataFrame.union, matches)


def _plan_segments(indexed: int, max_distance: int) -> list[tuple[int, list[int]]]:
    """Split the unindexed bits into segments, returning each one's mask and the bit flips to probe.

    The sum of ``radius + 1`` over all segments exceeds ``max_distance``, so by the pigeonhole
    principle two close values are within the radius in at least one segment. The number of segments
    is chosen so that no radius exceeds 1.
    """
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not indexed & bit
    ]
    n_segments = max(2, max_distance // 2 + 1)
    segments = []
    for i in range(min(n_segments, max_distance + 1)):
        bits = free_bits[
            len(free_bits) * i // n_segments : len(free_bits) * (i + 1) // n_segments
        ]
        radius = (max_distance - i) // n_segments
        segments.append((sum(bits), [0, *bits] if radius else [0]))
    return segments


def _index_fingerprints(
    entries: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Explode each fingerprint into one index entry per segment of its unindexed bits."""

    def build_table_masks(mask: int) -> str:
        return f"array({', '.join(f'{mask | segment}L' for segment, _ in _plan_segments(mask, max_distance))})"

    masks_expr = case_when(
        (f"indexed = {mask}L", build_table_masks(mask)) for mask in masks
    )
    return with_columns(
        select_columns(entries, "node", indexed=f"explode({masks_expr})"),
        cell="node & indexed",
    )


def _expand_probes(
    probes: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Expand each probe to every cell in the Hamming balls around the segments of its unindexed bits."""

    def build_bit_flips(mask: int) -> str:
        return records(
            {"keyed": f"{mask | segment}L", "flip": f"{flip}L"}
            for segment, flips in _plan_segments(mask, max_distance)
            for flip in flips
        )

    flips_expr = case_when(
        (f"indexed = {mask}L", build_bit_flips(mask)) for mask in masks
    )
    expanded = probes.selectExpr("node", "target", "indexed", f"inline({flips_expr})")
    # When two values differ in a bit, only the one with that bit set needs to probe for the other.
    pruned = expanded.filter("indexed != 0 OR node & flip = flip")
    flipped = select_columns(pruned, "node", target="target ^ flip", indexed="keyed")
    within_distance = flipped.filter(f"bit_count(node ^ target) <= {max_distance}")
    return with_columns(within_distance, cell="target & indexed")


def _verify_probes(
    entries: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    """Check the full Hamming distance between each probe and the fingerprints in its cell."""
    cells = aggregate_by(entries, _CELL_KEY, members="collect_list(node)")
    neighbours_expr = f"filter(members, other -> bit_count(node ^ other) BETWEEN 1 AND {max_distance})"
    candidates = fan_out_join(probes.select("node", *_CELL_KEY), cells, _CELL_KEY)
    return with_columns_no_inline(candidates, neighbours=neighbours_expr).select(
        "node", "neighbours"
    )


def _simhash_texts(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    words = Words.find([b" ".join(text.split()) for text in texts], NON_SPACE)
    n_words = np.diff(words.bounds)
    widths = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - widths + 1
    text_idx, shingle_idx = expand_ranges(n_shingles)
    first_word = words.bounds[text_idx] + shingle_idx
    byte_ranges = zip(
        memoryview(words.starts[first_word]),
        memoryview(words.ends[first_word + widths[text_idx] - 1]),
    )
    data, hash_fn = words.data, xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(data[a:b], _HASH_SEED) for a, b in byte_ranges),
        np.uint64,
        len(first_word),
    )

    nonempty_idx = np.flatnonzero(n_shingles)
    shingle_offsets = prefix_sums(n_shingles)[nonempty_idx]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[nonempty_idx[2 * bit_counts > n_shingles[nonempty_idx]]] |= (
            1 << bit
        )
    return [fingerprints.view(np.int64)]
