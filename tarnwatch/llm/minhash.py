"""MinHash LSH banding of shingle sets, with exact Jaccard verification of candidate pairs."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnwatch.errors import InputError
from tarnwatch.functions.values import literal
from tarnwatch.llm.arrays import GOLDEN_GAMMA, mix64
from tarnwatch.llm.components import union_find, with_component
from tarnwatch.llm.repeats import find_repeated_rows
from tarnwatch.llm.tiles import compare_in_tiles, find_largest_groups
from tarnwatch.operators.columns import (
    with_columns_no_inline,
    select_columns,
    aggregate_by,
)
from tarnwatch.operators.skew import (
    fan_out_join,
    lookup_join,
    shuffle_lookup_join,
    materialize_with_join_hint,
)
from tarnwatch.runtime import materialize, materialize_with_metrics

MAX_HASHES = 64

# A bucket with more members than this is considered hot. If its unresolved members also exceed this
# threshold, sets that cannot match any other member are pruned before the pairwise comparison.
CROWDED_ROWS = 256

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: the number of bands per signature and MinHash values per band."""

    n_bands: int
    band_hashes: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given similarity."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise InputError(
                "The similarity must lie in (0, 1] and the recall in (0, 1)."
            )
        for band_hashes in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // band_hashes + 1):
                if (banding := cls(n_bands, band_hashes)).collision_chance(
                    similarity
                ) >= recall:
                    return banding
        raise InputError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}."
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.band_hashes, self.n_bands)

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one row of band keys per shingle range. Ranges must be ascending and non-empty."""
        hash_ids = np.arange(1, self.n_bands * self.band_hashes + 1, dtype=np.uint64)
        multipliers = (mix64(hash_ids * GOLDEN_GAMMA) | 1).reshape(
            self.n_bands, self.band_hashes
        )
        boundaries = np.column_stack([starts, ends]).ravel()
        padded = np.append(shingles, np.uint64(0))
        keys = np.repeat(multipliers[:, :1], len(starts), axis=1)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[band] = mix64(
                keys[band] + np.minimum.reduceat(padded * multiplier, boundaries)[::2]
            )
        return keys.T.view(np.int64)


def find_band_collisions(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` rows for keys in ``bands`` shared by two or more distinct nodes."""
    node_buckets = select_columns(signatures, "node", bucket="explode(bands)")
    collisions = find_repeated_rows(node_buckets, ["bucket"], ["node"])
    return materialize(collisions.select("bucket", "node").distinct())


def find_verified_links(
    members: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting the bucket members that meet the similarity threshold.

    ``shingle_sets`` is a materialized table of each ``node`` and its distinct ``shingles``. Every
    member is first compared with its bucket's hub (the most representative set), which resolves a
    group of near-duplicates in linear time. Members still outside the bucket's largest connected
    component are then compared with the whole bucket.
    """
    members_with_hub = materialize(
        fan_out_join(members, _select_bucket_hubs(members, shingle_sets), ["bucket"])
    )
    pairs = select_columns(
        members_with_hub.filter("node != hub"), a="hub", b="node"
    ).distinct()
    hub_links = materialize(
        _filter_similar_pairs(materialize(pairs), shingle_sets, similarity)
    )

    unresolved = _find_unresolved_members(
        members_with_hub.filter("n_members > 2"), hub_links
    )
    candidates = _prune_dissimilar_sets(unresolved, shingle_sets, similarity).drop(
        "n_open"
    )
    candidate_sets = shingle_sets.join(
        materialize_with_join_hint(candidates.select("node").distinct()), "node"
    )
    candidates_with_shingles = fan_out_join(candidates, candidate_sets, ["node"])
    compare_fn = partial(_link_tile, similarity=similarity)
    return hub_links.union(
        compare_in_tiles(
            candidates_with_shingles, compare_fn, "a bigint, b bigint", "settled"
        )
    )


def _select_bucket_hubs(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return each bucket's ``n_members`` and ``hub``, the set with the most hot-bucket collisions.

    Ties go to the smallest set. Collisions rank ahead of size because a set central to a large
    cluster shares all its bands with it, while an excerpt that matches nothing in the cluster may
    be smaller but shares only some.
    """
    bucket_sizes = aggregate_by(members, ["bucket"], n_members="count(*)")
    hot_members = fan_out_join(
        members, bucket_sizes.filter(f"n_members > {CROWDED_ROWS}"), ["bucket"]
    )
    collision_counts = aggregate_by(hot_members, ["node"], n_met="sum(n_members)")
    node_stats = lookup_join(
        select_columns(shingle_sets, "node", size="size(shingles)"),
        collision_counts,
        ["node"],
    )
    hub_expr = "min(struct(-coalesce(n_met, 0), size, node)).node"
    members_with_stats = fan_out_join(members, node_stats, ["node"])
    return aggregate_by(
        members_with_stats, ["bucket"], hub=hub_expr, n_members="count(*)"
    )


def _filter_similar_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    # The hub join key can be skewed: a node has at most one hub per band, while a hub may be paired
    # with any number of members.
    member_sets = select_columns(shingle_sets, b="node", other="shingles").join(
        materialize_with_join_hint(pairs), "b"
    )
    hub_sets = select_columns(shingle_sets, "shingles", a="node").join(
        materialize_with_join_hint(pairs.select("a").distinct()), "a"
    )
    paired_sets = shuffle_lookup_join(member_sets, hub_sets, ["a"])
    overlaps = with_columns_no_inline(
        paired_sets, shared="size(array_intersect(shingles, other))"
    )
    jaccard_expr = "shared / (size(shingles) + size(other) - shared)"
    return overlaps.filter(f"{jaccard_expr} >= {literal(float(similarity))}").select(
        "a", "b"
    )


def _find_unresolved_members(
    members_with_hub: DataFrame, links: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, flagged ``settled`` if in the largest component."""
    components = materialize(
        with_component(members_with_hub.select("bucket", "node"), links)
    )
    unresolved_buckets = find_largest_groups(components, "component").filter(
        "n_open > 0"
    )
    members = fan_out_join(components, unresolved_buckets, ["bucket"])
    return materialize(
        select_columns(
            members, "bucket", "node", "n_open", settled="component = largest"
        )
    )


def _prune_dissimilar_sets(
    members: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Prune hot buckets of sets with too many shingles that no other member shares.

    Such a set cannot reach the similarity threshold with any member. This is common when many
    different paragraphs quote the same passage and land in the same buckets.
    """
    is_hot_expr = f"n_open > {CROWDED_ROWS}"
    hot_nodes, metrics = materialize_with_metrics(
        members.filter(is_hot_expr).select("node").distinct()
    )
    if not metrics.n_rows:
        return members
    hot_sets = shingle_sets.join(materialize_with_join_hint(hot_nodes), "node")
    shingles = select_columns(
        hot_sets, "node", size="size(shingles)", shingle="explode(shingles)"
    )
    shared_shingles = find_repeated_rows(shingles, ["shingle"], ["node"])
    shared_fractions = aggregate_by(
        shared_shingles, ["node"], share="count(*) / max(size)"
    )
    candidate_nodes = shared_fractions.filter(
        f"share >= {literal(float(similarity))}"
    ).select("node")
    hot_candidates = fan_out_join(
        members.filter(is_hot_expr), candidate_nodes, ["node"]
    )
    return materialize(members.filter(f"NOT {is_hot_expr}").unionByName(hot_candidates))


def _link_tile(tile: pa.Table, similarity: float) -> pa.Table:
    """Return a spanning forest of the tile's pairs with exact Jaccard at least ``similarity``."""
    shingle_sets = tile["shingles"].chunk(0)
    sizes = shingle_sets.value_lengths().to_numpy()
    _, shingle_ids, counts = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    batch_ids, col_indices = np.divmod(
        (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]], _SHINGLE_BATCH_SIZE
    )
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    for in_batch in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
        membership = np.zeros(
            (len(shingle_sets), col_indices[in_batch].max() + 1), np.float32
        )
        membership[row_indices[in_batch], col_indices[in_batch]] = 1
        intersections += membership @ membership.T
    adjacency = np.triu(
        intersections / (sizes[:, None] + sizes - intersections) >= similarity, 1
    )
    nodes = tile["node"].to_numpy()
    return pa.table(
        union_find(*(nodes[endpoints] for endpoints in np.nonzero(adjacency))),
        names=["a", "b"],
    )
