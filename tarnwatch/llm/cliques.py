"""Detect dense clusters of vectors so that their members need no pairwise comparison.

Any two vectors within half the threshold angle of the same centroid are guaranteed to be linked.
Such vectors form a clique, whose links can be counted without computing similarities. Centroids are
taken from the largest leaves. This is only an optimization: other pairs are still compared exactly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tarnwatch.llm import tiles
from tarnwatch.llm.arrays import matrix_to_list_array, normalize_by_dimension
from tarnwatch.operators.columns import select_columns, aggregate_by
from tarnwatch.runtime import materialize_with_metrics

# Maximum number of leaves searched for a centroid, and the approximate sample size per leaf.
MAX_CENTRES = 2048
NUM_WITNESSES = 64

NO_CLIQUE = -1

# Excludes pairs from cliques when rounding error could put them on either side of the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit centroids (``centres``) and the minimum cosine to join their cliques (``admission``)."""

    centres: list[np.ndarray]
    admission: float

    @classmethod
    def find(cls, members: DataFrame, min_cosine: float) -> "Cliques":
        """Find cliques in rows of ``bucket``, ``node`` and ``embedding``, largest leaves first."""
        threshold = math.sqrt((1 + min_cosine) / 2) + _EPSILON
        centroids = []
        for _, candidates in normalize_by_dimension(
            _find_dense_centroids(members, min_cosine)
        ):
            is_covered = np.zeros(len(candidates), bool)
            for i, centroid in enumerate(candidates):
                if not is_covered[i]:
                    centroids.append(centroid)
                    is_covered |= candidates @ centroid >= threshold
        return cls(centroids, threshold)

    def numbers(self, embeddings: pa.ListArray) -> pa.Array:
        """Return the id of the first matching clique for each vector, or :data:`NO_CLIQUE`."""
        clique_ids = np.full(len(embeddings), NO_CLIQUE, np.int32)
        for row_indices, unit_vectors in normalize_by_dimension(embeddings):
            for clique_id, centroid in reversed(list(enumerate(self.centres))):
                if len(centroid) == unit_vectors.shape[1]:
                    clique_ids[
                        row_indices[unit_vectors @ centroid >= self.admission]
                    ] = clique_id
        return pa.array(clique_ids)


def count_clique_links(vectors: DataFrame) -> DataFrame:
    """Return each clique ``node`` with its ``root`` and ``n_near``, the other nodes' row count."""
    members = vectors.filter(f"clique != {NO_CLIQUE}").select(
        "clique", "node", "n_copies"
    )
    totals = aggregate_by(members, ["clique"], root="min(node)", n_rows="sum(n_copies)")
    # Safe to broadcast: there are at most MAX_CENTRES cliques.
    joined_df = members.join(broadcast(totals), "clique")
    return select_columns(joined_df, "node", "root", n_near="n_rows - n_copies")


def _find_dense_centroids(members: DataFrame, min_cosine: float) -> pa.ListArray:
    """Estimate the centroid of the densest cluster in each of the largest leaves."""
    leaf_sizes = aggregate_by(members, ["bucket"], n_members="count(*)")
    leaves_by_size = leaf_sizes.filter(f"n_members > {tiles.BLOCK_ROWS}").orderBy(
        desc("n_members"), "bucket"
    )
    largest_leaves, metrics = materialize_with_metrics(
        leaves_by_size.limit(MAX_CENTRES)
    )
    if not metrics.n_rows:
        return pa.array([], pa.list_(pa.float64()))

    def compute_centroid(leaf: pa.Table) -> pa.Table:
        [(_, unit_vectors)] = normalize_by_dimension(leaf["embedding"].combine_chunks())
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine
        centroid = unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].mean(
            axis=0, keepdims=True
        )
        return leaf.select(["n_members", "bucket"])[:1].append_column(
            "centre", matrix_to_list_array(centroid)
        )

    leaf_members = members.select("bucket", "node", "embedding").join(
        broadcast(largest_leaves), "bucket"
    )
    sample_df = leaf_members.filter(
        f"pmod(xxhash64(bucket, node), n_members) < {NUM_WITNESSES}"
    )
    schema = "n_members bigint, bucket bigint, centre array<double>"
    centroids = (
        sample_df.groupBy("bucket").applyInArrow(compute_centroid, schema).toArrow()
    )
    sorted_centroids = centroids.sort_by(
        [("n_members", "descending"), ("bucket", "ascending")]
    )
    return sorted_centroids["centre"].combine_chunks()
