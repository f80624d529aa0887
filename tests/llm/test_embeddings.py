"""Tests that the forest finds the same pairs as brute force and none below the cosine threshold."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarnwatch.llm import cliques, embeddings, jobs, tiles
from tarnwatch.llm.arrays import matrix_to_list_array
from tests.llm.support import connected_components, table
from tests.support import INF, NAN, rows_of

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def set_skew_threshold(monkeypatch, n_rows: int) -> None:
    monkeypatch.setattr(tiles, "BLOCK_ROWS", n_rows)
    monkeypatch.setattr(embeddings, "CROWDED_ROWS", n_rows)


def assert_matches_brute_force(spark, vectors: np.ndarray, **options) -> None:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert rows_of(embeddings.embedding_groups(df, **options)) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_high_recall_just_above_threshold_and_no_matches_below(spark, tmp_path):
    rng = np.random.default_rng(0)
    near = unit(rng.normal(size=(1000, 64)))
    far = unit(rng.normal(size=(500, 64)))
    vectors = np.vstack(
        [
            near,
            make_vectors_at_cosine(near, 0.9501, rng),
            far,
            make_vectors_at_cosine(far, 0.9499, rng),
        ]
    )
    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    _, n_links = np.array(rows_of(jobs.embedding_dedup(spark, str(tmp_path)))).T[:2]
    assert n_links[:2000].mean() > 0.99
    assert (n_links[:2000].max(), n_links[2000:].max()) == (1, 0)


@pytest.mark.parametrize("n_rows", [10**5, 10**9])
def test_tree_depth_scales_with_row_count_and_preserves_recall(n_rows):
    rng = np.random.default_rng(1)
    vectors = unit(rng.normal(size=(600, 64)))
    forest = embeddings.plan_forest(
        matrix_to_list_array(vectors), n_rows, 0.95, 0.99, 256, seed=0
    )
    assert 0 <= forest.depth - math.log2(n_rows / 256) < 4
    sides = (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    left_leaves, right_leaves = (
        forest.leaves(matrix_to_list_array(side)).to_pylist() for side in sides
    )
    assert (
        np.mean([not set(a).isdisjoint(b) for a, b in zip(left_leaves, right_leaves)])
        > 0.975
    )
    assert np.mean([len(leaves) for leaves in left_leaves]) > forest.n_trees


def test_skewed_leaves_and_duplicates_match_brute_force(spark, monkeypatch):
    set_skew_threshold(monkeypatch, 40)
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + rng.normal(0, 0.22, (150, 16))
    vectors = np.vstack(
        [cluster, np.repeat(cluster[:2], 40, axis=0), rng.normal(size=(200, 16))]
    )
    assert_matches_brute_force(spark, vectors, recall=1 - 1e-9, leaf_rows=30)


@pytest.mark.parametrize("max_centres", [1, cliques.MAX_CENTRES])
def test_adjacent_clusters_and_border_points_match_brute_force(
    spark, monkeypatch, max_centres
):
    set_skew_threshold(monkeypatch, 100)
    monkeypatch.setattr(cliques, "MAX_CENTRES", max_centres)
    rng = np.random.default_rng(3)
    centre = unit(rng.normal(size=(1, 16)))
    centroids = (centre, make_vectors_at_cosine(centre, 0.95, rng), -centre)
    clusters = [centroid + rng.normal(0, 0.02, (120, 16)) for centroid in centroids]
    border_points = centre + rng.normal(0, 0.06, (40, 16))
    vectors = np.vstack(
        [*clusters, border_points, clusters[0][:10], rng.normal(size=(100, 16))]
    )
    assert_matches_brute_force(spark, vectors, recall=1 - 1e-9)


def test_dense_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch, tile_rows
):
    set_skew_threshold(monkeypatch, 40)
    rng = np.random.default_rng(4)
    cluster = unit(rng.normal(size=(1, 32))) + rng.normal(0, 0.01, (600, 32))
    assert_matches_brute_force(spark, cluster)
    assert sum(tile_rows) < len(cluster)


@pytest.mark.parametrize("levels", [0, 3, 6])
def test_branches_encode_same_leaves_regardless_of_batching_and_passes(levels):
    vectors = matrix_to_list_array(np.random.default_rng(5).normal(size=(200, 24)))
    forest = embeddings.plan_forest(vectors, 10**9, 0.95, 0.99, 256, seed=0)
    passes = (range(3), range(3, forest.n_trees))
    for i, leaves in enumerate(forest.leaves(vectors).to_pylist()):
        vector = vectors.slice(i, 1)
        branches = [
            branch
            for trees in passes
            for branch in forest.branches(vector, trees, levels)[0]
        ]
        assert leaves == [
            (branch["branch"].as_py() << levels) + bit
            for branch in branches
            for bit in range(64)
            if branch["reached"].as_py() >> bit & 1
        ]


def test_multi_pass_search_matches_brute_force_and_bounds_branch_size(
    spark, monkeypatch
):
    set_skew_threshold(monkeypatch, 60)
    rng = np.random.default_rng(6)
    cluster = rng.normal(size=16) + rng.normal(0, 0.1, (300, 16))
    scattered = unit(rng.normal(size=(150, 16)))
    vectors = np.vstack(
        [cluster, scattered, make_vectors_at_cosine(scattered, 0.96, rng)]
    )
    monkeypatch.setattr(embeddings, "PASS_BYTES", 5 * vectors.nbytes)
    monkeypatch.setattr(embeddings, "BRANCH_BYTES", vectors[:120].nbytes)
    original_spread = embeddings.spread
    max_branch_sizes = []

    def spy_spread(df, key: str):
        max_branch_sizes.append(df.groupBy(key).count().agg(F.max("count")).first()[0])
        return original_spread(df, key)

    monkeypatch.setattr(embeddings, "spread", spy_spread)
    assert_matches_brute_force(spark, vectors, recall=1 - 1e-7, leaf_rows=30)
    assert len(max_branch_sizes) > 1 and max(max_branch_sizes) <= 120


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, -INF]]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 2.0])]
    rows += [(20, [1e300, 2e300]), (21, [1e-300, 2e-300])]
    rows += [(30, [1.0, 2.0, 0.0]), (30, [1.0, 2.0, 0.0]), (40, [-1.0, -2.0])]
    conflicting_columns = dict.fromkeys(
        ["node", "content", "n_links", "kept", "leaves"], lit("extra")
    )
    vectors = table(spark, rows, VECTOR_SCHEMA).withColumns(conflicting_columns)
    assert rows_of(embeddings.embedding_groups(vectors)) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            *[(30, 1, 30, True)] * 2,
            (40, 0, 40, True),
        ],
    ]
    assert embeddings.embedding_groups(table(spark, [], VECTOR_SCHEMA)).isEmpty()
