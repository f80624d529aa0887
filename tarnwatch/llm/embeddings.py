"""Group near-duplicate embeddings using a forest of random-projection spill trees.

Vectors that share a leaf (:mod:`tarnwatch.llm.spill_trees`) are compared exactly. A pair is counted
only in its lowest-numbered shared leaf, so each vector's links can be counted without materializing
the pairs.

Vectors are partitioned by the upper levels of a tree only, and one task compares all leaves of a
branch. Trees are processed in passes, each of which frees its shuffle files, so disk usage does not
grow with the number of trees. Oversized leaves are compared separately in tiles, which bounds the
branch size. A dense cluster of near-duplicates is known to be fully linked
(:mod:`tarnwatch.llm.cliques`), so it is only compared with the other vectors in its leaves.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer, inline_outer

from tarnwatch.errors import InputError
from tarnwatch.functions.values import is_finite
from tarnwatch.llm.arrays import normalize_by_dimension
from tarnwatch.llm.cliques import NO_CLIQUE, Cliques, count_clique_links
from tarnwatch.llm.components import union_find, with_group_representative
from tarnwatch.llm.samples import bottom_k_sample
from tarnwatch.llm.spill_trees import MAX_BRANCH_LEVELS, SpillForest, plan_forest
from tarnwatch.llm.tiles import compare_in_tiles, find_largest_groups
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    require_columns,
    aggregate_by,
)
from tarnwatch.operators.skew import fan_out_join, lookup_join, spread
from tarnwatch.runtime import freeing_shuffles, materialize, materialize_with_metrics

MIN_COSINE = 0.95
TARGET_RECALL = 0.995
LEAF_ROWS = 256

# Number of vectors sampled to choose the tree depth from their pairwise angles.
SAMPLE_ROWS = 1024

# A leaf with more vectors than this is oversized and is compared in tiles, outside its branch.
CROWDED_ROWS = 2048

# Size limits, in bytes of doubles, for one branch and for the data indexed by all trees in one pass.
# A branch always has at least one leaf, and a pass at least one tree.
BRANCH_BYTES = 128 * 2**20
PASS_BYTES = 64 * 2**20

_VECTOR_COLUMNS = ("node", "embedding", "n_copies", "clique")
_LINK_RESULT_SCHEMA = "node bigint, root bigint, n_near bigint"
_EMPTY_LINK_RESULT = pa.table(
    dict.fromkeys(["node", "root", "n_near"], np.empty(0, np.int64))
)


def embedding_groups(
    vectors: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    leaf_rows: int = LEAF_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``min_cosine``.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its
    own id). Similarities are computed in double precision, and no pair below the threshold is linked.

    Vectors that are null, empty or all zero, or contain a null, infinite or NaN element, are never
    linked, nor are vectors of different dimensions. Identical vectors are indexed once and are all
    linked, including in duplicate rows. ``component_id`` is null only if all ids in the group are
    null. Other columns are not read, and empty input returns no rows.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise InputError("min_cosine and recall must lie strictly between 0 and 1.")
    require_columns(vectors, ["vec_id", "embedding"], "embeddings")
    is_valid = (
        f"forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    )
    content_hash = "struct(xxhash64(embedding) AS high, xxhash64(size(embedding), embedding) AS low)"
    hashed_df = select_columns(
        vectors, "vec_id", "embedding", content=f"IF({is_valid}, {content_hash}, NULL)"
    )
    valid_df = hashed_df.filter("content IS NOT NULL")

    with freeing_shuffles(vectors.sparkSession):
        deduplicated_df = aggregate_by(
            valid_df, ["content"], embedding="first(embedding)", n_copies="count(*)"
        )
        nodes_df, metrics = materialize_with_metrics(
            with_columns(deduplicated_df, node="monotonically_increasing_id()"),
            n_bytes="coalesce(8 * sum(size(embedding)), 1)",
            row_bytes="coalesce(8L * max(size(embedding)), 1)",
        )
        sample_df = bottom_k_sample(
            select_columns(nodes_df, "embedding", draw="content.high"), SAMPLE_ROWS
        )
        sample = sample_df.toArrow()["embedding"].combine_chunks()
        forest = plan_forest(
            sample, metrics.n_rows, min_cosine, recall, leaf_rows, seed
        )
        search = _NeighbourSearch(
            forest, _max_branch_levels(forest, metrics.row_bytes), min_cosine
        )
        search_results = search.run(
            nodes_df.drop("content"), max(PASS_BYTES // metrics.n_bytes, 1)
        )

    degrees = aggregate_by(search_results, ["node"], n_near="sum(n_near)")
    nodes_with_degree = lookup_join(nodes_df.drop("embedding"), degrees, ["node"])
    link_counts = select_columns(
        nodes_with_degree,
        "content",
        "node",
        n_links="n_copies - 1 + coalesce(n_near, 0)",
    )
    members = materialize(
        fan_out_join(valid_df.drop("embedding"), link_counts, ["content"])
    )
    links = select_columns(search_results, a="node", b="root")
    grouped_df = with_group_representative(
        members, links, "vec_id IS NULL AS unnamed, vec_id"
    )
    valid_results = select_columns(
        grouped_df, "vec_id", "n_links", component_id="leader.vec_id"
    )
    invalid_results = select_columns(
        hashed_df.filter("content IS NULL"),
        "vec_id",
        n_links="0L",
        component_id="vec_id",
    )
    return with_columns(
        valid_results.union(invalid_results), kept="vec_id <=> component_id"
    )


def _max_branch_levels(forest: SpillForest, row_bytes: int) -> int:
    """Return the maximum number of levels per branch, assuming every leaf is at its size limit."""
    n_leaves = max(BRANCH_BYTES // (CROWDED_ROWS * row_bytes), 1)
    return min(n_leaves.bit_length() - 1, MAX_BRANCH_LEVELS, forest.depth)


@dataclass(frozen=True)
class _NeighbourSearch:
    """Similarity search over distinct vectors in a forest whose branches are ``levels`` deep."""

    forest: SpillForest
    levels: int
    min_cosine: float

    def run(self, vectors: DataFrame, trees_per_pass: int) -> DataFrame:
        """Return rows of ``node``, a partial link count ``n_near`` and a connected ``root``."""
        all_trees = range(self.forest.n_trees)
        oversized_masks, metrics = materialize_with_metrics(self._crowds(vectors))
        vectors = with_columns(vectors, clique=str(NO_CLIQUE))
        results = []
        if metrics.n_rows:
            vectors = self._with_cliques(vectors, oversized_masks)
            results.append(materialize(count_clique_links(vectors)))
        for first_tree in all_trees[::trees_per_pass]:
            assigned_df = self._in_branches(
                vectors, all_trees[first_tree : first_tree + trees_per_pass]
            )
            if metrics.n_rows:
                assigned_df = lookup_join(assigned_df, oversized_masks, ["branch"])
                results.append(materialize(self._compare_crowds(assigned_df)))
                assigned_df = with_columns(
                    assigned_df, reached="reached & ~coalesce(crowded, 0)"
                )
            results.append(
                materialize(self._compare_branches(assigned_df.filter("reached != 0")))
            )
        return reduce(DataFrame.union, results)

    def _crowds(self, vectors: DataFrame) -> DataFrame:
        """Return each ``branch`` that has oversized leaves, with their bitmask as ``crowded``."""

        @arrow_udf("array<bigint>")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return self.forest.leaves(embeddings)

        members = vectors.select(
            explode_outer(assign_leaves("embedding")).alias("leaf")
        )
        oversized_leaves = aggregate_by(members, ["leaf"], n_rows="count(*)").filter(
            f"n_rows > {CROWDED_ROWS}"
        )
        return aggregate_by(
            with_columns(oversized_leaves, branch=f"shiftright(leaf, {self.levels})"),
            ["branch"],
            crowded=f"bit_or(shiftleft(1L, int(leaf % {2**self.levels})))",
        )

    def _in_branches(self, vectors: DataFrame, trees: range) -> DataFrame:
        @arrow_udf("array<struct<branch: bigint, reached: bigint>>")
        def assign_branches(embeddings: pa.Array) -> pa.Array:
            return self.forest.branches(embeddings, trees, self.levels)

        # inline_outer stops Spark from evaluating the UDF a second time to filter out empty arrays.
        return vectors.select(
            *_VECTOR_COLUMNS, inline_outer(assign_branches("embedding"))
        )

    def _in_crowded_leaves(self, assigned_df: DataFrame) -> DataFrame:
        set_bits = f"filter(sequence(0, {2**self.levels - 1}), n -> getbit(reached & crowded, n) = 1)"
        members = with_columns(
            assigned_df.filter("reached & crowded != 0"), bit=f"explode({set_bits})"
        )
        return select_columns(
            members, *_VECTOR_COLUMNS, bucket=f"shiftleft(branch, {self.levels}) + bit"
        )

    def _with_cliques(
        self, vectors: DataFrame, oversized_masks: DataFrame
    ) -> DataFrame:
        assigned_df = self._in_branches(vectors, range(self.forest.n_trees))
        members = self._in_crowded_leaves(
            lookup_join(assigned_df, oversized_masks, ["branch"])
        )
        cliques = Cliques.find(members, self.min_cosine)
        if not cliques.centres:
            return vectors

        @arrow_udf("int")
        def assign_clique(embeddings: pa.Array) -> pa.Array:
            return cliques.numbers(embeddings)

        return materialize(vectors.withColumn("clique", assign_clique("embedding")))

    def _compare_branches(self, assigned_df: DataFrame) -> DataFrame:
        def compare_branch(branch: pa.Table) -> pa.Table:
            vectors = branch.select(_VECTOR_COLUMNS).combine_chunks()
            leaf_masks = branch["reached"].to_numpy()
            first_leaf = branch["branch"][0].as_py() << self.levels
            leaf_results = (
                self._links(vectors.take(row_indices), first_leaf + bit)
                for bit in range(2**self.levels)
                if len(row_indices := np.flatnonzero(leaf_masks >> bit & 1)) > 1
            )
            return pa.concat_tables(
                [_EMPTY_LINK_RESULT, *leaf_results]
            ).combine_chunks()

        members = spread(
            assigned_df.select(*_VECTOR_COLUMNS, "branch", "reached"), "branch"
        )
        return members.groupBy("branch").applyInArrow(
            compare_branch, _LINK_RESULT_SCHEMA
        )

    def _compare_crowds(self, assigned_df: DataFrame) -> DataFrame:
        def compare_tile(tile: pa.Table) -> pa.Table:
            is_diagonal = tile["low_block"][0] == tile["high_block"][0]
            block_ids = None if is_diagonal else tile["block"].to_numpy()
            return self._links(tile, tile["bucket"][0].as_py(), block_ids)

        members = self._in_crowded_leaves(assigned_df)
        largest_cliques = find_largest_groups(
            members.filter(f"clique != {NO_CLIQUE}"), "clique"
        )
        members = lookup_join(
            members, largest_cliques.select("bucket", "largest"), ["bucket"]
        )
        return compare_in_tiles(
            members, compare_tile, _LINK_RESULT_SCHEMA, settled="clique <=> largest"
        )

    def _links(
        self, vectors: pa.Table, leaf: int, block_ids: np.ndarray | None = None
    ) -> pa.Table:
        """Return the link count and component root of each vector with links counted in ``leaf``.

        If ``block_ids`` is given, only vectors from different blocks are paired.
        """
        embeddings = vectors["embedding"].chunk(0)
        [(_, unit_vectors)] = normalize_by_dimension(embeddings)
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= self.min_cosine, 1)
        clique_ids = vectors["clique"].to_numpy()
        if (clique_ids != NO_CLIQUE).any():
            adjacency &= (clique_ids[:, None] != clique_ids) | (clique_ids == NO_CLIQUE)
        if block_ids is not None:
            adjacency &= block_ids[:, None] != block_ids
        linked_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        if not len(linked_indices):
            return _EMPTY_LINK_RESULT
        shares_earlier_leaf = self.forest.met_before(
            embeddings.take(linked_indices), leaf
        )
        new_links = (
            adjacency[np.ix_(linked_indices, linked_indices)] & ~shares_earlier_leaf
        )

        n_near = (new_links | new_links.T) @ vectors["n_copies"].to_numpy()[
            linked_indices
        ]
        members, roots = union_find(*np.nonzero(new_links))
        nodes = vectors["node"].to_numpy()[linked_indices]
        return pa.table(
            {"node": nodes[members], "root": nodes[roots], "n_near": n_near[members]}
        )
