"""Node-level analysis of fitted tree ensembles.

A row's decision paths give its feature contributions, the spread of the per-tree predictions, and
the predictions of pruned versions of each tree.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tarnwatch.errors import ModelError
from tarnwatch.functions.values import literal
from tarnwatch.models.ensembles import CLASSIFIER, Model, input_array
from tarnwatch.operators.columns import with_columns, select_columns
from tarnwatch.runtime import materialize, create_scratch_dir

# Maximum number of nodes per broadcast, at 36 bytes per node.
MAX_BROADCAST_NODES = 4_000_000

# Rows and trees per traversal batch, sized so that both stay in the CPU cache.
_ROW_AND_TREE_BATCH_SIZES = (1024, 8)

Shared = TypeVar("Shared")

# The subset of Spark ML's saved tree schema that this module reads.
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurityStats: array<double>, rawCount: bigint,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def read_node_table(spark: SparkSession, model: Model) -> DataFrame:
    """Save the ensemble and read back each ``tree``'s nodes. A leaf's children point to itself.

    ``cover`` is the training weight that reached a node, and ``n_rows`` is its raw sample count.
    """
    path = f"{create_scratch_dir(spark)}/ensemble"
    model.ensemble.save(path)
    is_forest_classifier = model.kind == CLASSIFIER and not model.settings.is_boosted
    cover = (
        "impurityStats[0] + impurityStats[1]"
        if is_forest_classifier
        else "impurityStats[0]"
    )
    safe_fraction = f"try_divide(impurityStats[1], {cover})"
    return select_columns(
        spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*"),
        tree="treeID",
        id="id",
        feature="greatest(split.featureIndex, 0)",
        threshold="coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        left="IF(leftChild < 0, id, leftChild)",
        right="IF(rightChild < 0, id, rightChild)",
        value=f"coalesce({safe_fraction}, 0)" if is_forest_classifier else "prediction",
        cover=cover,
        prediction="prediction",
        n_rows="rawCount",
    )


def truncated_leaf_outputs(
    nodes_df: DataFrame, limits: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the ``outputs`` per ``tree`` and ``leaf`` after pruning to each of ``limits``.

    Each limit is a pair of the maximum depth and the minimum rows required to split a node.
    """
    max_depths, min_split_rows = zip(*limits)

    def prune_tree(tree: pa.Table) -> pa.Table:
        columns = tree.sort_by("id").select(
            ["left", "right", "value", "prediction", "n_rows"]
        )
        left, right, value, prediction, n_rows = map(np.array, columns)
        levels, level = [], np.array([0])
        while len(splits := level[left[level] != level]):
            levels.append((splits, left[splits], right[splits]))
            level = np.append(left[splits], right[splits])

        # Match Spark ML, which also prunes a split whose two leaves predict the same class.
        is_leaf = np.ones((len(value), len(max_depths)), bool)
        for depth, (splits, lhs, rhs) in reversed(list(enumerate(levels))):
            redundant = (
                is_leaf[lhs]
                & is_leaf[rhs]
                & (prediction[lhs] == prediction[rhs])[:, None]
            )
            is_leaf[splits] = redundant | np.less_equal(max_depths, depth)
        is_leaf |= np.less(n_rows[:, None], min_split_rows)
        outputs = np.repeat(value[:, None], len(max_depths), axis=1)
        for splits, *branches in levels:
            for children in branches:
                outputs[children] = np.where(
                    is_leaf[splits], outputs[splits], outputs[children]
                )
        by_leaf = outputs[left == right]
        leaf_ids = np.arange(len(by_leaf), dtype=np.int32)
        tree_ids = tree["tree"][: len(leaf_ids)]
        return pa.table(
            {"tree": tree_ids, "leaf": leaf_ids, "outputs": _to_list_array(by_leaf)}
        )

    by_tree = nodes_df.drop("feature", "threshold", "cover").groupBy("tree")
    return by_tree.applyInArrow(prune_tree, "tree int, leaf int, outputs array<double>")


@dataclass(frozen=True)
class Trees:
    """A batch of trees stored as parallel node arrays, with each tree's root index and weight."""

    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: Model) -> "Trees":
        """Collect all of a model's trees, raising if the model is too large to broadcast."""
        if (n_nodes := model.ensemble.totalNumNodes) > MAX_BROADCAST_NODES:
            raise ModelError(
                f"The {model.kind} has {n_nodes} nodes, and this job takes {MAX_BROADCAST_NODES}."
                " Give it less depth or larger leaves."
            )
        return cls.gather(read_node_table(spark, model), model.tree_weights())

    @classmethod
    def gather(cls, nodes_df: DataFrame, all_weights: Sequence[float]) -> "Trees":
        """Collect a bounded batch of consecutive trees from :func:`read_node_table`."""
        table = nodes_df.drop("prediction", "n_rows").toArrow()
        sorted_nodes = table.sort_by([("tree", "ascending"), ("id", "ascending")])
        tree, node_id, feature, threshold, left, right, value, cover = map(
            np.array, sorted_nodes
        )
        roots = np.flatnonzero(node_id == 0).astype(np.int32)
        weights = np.array(all_weights)[tree[roots]]
        offset = roots[tree - tree[0]]
        return cls(
            roots,
            weights,
            feature,
            threshold,
            left + offset,
            right + offset,
            value,
            cover,
        )

    @cached_property
    def _children(self) -> np.ndarray:
        """Interleaved child indices: each node's right child, then its left child."""
        return np.column_stack([self.right, self.left]).ravel()

    def descend(
        self, rows: np.ndarray, tree_slice: slice = slice(None)
    ) -> Iterator[np.ndarray]:
        """Yield each row's node in each tree, level by level, until all have reached a leaf."""
        flat_values = rows.ravel()
        row_offsets = np.arange(0, rows.size, rows.shape[1])[:, None]
        parents = None
        nodes = np.tile(self.roots[tree_slice].astype(np.intp), (len(rows), 1))
        while not np.array_equal(parents, nodes):
            yield nodes
            feature_values = flat_values.take(row_offsets + self.feature.take(nodes))
            goes_left = feature_values <= self.threshold.take(nodes)
            parents = nodes
            nodes = self._children.take(2 * nodes + goes_left).astype(np.intp)

    def base_value(self) -> float:
        """Return these trees' contribution to the mean output over the training data."""
        return float(self.value[self.roots] @ self.weights)

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's output, summed over its splits."""
        totals = np.zeros(rows.size)
        row_offsets = np.arange(0, rows.size, rows.shape[1])[:, None]
        for parents, children in pairwise(self.descend(rows)):
            deltas = (self.value[children] - self.value[parents]) * self.weights
            totals += np.bincount(
                (row_offsets + self.feature[parents]).ravel(), deltas.ravel(), rows.size
            )
        return totals.reshape(rows.shape)

    def disagreement(self, rows: np.ndarray) -> np.ndarray:
        """Return the mean, population variance, min and max of the tree outputs for each row."""
        outputs = np.empty((len(rows), len(self.roots)))
        for row_slice, tree_slice in product(
            *map(_batch_slices, outputs.shape, _ROW_AND_TREE_BATCH_SIZES)
        ):
            [leaves] = deque(self.descend(rows[row_slice], tree_slice), maxlen=1)
            outputs[row_slice, tree_slice] = self.value.take(leaves)
        return np.column_stack(
            [agg(outputs, axis=1) for agg in (np.mean, np.var, np.min, np.max)]
        )


def iter_tree_batches(spark: SparkSession, model: Model) -> Iterator[Trees]:
    """Yield tree batches of at most :data:`MAX_BROADCAST_NODES` nodes, or one oversized tree."""
    nodes_df = read_node_table(spark, model)
    weights = model.tree_weights()
    batch_starts, n_batch_nodes = [0], 0
    if model.ensemble.totalNumNodes > MAX_BROADCAST_NODES:
        for tree_id, n_nodes in sorted(nodes_df.groupBy("tree").count().collect()):
            if n_batch_nodes and n_batch_nodes + n_nodes > MAX_BROADCAST_NODES:
                batch_starts.append(tree_id)
                n_batch_nodes = 0
            n_batch_nodes += n_nodes
    for start, stop in pairwise([*batch_starts, len(weights)]):
        yield Trees.gather(
            nodes_df.filter(f"tree >= {start} AND tree < {stop}"), weights
        )


def with_disagreement(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add :meth:`Trees.disagreement` as the array ``output_col``, for a forest of any size.

    Each tree batch's statistics are merged into the running statistics without a shuffle.
    """
    spark, n_trees = df.sparkSession, 0
    for trees in iter_tree_batches(spark, model):
        batch_stats = apply_tree_udf(spark, model, trees, Trees.disagreement)
        n_trees += len(trees.roots)
        if n_trees == len(trees.roots):
            df = df.withColumn("_so_far", batch_stats)
            continue
        weight = literal(len(trees.roots) / n_trees)
        delta = "(_more[0] - _so_far[0])"
        merge_exprs = (
            f"_so_far[0] + {weight} * {delta}",
            f"(1 - {weight}) * (_so_far[1] + {weight} * pow({delta}, 2)) + {weight} * _more[1]",
            "least(_so_far[2], _more[2])",
            "greatest(_so_far[3], _more[3])",
        )
        stats_df = materialize(df).withColumn("_more", batch_stats)
        df = with_columns(stats_df, _so_far=f"array({', '.join(merge_exprs)})").drop(
            "_more"
        )
    return df.withColumn(output_col, col("_so_far")).drop("_so_far")


def apply_tree_udf(
    spark: SparkSession,
    model: Model,
    trees: Trees,
    func: Callable[[Trees, np.ndarray], np.ndarray],
) -> Column:
    """Build an array column by applying ``func`` to the trees and each batch of model inputs."""
    return map_arrays(spark, input_array(model.preparation), trees, func)


def map_arrays(
    spark: SparkSession,
    array_col: Column,
    shared: Shared,
    func: Callable[[Shared, np.ndarray], np.ndarray],
) -> Column:
    """Broadcast ``shared`` and pass it to ``func`` with each matrix of equal-length arrays."""
    broadcast_var = spark.sparkContext.broadcast(shared)

    @arrow_udf("array<double>")
    def transform_batch(inputs: pa.Array) -> pa.Array:
        rows = inputs.flatten().to_numpy().reshape(len(inputs), -1)
        return _to_list_array(func(broadcast_var.value, rows))

    return transform_batch(array_col)


def _batch_slices(total: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, total, size)]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
