"""Gradient-boosted tree training for large datasets, sharing passes across the fits of a search.

The trees match Spark ML's up to floating-point rounding. However, Spark ML's estimator rebuilds an
object per row and tree, and scans the data separately for each fit. Here Spark caches blocks of
binned rows with their current raw predictions. Each pass aggregates the histograms for one tree
level of every fit across all blocks. The driver holds only thresholds and trees, and selects the
splits.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from tarnwatch.functions.values import TOLERANCE
from tarnwatch.models import branches, splitting
from tarnwatch.models.splitting import Rules

# Deeper trees have too many nodes to keep a histogram per node.
MAX_DEPTH = 8

# Bin indices are packed into words of up to this many bits, so that a single histogram per word
# covers all of its features.
_WORD_BITS = 12

# Maximum number of histogram cells a task returns per pass, unless a single fit needs more.
_MAX_CELLS_PER_BATCH = 2**20

# Number of passes between refreshes of the cached predictions. In between, each pass applies the
# uncached trees on the fly.
_PASSES_PER_CACHE = 12

# Launching another task takes longer than computing histograms for this many rows.
_ROWS_PER_TASK = 200_000

# Packed words and labels for a block of rows, plus the raw predictions of each fit trained on it.
Block = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]


@dataclass(frozen=True, eq=False)
class FeatureBinning:
    """Per-feature bin thresholds and the bit layout used to pack bin indices into words."""

    thresholds: Sequence[np.ndarray]

    @cached_property
    def fields(self) -> dict[int, tuple[int, int, int]]:
        """The word index, bit offset and bit width of each feature that has thresholds."""
        fields, used_bits = {}, []
        widths = [len(thresholds).bit_length() for thresholds in self.thresholds]
        for feature in sorted(
            np.flatnonzero(widths).tolist(), key=lambda i: -widths[i]
        ):
            available = (
                i for i, n in enumerate(used_bits) if n + widths[feature] <= _WORD_BITS
            )
            if (word := next(available, len(used_bits))) == len(used_bits):
                used_bits.append(0)
            fields[feature] = word, used_bits[word], widths[feature]
            used_bits[word] += widths[feature]
        return fields

    @property
    def n_words(self) -> int:
        """The number of packed words per row."""
        return 1 + max((word for word, _, _ in self.fields.values()), default=0)

    @property
    def n_codes(self) -> int:
        """The number of bin indices that the widest bit field can represent."""
        return 2 ** max(map(len, self.thresholds)).bit_length()

    @property
    def word_type(self) -> np.dtype:
        """A dtype wide enough for any packed word."""
        return np.min_scalar_type(max(self.n_codes, 2**_WORD_BITS))

    def pack(self, bin_indices: Sequence[np.ndarray]) -> np.ndarray:
        """Pack per-feature bin indices into an array of shape ``(n_words, n_rows)``."""
        words = np.zeros((self.n_words, len(bin_indices[0])), self.word_type)
        for feature, (word, offset, _) in self.fields.items():
            words[word] |= bin_indices[feature].astype(self.word_type) << offset
        return words

    def leaves_of(self, nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row."""
        node_ids = np.zeros(words.shape[1], np.min_scalar_type(len(nodes)))
        for node, (left, feature, cut) in enumerate(
            nodes[["left", "feature", "cut"]].tolist()
        ):
            if left:
                word, offset, width = self.fields[feature]
                goes_right = (words[word] & ((2**width - 1) << offset)) > (
                    cut << offset
                )
                node_ids += (node_ids == node) * (
                    goes_right + node_ids.dtype.type(left - node)
                )
        return node_ids

    def count(
        self, words: np.ndarray, node_idx: np.ndarray, targets: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Build histograms indexed by node, feature and bin.

        Each cell stores the row count in its real part and the target sum in its imaginary part.
        """
        hist = np.zeros((n_nodes, len(self.thresholds), self.n_codes), complex)
        row_stats = np.ones(len(targets), complex)
        joint = {}
        row_stats.imag = targets
        if not self.fields:
            hist[0, 0, 0] = row_stats.sum()
        for feature, (word, offset, width) in reversed(self.fields.items()):
            if word not in joint:
                joint[word] = np.zeros(n_nodes << (offset + width), complex)
                cells = (
                    words[word] + (node_idx << (offset + width))
                    if n_nodes > 1
                    else words[word]
                )
                np.add.at(joint[word], cells, row_stats)
            by_bin = joint[word].reshape(n_nodes, 2**width, -1)
            hist[:, feature, : 2**width], joint[word] = by_bin.sum(
                axis=2
            ), by_bin.sum(axis=1)
        return hist


@dataclass(frozen=True, eq=False)
class Coded:
    """Materialized ``_features`` and ``label`` (0 or 1 for a classifier) with their binning."""

    rows: DataFrame
    n_rows: int
    coding: FeatureBinning
    is_classifier: bool


@dataclass(frozen=True)
class Fit:
    """The training data and hyperparameters for one boosted ensemble."""

    source: Coded
    n_trees: int
    max_depth: int
    min_leaf_rows: int
    learning_rate: float


@dataclass(frozen=True)
class Boosted:
    """Consecutive trees of a boosted ensemble and their weights."""

    coding: FeatureBinning
    trees: Sequence[np.ndarray]
    weights: Sequence[float]

    def outputs(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the per-row leaf IDs and weighted predictions of each tree."""
        for nodes, weight in zip(self.trees, self.weights):
            leaf_ids = self.coding.leaves_of(nodes, words).astype(np.intp)
            yield leaf_ids, (nodes["total"] / nodes["draws"] * weight).take(leaf_ids)

    def totals(self, tree_counts: Sequence[int], features: np.ndarray) -> np.ndarray:
        """Return staged raw predictions, with one column per ensemble size in ``tree_counts``."""
        words = self.coding.pack(
            list(map(np.searchsorted, self.coding.thresholds, features.T))
        )
        predictions, staged = np.zeros(len(features)), {}
        for n_trees, (_, output) in enumerate(self.outputs(words), 1):
            predictions += output
            if n_trees in tree_counts:
                staged[n_trees] = predictions.copy()
        return np.column_stack([staged[n_trees] for n_trees in tree_counts])


def saved_nodes(spark: SparkSession, ensemble: Boosted, n_trees: int) -> DataFrame:
    """Return the first ``n_trees`` trees as a node table in Spark ML's saved model format."""
    return branches.saved_trees(
        spark, _to_tree_rules(ensemble.coding), ensemble.trees[:n_trees]
    )


def _to_tree_rules(binning: FeatureBinning) -> Rules:
    return Rules(MAX_DEPTH, 1, 2, binning.thresholds, None, 0)


def fit_binning(df: DataFrame, n_rows: int, n_bins: int, seed: int) -> FeatureBinning:
    """Compute the bin thresholds that Spark ML would use for this data and seed.

    Spark ML does not expose them, so this reproduces its sampling and threshold selection.
    """
    spark, n_bins = df.sparkSession, min(n_bins, n_rows)
    fraction = min(max(n_bins**2, branches.THRESHOLD_ROWS) / n_rows, 1.0)
    sample = df.select("_features")
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        jrdd = sample._jdf.rdd().sample(False, fraction, sample_seed)
        schema = sample._jdf.schema()
        sample = DataFrame(spark._jsparkSession.createDataFrame(jrdd, schema), spark)
    [vectors] = sample.select(vector_to_array("_features")).toArrow().columns

    def find_thresholds(column: np.ndarray) -> np.ndarray:
        values, counts = np.unique(column[column != 0], return_counts=True)
        # Treat any shortfall from the expected sample size as zeros.
        if (n_zeros := fraction * n_rows - counts.sum()) > TOLERANCE:
            idx = np.searchsorted(values, 0)
            values = np.insert(values, idx, 0)
            counts = np.insert(counts * 1.0, idx, n_zeros)
        midpoints = (values[1:] + values[:-1]) / 2
        if len(values) <= n_bins:
            return midpoints
        target = stride = fraction * n_rows / n_bins
        split_indices = []
        cum_counts = counts.cumsum().tolist()
        for idx, (count, next_count) in enumerate(zip(cum_counts, cum_counts[1:])):
            if abs(count - target) < abs(next_count - target):
                split_indices.append(idx)
                target += stride
        return midpoints[split_indices]

    return FeatureBinning(
        [find_thresholds(column) for column in branches.matrix(vectors).T]
    )


def fit_boosted_ensembles(fits: Sequence[Fit]) -> list[Boosted]:
    """Train the ensembles, batching as many fits together as the histogram size limit allows."""
    batches, n_cells = [], math.inf
    for fit in fits:
        binning = fit.source.coding
        fit_cells = len(binning.thresholds) * binning.n_codes << max(
            fit.max_depth - 2, 0
        )
        if (n_cells := n_cells + fit_cells) > _MAX_CELLS_PER_BATCH:
            batches.append([])
            n_cells = fit_cells
        batches[-1].append(fit)
    return [ensemble for batch in batches for ensemble in _boost_batch(batch)]


@dataclass(frozen=True)
class _HistogramRequest:
    """One fit's per-pass request for histograms of the ``counted`` leaves of partial tree ``top``.

    The cached predictions do not include the ``newer`` trees. After a tree is finished, the next
    pass also computes its sums of squared targets, which only the saved model needs.
    """

    is_classifier: bool
    newer: Boosted
    n_finished: int
    top: np.ndarray
    counted: np.ndarray

    def answer(
        self, words: np.ndarray, labels: np.ndarray, preds: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the histograms and sums of squared targets for one block."""
        binning = self.newer.coding
        sum_squares = np.zeros(0)
        preds = preds.copy()
        is_root = len(self.top) == 1
        first_tree_idx = self.n_finished - len(self.newer.trees)
        for tree_idx, (leaf_ids, output) in enumerate(
            self.newer.outputs(words), first_tree_idx
        ):
            if is_root and tree_idx == self.n_finished - 1:
                targets = self._targets(tree_idx, labels, preds)
                sum_squares = np.bincount(
                    leaf_ids, targets * targets, len(self.newer.trees[-1])
                )
            preds += output
        node_idx = np.zeros(len(labels), np.intp)
        if not is_root:
            node_id_to_idx = np.full(len(self.top), -1)
            node_id_to_idx[self.counted] = np.arange(len(self.counted))
            node_idx = node_id_to_idx.take(binning.leaves_of(self.top, words))
            active_rows = np.flatnonzero(node_idx >= 0)
            words = words.take(active_rows, axis=1)
            node_idx = node_idx.take(active_rows)
            labels = labels.take(active_rows)
            preds = preds.take(active_rows)
        targets = self._targets(self.n_finished, labels, preds)
        return [binning.count(words, node_idx, targets, len(self.counted)), sum_squares]

    def _targets(
        self, tree_idx: int, labels: np.ndarray, preds: np.ndarray
    ) -> np.ndarray:
        """Return the targets: labels for the first tree, negative loss gradients for the rest."""
        if not self.is_classifier:
            return 2 * (labels - preds) if tree_idx else labels
        signs = 2 * labels - 1
        return 4 * signs / (1 + np.exp(2 * signs * preds)) if tree_idx else signs


class _BoostingState:
    """Training state of one fit: its finished trees and the tree in progress."""

    def __init__(self, fit: Fit):
        self.fit = fit
        self.trees = []
        self.n_cached = 0
        self.is_done = False
        self._plant()

    def _plant(self) -> None:
        self._top, self._counted = splitting.open_nodes(1, 0), np.zeros(1, np.intp)

    def grown(self, start: int = 0, stop: int | None = None) -> Boosted:
        """Return a slice of the finished trees with their weights."""
        weights = [1.0] + [self.fit.learning_rate] * (len(self.trees) - 1)
        return Boosted(
            self.fit.source.coding, self.trees[start:stop], weights[start:stop]
        )

    def hand_over(self) -> Boosted:
        """Return the trees to add to the cached predictions and mark them as cached.

        The latest tree is excluded because its sums of squares may not have been computed yet.
        """
        start, self.n_cached = self.n_cached, max(len(self.trees) - 1, 0)
        return self.grown(start, self.n_cached)

    def request(self) -> _HistogramRequest:
        """Build the histogram request for the next pass."""
        is_classifier = self.fit.source.is_classifier
        uncached = self.grown(self.n_cached)
        return _HistogramRequest(
            is_classifier, uncached, len(self.trees), self._top, self._counted
        )

    def advance(self, hist: np.ndarray, sum_squares: np.ndarray) -> None:
        """Split the open nodes using the histograms aggregated across all blocks."""
        if len(sum_squares):
            for node, left in reversed(
                list(enumerate(self.trees[-1]["left"].tolist()))
            ):
                sum_squares[node] += sum_squares[left : left + 2].sum() if left else 0
            self.trees[-1]["squares"] = sum_squares
        if len(self.trees) == self.fit.n_trees:
            self.is_done = True
            return
        if len(self._top) > 1:
            # Histogram subtraction: only the smaller child's histogram was computed, so subtract
            # it from the parent's to get the sibling's.
            siblings = np.stack([hist, self._parents - hist], axis=1)
            is_right = self._counted % 2 == 0
            siblings[is_right] = siblings[is_right, ::-1]
            hist = siblings.reshape(-1, *hist.shape[1:])
        self._split(hist)

    def _split(self, hist: np.ndarray) -> None:
        tree, nodes = self._top, np.arange(len(hist))
        level = tree[-len(hist) :]
        left = hist.cumsum(axis=2).reshape(len(hist), -1)
        parent = left[nodes, left.real.argmax(axis=1)][:, None]
        deviation = left.imag - left.real * parent.imag / parent.real
        valid = np.minimum(left.real, parent.real - left.real) >= self.fit.min_leaf_rows
        gains = (
            deviation
            * deviation
            * valid
            / np.maximum(left.real * (parent.real - left.real), 1)
        )
        best = (gains >= gains.max(axis=1, keepdims=True) * (1 - TOLERANCE)).argmax(
            axis=1
        )
        splits = np.flatnonzero(gains[nodes, best] >= TOLERANCE)
        level["is_open"], level["draws"], level["total"] = (
            False,
            parent.real.T,
            parent.imag.T,
        )
        level["feature"], level["cut"] = np.divmod(best, hist.shape[2])
        level["gain"][splits] = gains[splits, best[splits]]
        level["left"][splits] = len(tree) + 2 * np.arange(len(splits))

        left_stats = left[splits, best[splits]]
        child_stats = np.column_stack([left_stats, parent[splits, 0] - left_stats])
        children = splitting.open_nodes(
            child_stats.size, depth := level["depth"][0] + 1
        )
        children["draws"], children["total"] = (
            child_stats.real.ravel(),
            child_stats.imag.ravel(),
        )
        self._top, self._parents = np.concatenate([tree, children]), hist[splits]
        self._counted = level["left"][splits] + child_stats.real.argmin(axis=1)
        if depth == self.fit.max_depth or not len(splits):
            self._top["is_open"] = False
            self.trees.append(self._top)
            self._plant()


def _boost_batch(fits: Sequence[Fit]) -> list[Boosted]:
    states = [_BoostingState(fit) for fit in fits]
    n_passes = 0
    cached = [_build_blocks(fits).persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        while active := {i: s for i, s in enumerate(states) if not s.is_done}:
            if (n_passes := n_passes + 1) % _PASSES_PER_CACHE == 0:
                update_fn = partial(
                    _apply_new_trees, {i: s.hand_over() for i, s in active.items()}
                )
                cached.append(
                    cached[-1].map(update_fn).persist(StorageLevel.MEMORY_AND_DISK)
                )
            histogram_fn = partial(
                _compute_histograms, {i: s.request() for i, s in active.items()}
            )
            for fit_id, stats in _sum_histograms(
                cached[-1].mapPartitions(histogram_fn).collect()
            ):
                active[fit_id].advance(*stats)
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for blocks in cached:
            blocks.unpersist()
    return [s.grown() for s in states]


def _build_blocks(fits: Sequence[Fit]) -> RDD:
    """Build one :data:`Block` per input partition, distributed evenly across tasks."""
    sources = list(dict.fromkeys(fit.source for fit in fits))
    binnings = [s.coding for s in sources]
    source_ids = [sources.index(fit.source) for fit in fits]

    def encode_source(source_id: int, source: Coded) -> DataFrame:
        binning = source.coding
        block_offset = sum(n_blocks[:source_id])

        def encode_block(
            block: int, bins: np.ndarray, labels: np.ndarray
        ) -> Iterator[tuple]:
            yield source_id, 0, block_offset + block, False, [
                binning.pack(bins),
                labels,
            ]

        indexed_df = source.rows.withColumn("row", monotonically_increasing_id())
        return branches.map_blocks(indexed_df, _to_tree_rules(binning), encode_block)

    def decode_block(record: Row) -> Block:
        binning = binnings[record.tree]
        labels = np.frombuffer(record.content[1])
        words = np.frombuffer(record.content[0], binning.word_type).reshape(
            -1, len(labels)
        )
        fit_ids = (
            i for i, source_id in enumerate(source_ids) if source_id == record.tree
        )
        return words, labels, {fit_id: np.zeros(len(labels)) for fit_id in fit_ids}

    n_blocks = [source.rows.rdd.getNumPartitions() for source in sources]
    cores = sources[0].rows.sparkSession.sparkContext.defaultParallelism
    n_rows = sum(fit.source.n_rows for fit in fits)
    n_tasks = min(sum(n_blocks), cores, math.ceil(n_rows / _ROWS_PER_TASK))
    blocks_df = reduce(
        DataFrame.union, map(encode_source, range(len(sources)), sources)
    )
    partitioned_df = blocks_df.repartitionById(n_tasks, expr(f"int(block % {n_tasks})"))
    return partitioned_df.sortWithinPartitions("block").rdd.map(decode_block)


def _apply_new_trees(newer: dict[int, Boosted], block: Block) -> Block:
    words, labels, predictions = block
    updated_predictions = {
        fit_id: sum(
            (output for _, output in newer[fit_id].outputs(words)), predictions[fit_id]
        )
        for fit_id in predictions
        if fit_id in newer
    }
    return words, labels, updated_predictions


def _compute_histograms(
    requests: dict[int, _HistogramRequest], blocks: Iterable[Block]
) -> Iterable[tuple[int, list]]:
    return _sum_histograms(
        (fit_id, requests[fit_id].answer(words, labels, predictions[fit_id]))
        for words, labels, predictions in blocks
        for fit_id in predictions
        if fit_id in requests
    )


def _sum_histograms(
    partial_stats: Iterable[tuple[int, list]],
) -> Iterable[tuple[int, list]]:
    sums = {}
    for fit_id, stats in partial_stats:
        sums[fit_id] = (
            list(map(np.add, sums[fit_id], stats)) if fit_id in sums else stats
        )
    return iter(sums.items())
