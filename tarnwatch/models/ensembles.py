"""Random forests and gradient-boosted trees that predict water safety or the quality index."""

import math
import threading
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import pandas as pd
from pyspark.ml import Estimator, Transformer, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tarnwatch import files
from tarnwatch.errors import InputError
from tarnwatch.functions.index import is_safe
from tarnwatch.functions.values import TOLERANCE, clip, literal
from tarnwatch.models import boosting
from tarnwatch.models.branches import Growth, learn_thresholds
from tarnwatch.models.preparation import Preparation
from tarnwatch.models.splitting import Rules
from tarnwatch.operators.columns import select_columns, require_columns, aggregate_by
from tarnwatch.operators.isotonic import Curves
from tarnwatch.operators.splits import SEED
from tarnwatch.runtime import (
    MAX_CONCURRENT_ACTIONS,
    get_storage_memory_bytes,
    run_concurrently,
    materialize,
    create_scratch_dir,
)

CLASSIFIER = "classifier"
REGRESSOR = "regressor"
KINDS = (CLASSIFIER, REGRESSOR)

FOREST = "random_forest"
BOOSTING = "gradient_boosting"

# Histogram memory budget per task and pass, in MB. Passes over small datasets are cheap, so small
# fits use the lower bound and leave memory for concurrent fits.
_MIN_HISTOGRAM_MB = 32
_MAX_HISTOGRAM_MB = 256

# The raw prediction of Spark ML's GBT classifier is half the log-odds.
_LOG_ODDS_PER_VOTE = 2

# Bytes a forest caches per row and tree: the bootstrap count plus the node IDs from three passes.
_CACHED_BYTES = 20

# Above this many rows, or nodes per tree, hyperparameter search trains forests subtree by subtree.
LARGE_FOREST_ROWS = 25_000
LARGE_TREE_NODES = 2**13

# Above this many rows, the boosted fits in a hyperparameter search share passes over the data.
LARGE_BOOSTING_ROWS = 25_000

_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 200_000

# Spark ML estimator and model classes, keyed by (kind, is_boosted).
_SPARK_ML_CLASSES = {
    (CLASSIFIER, False): (
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
    ),
    (CLASSIFIER, True): (
        classification.GBTClassifier,
        classification.GBTClassificationModel,
    ),
    (REGRESSOR, False): (
        regression.RandomForestRegressor,
        regression.RandomForestRegressionModel,
    ),
    (REGRESSOR, True): (regression.GBTRegressor, regression.GBTRegressionModel),
}

_WORKING_COLUMNS = {
    "featuresCol": "_features",
    "predictionCol": "_prediction",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_votes",
}


@dataclass(frozen=True, order=True)
class Settings:
    """Hyperparameters for gradient boosting, or for a random forest if ``learning_rate`` is unset.

    Each split considers about ``n_thresholds`` quantiles per feature. The index is discontinuous
    at its limits, which finely spaced thresholds capture best. A forest does not split nodes with
    fewer than ``min_split_rows`` rows of the tree's bootstrap sample.
    """

    n_trees: int
    max_depth: int
    min_leaf_rows: int = 1
    learning_rate: float | None = None
    n_thresholds: int = 64
    min_split_rows: int = 2

    def __post_init__(self) -> None:
        if self.min_split_rows < 2:
            raise InputError("A split needs at least two rows.")
        if self.is_boosted and self.limits_splits:
            raise InputError(
                "Boosted trees cannot limit the size of a split, only that of a leaf."
            )

    @property
    def limits_splits(self) -> bool:
        """Whether ``min_split_rows`` forbids splits that ``min_leaf_rows`` would allow."""
        return self.min_split_rows > 2 * self.min_leaf_rows

    @property
    def is_boosted(self) -> bool:
        """Whether the ensemble uses gradient boosting."""
        return self.learning_rate is not None

    @property
    def model_type(self) -> str:
        """:data:`BOOSTING` or :data:`FOREST`."""
        return BOOSTING if self.is_boosted else FOREST

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the ensemble's node count when trained on ``n_rows`` rows."""
        return (
            2
            * self.n_trees
            * min(2**self.max_depth, math.ceil(n_rows / self.min_leaf_rows))
        )


@dataclass(frozen=True)
class Examples:
    """Materialized training data (features and ``wqi``) with row counts per fold and class."""

    rows: DataFrame
    census: pd.DataFrame
    _vectors: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _boosted: dict[tuple, boosting.Boosted] = field(
        default_factory=dict, init=False, repr=False
    )
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def of(cls, materialized_df: DataFrame, keys: Sequence[str]) -> "Examples":
        """Build examples partitioned and sorted by ``keys`` alone, so training is deterministic."""
        fold = "fold" if "fold" in materialized_df.columns else "0"
        labeled_df = select_columns(
            materialized_df, "wqi", fold=fold, is_safe=is_safe("wqi")
        )
        agg_exprs = {"count": "count(*)", "lowest": "min(wqi)", "highest": "max(wqi)"}
        stats_df = aggregate_by(labeled_df, ["fold", "is_safe"], **agg_exprs)
        stats_pdf = pd.DataFrame(stats_df.collect(), columns=stats_df.columns)
        n_rows = int(stats_pdf["count"].sum())
        # Each partition sends a histogram per tree node, so scale the partition count slowly at
        # first, especially when fits for several folds share the cores.
        rows_per_fold = n_rows // max(stats_pdf["fold"].nunique(), 1)
        n_partitions = max(
            1,
            math.isqrt(rows_per_fold // _MIN_PARTITION_ROWS),
            n_rows // _MAX_PARTITION_ROWS,
        )
        sorted_df = materialized_df.repartition(
            n_partitions, *keys
        ).sortWithinPartitions(*keys)
        return cls(materialize(sorted_df), stats_pdf)

    def split(self, folds: Collection[int]) -> tuple["Examples", "Examples"]:
        """Return the training and holdout examples, holding out the given ``folds``."""
        is_holdout = col("fold").isin(list(folds))
        stats_mask = self.census["fold"].isin(folds)
        return (
            Examples(self.rows.where(~is_holdout), self.census[~stats_mask]),
            Examples(self.rows.where(is_holdout), self.census[stats_mask]),
        )

    def __len__(self) -> int:
        return int(self.census["count"].sum())

    def class_weights(self) -> tuple[float, float]:
        """Return the ``(unsafe, safe)`` row weights that give both classes equal total weight."""
        class_counts = self.census.groupby("is_safe")["count"].sum()
        weights = (len(self) / (len(class_counts) * class_counts)).to_dict()
        return float(weights.get(False, 1)), float(weights.get(True, 1))

    def balancing_weight(self) -> str:
        """Return a SQL expression for each row's weight from :meth:`class_weights`."""
        unsafe_weight, safe_weight = map(literal, self.class_weights())
        return f"IF({is_safe('wqi')}, {safe_weight}, {unsafe_weight})"

    def label_range(self) -> tuple[float, float]:
        """Return the minimum and maximum ``wqi``."""
        return float(self.census["lowest"].min()), float(self.census["highest"].max())

    def vectors(self, preparation: Preparation) -> DataFrame:
        """Return ``_features`` and ``wqi``, materialized once and reused across fits.

        A fit runs hundreds of small stages, each of which would otherwise carry the full lineage.
        """
        with self._lock:
            if (key := repr(preparation)) not in self._vectors:
                vectors_df = self.rows.select(input_vector(preparation), "wqi")
                self._vectors[key] = materialize(vectors_df)
            return self._vectors[key]


# The model kind, hyperparameters, preprocessing and training data for one fit.
FitArguments = tuple[str, Settings, Preparation, Examples]


@dataclass(frozen=True)
class Model:
    """A fitted ensemble with the pre- and postprocessing needed to score raw features.

    Regressor predictions are clipped to ``bounds``.
    """

    kind: str
    settings: Settings
    preparation: Preparation
    ensemble: Transformer
    bounds: Sequence[float] = (0, 100)
    calibrator: Curves | None = None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the probability of safe water or the predicted index (0-100)."""
        if self.kind == CLASSIFIER:
            prediction = vector_to_array("_probability")[1]
        else:
            prediction = F.expr(clip("_prediction", *self.bounds))
        result = self._scored(df, output_col, prediction)
        return (
            self.calibrator.read(result, output_col, output_col)
            if self.calibrator
            else result
        )

    def predict_raw(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the raw prediction, the weighted sum of the tree outputs.

        For a regressor, this is the prediction before clipping and calibration. For a forest
        classifier it is the probability of safe water, and for a boosted classifier the log-odds.
        """
        if self.kind == REGRESSOR:
            return self._scored(df, output_col, col("_prediction"))
        if self.settings.is_boosted:
            return self._scored(
                df, output_col, _LOG_ODDS_PER_VOTE * vector_to_array("_votes")[1]
            )
        return self._scored(df, output_col, vector_to_array("_probability")[1])

    def tree_weights(self) -> list[float]:
        """Return the weight of each tree in :meth:`predict_raw`."""
        weights = self.ensemble.treeWeights
        if not self.settings.is_boosted:
            return [1 / len(weights)] * len(weights)
        scale = _LOG_ODDS_PER_VOTE if self.kind == CLASSIFIER else 1
        return [scale * weight for weight in weights]

    def _scored(self, df: DataFrame, output_col: str, prediction: Column) -> DataFrame:
        require_columns(df, self.preparation.features, "The table to score")
        features_df = df.withColumn("_features", input_vector(self.preparation))
        scored_df = self.ensemble.transform(features_df)
        return scored_df.withColumn(output_col, prediction).drop(
            *_WORKING_COLUMNS.values()
        )

    def with_leaves(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the row's leaf index in each tree."""
        features_df = df.withColumn("_features", input_vector(self.preparation))
        # Spark ML skips output columns whose name is empty.
        disabled_cols = dict.fromkeys(
            ("predictionCol", "probabilityCol", "rawPredictionCol"), ""
        )
        param_map = {
            self.ensemble.getParam(name): column
            for name, column in {**disabled_cols, "leafCol": output_col}.items()
            if self.ensemble.hasParam(name)
        }
        leaves_df = self.ensemble.transform(features_df, param_map)
        return leaves_df.withColumn(output_col, vector_to_array(output_col)).drop(
            "_features"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share (0-1) of the total impurity decrease."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        return dict(zip(self.preparation.features, importances))


def input_expressions(preparation: Preparation) -> list[str]:
    """Return SQL expressions for the model's input features.

    Casting to single precision hides floating-point noise from upstream aggregations.
    """
    return [f"double(float({expr}))" for expr in preparation.scaled().values()]


def input_array(preparation: Preparation) -> Column:
    """Return :func:`input_expressions` as an array column."""
    return F.expr(f"array({', '.join(input_expressions(preparation))})")


def input_vector(preparation: Preparation) -> Column:
    """Return :func:`input_expressions` as the ``_features`` vector column."""
    metadata = {"ml_attr": {"num_attrs": len(preparation.features)}}
    return array_to_vector(input_array(preparation)).alias(
        "_features", metadata=metadata
    )


def max_concurrent_forests(examples: Examples, n_trees: int) -> int:
    """Return how many forests to fit concurrently without their cached data spilling to disk.

    The count is raised if needed to give every core a task, and capped at
    ``MAX_CONCURRENT_ACTIONS``.
    """
    spark = examples.rows.sparkSession
    mem_limit = get_storage_memory_bytes(spark) // max(
        _CACHED_BYTES * n_trees * len(examples), 1
    )
    min_fits = spark.sparkContext.defaultParallelism / max(
        examples.rows.rdd.getNumPartitions(), 1
    )
    return min(max(mem_limit, math.ceil(min_fits)), MAX_CONCURRENT_ACTIONS)


def fit_model(
    kind: str,
    settings: Settings,
    preparation: Preparation,
    examples: Examples,
    seed: int = SEED,
) -> Model:
    """Fit one ensemble on all ``examples``, using exactly these settings regardless of data size.

    Each tree in a forest is trained on a full-size bootstrap sample. A regressor considers all
    features at every split. A forest classifier considers the square root of the feature count and
    uses balanced class weights.
    """
    train_df = _build_training_frame(kind, settings, preparation, examples)
    ensemble = _build_estimator(kind, settings, seed, len(examples)).fit(train_df)
    if settings.is_boosted:
        return Model(kind, settings, preparation, ensemble)
    if settings.limits_splits:
        ensemble = _prune_small_splits(
            train_df.sparkSession, ensemble, settings.min_split_rows
        )
    # With very few rows, a bootstrap sample can be empty, in which case its tree predicts zero.
    return Model(kind, settings, preparation, ensemble, examples.label_range())


def is_large_forest(settings: Settings, n_rows: int) -> bool:
    """Return whether a forest trains much faster by subtree than with Spark ML's histograms."""
    has_large_trees = replace(settings, n_trees=1).most_nodes(n_rows) > LARGE_TREE_NODES
    return not settings.is_boosted and (n_rows > LARGE_FOREST_ROWS or has_large_trees)


def start_forest(
    kind: str, settings: Settings, preparation: Preparation, examples: Examples
) -> Growth:
    """Grow a forest's top levels with the rules of :func:`fit_model` but independent sampling."""
    train_df = _build_training_frame(kind, settings, preparation, examples)
    rules = Rules(
        settings.max_depth,
        settings.min_leaf_rows,
        settings.min_split_rows,
        learn_thresholds(train_df, len(examples), settings.n_thresholds, SEED),
        examples.class_weights() if kind == CLASSIFIER else None,
        SEED,
    )
    return Growth.start(train_df, rules, settings.n_trees)


def is_large_boosted_ensemble(settings: Settings, n_rows: int) -> bool:
    """Return whether :func:`fit_boosted_batch` trains this ensemble much faster than Spark ML."""
    is_shallow = 0 < settings.max_depth <= boosting.MAX_DEPTH
    return settings.is_boosted and is_shallow and n_rows > LARGE_BOOSTING_ROWS


def fit_boosted_batch(fits: Sequence[FitArguments]) -> list[boosting.Boosted]:
    """Train the boosted trees that :func:`fit_model` would produce for each set of arguments.

    The trees are cached on the examples so that :func:`fit_tuned` does not have to retrain them.
    """

    def build_dataset(
        kind: str, settings: Settings, preparation: Preparation, examples: Examples
    ) -> boosting.Coded:
        train_df = _build_training_frame(kind, settings, preparation, examples)
        binning = boosting.fit_binning(
            train_df, len(examples), settings.n_thresholds, SEED
        )
        return boosting.Coded(train_df, len(examples), binning, kind == CLASSIFIER)

    # Fits that differ only in their tree hyperparameters share one binned dataset.
    keys = [
        (kind, s.n_thresholds, id(prep), id(examples))
        for kind, s, prep, examples in fits
    ]
    actions = {key: partial(build_dataset, *fit) for key, fit in zip(keys, fits)}
    sources = dict(
        zip(actions, run_concurrently(fits[0][3].rows.sparkSession, *actions.values()))
    )
    ensembles = boosting.fit_boosted_ensembles(
        [
            boosting.Fit(
                sources[key], s.n_trees, s.max_depth, s.min_leaf_rows, s.learning_rate
            )
            for key, (_, s, _, _) in zip(keys, fits)
        ]
    )
    for (kind, settings, preparation, examples), ensemble in zip(fits, ensembles):
        examples._boosted[kind, replace(settings, n_trees=0), repr(preparation)] = (
            ensemble
        )
    return ensembles


def _fit_large_boosted_model(
    kind: str, settings: Settings, preparation: Preparation, examples: Examples
) -> Model:
    ensemble = examples._boosted.get(
        (kind, replace(settings, n_trees=0), repr(preparation))
    )
    if not ensemble or len(ensemble.trees) < settings.n_trees:
        [ensemble] = fit_boosted_batch([(kind, settings, preparation, examples)])
    spark = examples.rows.sparkSession
    train_df = _build_training_frame(kind, settings, preparation, examples)
    placeholder = _build_estimator(kind, settings, SEED, 2).fit(
        materialize(train_df.limit(2))
    )
    nodes = boosting.saved_nodes(spark, ensemble, settings.n_trees)
    return Model(
        kind, settings, preparation, _replace_nodes(spark, placeholder, lambda _: nodes)
    )


def fit_tuned(
    kind: str, settings: Settings, preparation: Preparation, examples: Examples
) -> Model:
    """Fit like :func:`fit_model`, but train large ensembles the same way as during tuning.

    The result is a standard Spark ML model: a placeholder is fitted on two rows with these
    settings, and its nodes are replaced with the trained ones.
    """
    if is_large_boosted_ensemble(settings, len(examples)):
        return _fit_large_boosted_model(kind, settings, preparation, examples)
    if not is_large_forest(settings, len(examples)):
        return fit_model(kind, settings, preparation, examples)
    state = start_forest(kind, settings, preparation, examples)
    placeholder = _build_estimator(kind, settings, SEED, 2).fit(
        materialize(state.rows.limit(2))
    )
    forest = _replace_nodes(
        state.rows.sparkSession, placeholder, lambda _: state.saved_nodes()
    )
    return Model(kind, settings, preparation, forest, examples.label_range())


def _build_training_frame(
    kind: str, settings: Settings, preparation: Preparation, examples: Examples
) -> DataFrame:
    if not examples:
        raise InputError(f"There are no rows to train the {kind} on.")
    if kind == CLASSIFIER:
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        label = F.expr(f"double({is_safe('wqi')})").alias(
            "label", metadata=label_metadata
        )
        weight = "1D" if settings.is_boosted else examples.balancing_weight()
    else:
        label, weight = F.expr("wqi AS label"), "1D"
    return examples.vectors(preparation).select(
        "_features", label, F.expr(f"{weight} AS weight")
    )


def _prune_small_splits(
    spark: SparkSession, forest: Transformer, min_rows: int
) -> Transformer:
    """Prune the forest so that every node with fewer than ``min_rows`` sampled rows is a leaf.

    Splits do not depend on their descendants or on other trees, so post-pruning is equivalent to
    pre-pruning. The saved node table is rewritten, so the result is still a standard Spark ML
    model.
    """
    node = col("nodeData")
    as_leaf = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
    pruned_node = when(node["rawCount"] < min_rows, as_leaf).otherwise(node)
    return _replace_nodes(
        spark, forest, lambda nodes: nodes.withColumn("nodeData", pruned_node)
    )


def _replace_nodes(
    spark: SparkSession,
    ensemble: Transformer,
    rewrite: Callable[[DataFrame], DataFrame],
) -> Transformer:
    """Save the ensemble, apply ``rewrite`` to its node table and reload it."""
    tmp_dir = create_scratch_dir(spark)
    ensemble.save(f"{tmp_dir}/forest")
    files.move(spark, f"{tmp_dir}/forest/data", f"{tmp_dir}/grown")
    rewrite(spark.read.parquet(f"{tmp_dir}/grown")).write.parquet(
        f"{tmp_dir}/forest/data"
    )
    return type(ensemble).load(f"{tmp_dir}/forest")


def get_ensemble_class(kind: str, settings: Settings) -> type[Transformer]:
    """Return a subclass of the Spark ML model class with its ``trees`` attribute disabled.

    PySpark populates that attribute for every new model, at about 80 JVM calls per tree.
    """
    _, base_cls = _SPARK_ML_CLASSES[kind, settings.is_boosted]
    return type(
        base_cls.__name__,
        (base_cls,),
        {"trees": None, "__module__": base_cls.__module__},
    )


def _build_estimator(
    kind: str, settings: Settings, seed: int, n_rows: int
) -> Estimator:
    params = {
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "minInfoGain": TOLERANCE,
        "maxBins": settings.n_thresholds,
        "maxMemoryInMB": min(max(n_rows // 100, _MIN_HISTOGRAM_MB), _MAX_HISTOGRAM_MB),
        "weightCol": "weight",
        "seed": seed,
    }
    estimator_cls, _ = _SPARK_ML_CLASSES[kind, settings.is_boosted]
    if settings.is_boosted:
        estimator = estimator_cls(
            maxIter=settings.n_trees, stepSize=settings.learning_rate, **params
        )
    else:
        subset = "sqrt" if kind == CLASSIFIER else "all"
        estimator = estimator_cls(
            numTrees=settings.n_trees, featureSubsetStrategy=subset, **params
        )
        # Cache node IDs to avoid serializing the partial trees with every task.
        estimator.setCacheNodeIds(True).setCheckpointInterval(25)
    for name, column in _WORKING_COLUMNS.items():
        if estimator.hasParam(name):
            estimator.set(estimator.getParam(name), column)
    estimator._create_model = get_ensemble_class(kind, settings)
    return estimator
