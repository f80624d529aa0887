"""Brute-force Shapley reference values and tests of saved models as standard Spark ML pipelines."""

import json
import math
import shutil
from dataclasses import replace
from functools import partial
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import settings
from pyspark.ml import PipelineModel
from tarnwatch.functions.features import CORE_FEATURES
from tarnwatch.models import paths, registry
from tarnwatch.models.ensembles import KINDS, Examples, Model, Settings, fit_model
from tarnwatch.models.paths import Trees
from tarnwatch.models.portable import OUTPUT_COLUMNS
from tarnwatch.models.preparation import Preparation
from tarnwatch.models.serving import ModelPair
from tarnwatch.operators.training import BODY_YEAR_KEYS
from tarnwatch.plans import report
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources.waterbodies import read_labelled
from tests.support import rows_of

FEATURES = ["a", "b", "c", "d", "constant"]
MODEL_SETTINGS = {
    "forest": Settings(3, 5),
    "boosted": Settings(3, 3, learning_rate=0.4),
}
MODELS = list(product(KINDS, MODEL_SETTINGS))


def coalition_value(trees: Trees, row: np.ndarray, coalition: tuple[int, ...]) -> float:
    def evaluate_subtree(node: int) -> float:
        left = trees.left[node]
        right = trees.right[node]
        feature = trees.feature[node]
        if left == node:
            return trees.value[node]
        if feature in coalition:
            return evaluate_subtree(
                left if row[feature] <= trees.threshold[node] else right
            )
        return (
            sum(trees.cover[child] * evaluate_subtree(child) for child in (left, right))
            / trees.cover[node]
        )

    return sum(
        weight * evaluate_subtree(root)
        for weight, root in zip(trees.weights, trees.roots)
    )


def brute_force_shapley(trees: Trees, row: np.ndarray) -> list[float]:
    n = len(row)
    coalitions = (
        coalition for size in range(n + 1) for coalition in combinations(range(n), size)
    )
    values = {
        frozenset(coalition): coalition_value(trees, row, coalition)
        for coalition in coalitions
    }
    return [
        sum(
            (values[coalition | {feature}] - value)
            / (n * math.comb(n - 1, len(coalition)))
            for coalition, value in values.items()
            if feature not in coalition
        )
        for feature in range(n)
    ]


def random_trees(rng: np.random.Generator, n_features: int) -> Trees:
    """Generate deep trees with highly skewed covers and repeated splits on a feature per path."""
    nodes = []

    def build_subtree(cover: float, n_splits: int) -> int:
        node_id = len(nodes)
        nodes.append(
            [rng.integers(n_features), rng.integers(4), node_id, node_id, 0.0, cover]
        )
        if n_splits:
            left_fraction = rng.choice([1e-4, 0.3, 0.5, 0.9])
            n_left = rng.choice([0, n_splits // 2])
            nodes[node_id][2] = build_subtree(left_fraction * cover, n_left)
            nodes[node_id][3] = build_subtree(
                (1 - left_fraction) * cover, n_splits - 1 - n_left
            )
        nodes[node_id][4] = rng.normal(0, 50)
        return node_id

    roots = np.array(
        [build_subtree(100.0, n_splits) for n_splits in rng.integers(0, 30, 3)]
    )
    return Trees(roots, rng.random(3), *map(np.array, zip(*nodes)))


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        "id % 11 AS a",
        "id * 7 % 13 AS b",
        "nullif(id % 5, 0) AS c",
        "id % 3 AS d",
    )
    features_df = spark.range(0, 400, numPartitions=1).selectExpr(
        "id", *feature_exprs, "1 AS constant"
    )
    wqi_expr = "double(IF(a > 4 AND b > 3, 70, 45) + 2 * d * coalesce(c, 2) + b) AS wqi"
    return materialize(features_df.selectExpr("*", wqi_expr))


@pytest.fixture(scope="module")
def models(spark, rows) -> dict[tuple[str, str], Model]:
    inputs = Preparation.learn(rows, FEATURES), Examples.of(rows, ["id"])
    fit_tasks = (
        partial(fit_model, kind, MODEL_SETTINGS[algorithm], *inputs)
        for kind, algorithm in MODELS
    )
    return dict(zip(MODELS, run_concurrently(spark, *fit_tasks)))


@pytest.mark.parametrize("which", MODELS, ids="-".join)
def test_saved_model_loads_as_standard_pipeline_and_scores_raw_features(
    spark, rows, models, which, output_dir
):
    path = registry.save_model(spark, models[which], output_dir, "20240101_000000")
    stages = [
        json.loads(file.read_text()) for file in Path(path).glob("**/metadata/part-*")
    ]
    assert len(stages) == 5 and all(
        s["class"].startswith("org.apache.spark.ml.") for s in stages
    )

    non_finite_expr = "CASE id % 9 WHEN 0 THEN double('nan') WHEN 1 THEN double('inf') ELSE a END AS a"
    raw_df = rows.selectExpr("constant", "d", "c", "b", non_finite_expr, "id")
    scored_df = PipelineModel.load(path).transform(raw_df)
    output_col = OUTPUT_COLUMNS[which[0]]
    assert scored_df.columns == [*raw_df.columns, output_col]
    assert rows_of(scored_df, "id", output_col) == rows_of(
        registry.load_model(spark, path).predict(raw_df, output_col), "id", output_col
    )


@pytest.fixture(scope="module")
def mixed_models(spark, tiny_data, tmp_path_factory) -> str:
    """Return a model directory with a gradient-boosted classifier and a random forest regressor."""
    models_dir = str(tmp_path_factory.mktemp("mixed"))
    labelled_df = materialize(read_labelled(spark, tiny_data))
    inputs = Preparation.learn(labelled_df, CORE_FEATURES), Examples.of(
        labelled_df, BODY_YEAR_KEYS
    )
    fitted_models = (
        fit_model(k, MODEL_SETTINGS[s], *inputs)
        for k, s in zip(KINDS, ("boosted", "forest"))
    )
    ModelPair(*fitted_models).save(spark, models_dir)
    return models_dir
