"""Tests for model tuning, registration and cross-validation. Small grids replace the defaults."""

import inspect
import json
from dataclasses import replace

import numpy as np
import pytest

from tarnwatch import files
from tarnwatch.models import registry
from tarnwatch.models.ensembles import Examples, Settings, fit_model, input_array
from tarnwatch.models.preparation import Preparation
from tests.support import rows_of

SMALL_FORESTS = [Settings(10, 2, 2), Settings(10, 8, 2)]
SMALL_BOOSTED = [Settings(2, 3, learning_rate=0.3), Settings(8, 3, learning_rate=0.3)]


def steps(spark, labels: str = "IF(a > 5, 80, 40) + 2 * b + id % 7"):
    """Build a ten-fold dataset whose default WQI label depends on two of the three features."""
    feature_exprs = (
        "id % 11 AS a",
        "id * 7 % 13 AS b",
        "1 AS constant",
        "int(id % 10) + 1 AS fold",
    )
    return (
        spark.range(600)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", f"double({labels}) AS wqi")
    )


@pytest.fixture(scope="module")
def inputs(spark) -> tuple[Preparation, Examples]:
    train_df = steps(spark)
    return Preparation.learn(train_df, ["a", "b", "constant"]), Examples.of(
        train_df, ["id"]
    )


def collect_features_and_predictions(model, df) -> tuple[np.ndarray, ...]:
    predictions_df = model.predict(df, "estimate").select(
        input_array(model.preparation), "estimate"
    )
    return tuple(map(np.array, zip(*predictions_df.collect())))


def test_forest_trained_on_two_rows_predicts_within_label_range(spark, inputs):
    examples = Examples.of(steps(spark, labels="80 + id").filter("id < 2"), ["id"])
    model = fit_model("regressor", Settings(50, 3), inputs[0], examples)
    assert all(
        80 <= prediction <= 81
        for prediction in collect_features_and_predictions(model, examples.rows)[1]
    )


def test_classifier_trains_on_single_class(spark, inputs):
    unsafe_examples = Examples.of(steps(spark, labels="10"), ["id"])
    model = fit_model("classifier", Settings(2, 2), inputs[0], unsafe_examples)
    assert set(collect_features_and_predictions(model, unsafe_examples.rows)[1]) == {0}


def test_registry_prefers_production_models_and_skips_incomplete_models(
    spark, tmp_path
):
    def get_latest_relative_path() -> str:
        return registry.latest_model_path(
            spark, str(tmp_path), "regressor"
        ).removeprefix(f"{tmp_path}/")

    for name in ("regressor_20240101_000000.model", "regressor_20240202_000000.model"):
        files.write_json(spark, f"{tmp_path}/{name}/model.json", {})
    (tmp_path / "regressor_20240303_000000.model").mkdir()
    assert get_latest_relative_path() == "regressor_20240202_000000.model"
    files.write_json(
        spark, f"{tmp_path}/production/regressor_20200101_000000.model/model.json", {}
    )
    assert get_latest_relative_path() == "production/regressor_20200101_000000.model"
