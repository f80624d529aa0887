"""File-based registry for saving, finding and loading models.

A model directory holds entries named ``<kind>_<YYYYMMDD_HHMMSS>.model``. The latest of each kind is
served, with the ``production`` subdirectory taking precedence. A calibrator is stored next to its
regressor under the same timestamp, as is the metadata for models that were tuned together.

Each entry is also a standard Spark ML pipeline (:mod:`tarnwatch.models.portable`).
"""

from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tarnwatch import files
from tarnwatch.errors import ModelError
from tarnwatch.functions.features import CORE_FEATURES
from tarnwatch.functions.values import first_matching_label, literal
from tarnwatch.models.ensembles import (
    CLASSIFIER,
    KINDS,
    REGRESSOR,
    Model,
    Settings,
    get_ensemble_class,
)
from tarnwatch.models.portable import save_pipeline
from tarnwatch.models.preparation import Preparation
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.isotonic import Curves
from tarnwatch.sources.outputs import Outputs, has_output, read_output

# Minimum scores: F1 and R-squared in cross-validation, accuracy and R-squared on the test set.
CV_THRESHOLDS = {CLASSIFIER: 0.70, REGRESSOR: 0.60}
TEST_THRESHOLDS = {CLASSIFIER: 0.75, REGRESSOR: 0.60}

_SERVABLE_PATH_PATTERN = (
    r"r'\A([^/]+)/(production/)?(classifier|regressor)_[^/]*\.model\z'"
)


def new_model_timestamp(spark: SparkSession, models_dir: str) -> str:
    """Return the current UTC timestamp, incremented until it is unique within ``models_dir``."""
    existing_names = " ".join(files.list_directory(spark, models_dir))
    timestamp = datetime.now(UTC)
    while f"{timestamp:%Y%m%d_%H%M%S}" in existing_names:
        timestamp += timedelta(seconds=1)
    return f"{timestamp:%Y%m%d_%H%M%S}"


def save_model(
    spark: SparkSession, model: Model, models_dir: str, stamp: str, **notes: Any
) -> str:
    """Save a model with its type, hyperparameters and feature preprocessing; return its path."""
    path = f"{models_dir}/{model.kind}_{stamp}.model"
    metadata = {
        "ensemble_folder": save_pipeline(model, path),
        "model_type": model.settings.model_type,
        "settings": asdict(model.settings),
        "preparation": asdict(model.preparation),
        "bounds": model.bounds,
    }
    # Write model.json last, as it marks the model as complete.
    files.write_json(
        spark, f"{path}/model.json", {"kind": model.kind, **metadata, **notes}
    )
    return path


def describe_model(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a saved model's metadata, including its notes."""
    return files.read_json(spark, f"{path}/model.json")


def metadata_path(models_dir: str, stamp: str) -> str:
    """Return the path of the JSON metadata file for the models that share a timestamp."""
    return f"{models_dir}/metadata_{stamp}.json"


def load_model(spark: SparkSession, path: str, calibrated: bool = True) -> Model:
    """Load a saved model. If ``calibrated``, include a regressor's calibrator when it has one."""
    metadata = describe_model(spark, path)
    kind = metadata["kind"]
    settings = Settings(**metadata["settings"])
    ensemble_dir = metadata.get("ensemble_folder", "ensemble")
    ensemble = get_ensemble_class(kind, settings).load(f"{path}/{ensemble_dir}")
    use_calibrator = (
        calibrated
        and kind == REGRESSOR
        and has_output(spark, calibrator_path(path), "curve")
    )
    calibrator = (
        load_calibrator(spark, calibrator_path(path)) if use_calibrator else None
    )
    preparation = Preparation(**metadata["preparation"])
    bounds = metadata.get("bounds")
    return Model(
        kind, settings, preparation, ensemble, bounds or Model.bounds, calibrator
    )


def latest_model_path(spark: SparkSession, models_dir: str, kind: str) -> str:
    """Return the path of the latest complete model of ``kind``, preferring ``production``."""
    for directory in (f"{models_dir}/production", models_dir):
        for name in reversed(files.list_directory(spark, directory)):
            is_candidate = name.startswith(f"{kind}_") and name.endswith(".model")
            if is_candidate and files.exists(spark, f"{directory}/{name}/model.json"):
                return f"{directory}/{name}"
    raise ModelError(f"There is no saved {kind} in {models_dir}.")


def calibrator_path(regressor_path: str) -> str:
    """Return the calibrator path for a saved regressor."""
    directory, name = regressor_path.rsplit("/", 1)
    return f"{directory}/calibrator{name.removeprefix(REGRESSOR)}"


def save_calibrator(
    spark: SparkSession, curve: Curves, path: str, **metrics: Any
) -> None:
    """Save a calibration curve and its metrics, replacing any previously saved at ``path``."""
    writer = Outputs(spark, path)
    writer.report("metrics", **metrics)
    writer.table("curve", curve.blocks)


def load_calibrator(spark: SparkSession, path: str) -> Curves:
    """Load the latest calibration curve saved at ``path``."""
    return Curves(read_output(spark, path, "curve"))


def select_for_serving(listing_df: DataFrame) -> DataFrame:
    """Select the model pair to serve from each listed directory and report its readiness."""
    path_exprs = {
        name: f"regexp_extract(file_path, {_SERVABLE_PATH_PATTERN}, {group})"
        for group, name in enumerate(("models_dir", "subfolder", "kind"), 1)
    }
    servable_df = with_columns(
        listing_df.filter(f"file_path RLIKE {_SERVABLE_PATH_PATTERN}"), **path_exprs
    )
    core_features = f"array({', '.join(map(literal, CORE_FEATURES))})"

    def latest_model_expr(kind: str) -> str:
        passes_cv = f"(cv_score >= {literal(CV_THRESHOLDS[kind])} AND NOT isnan(cv_score)) IS TRUE"
        entry = f"struct(subfolder, file_path, feature_names <=> {core_features} AS fits, {passes_cv} AS good)"
        return f"max(IF(kind = {literal(kind)}, {entry}, NULL))"

    failure_conditions = {
        "incomplete": "classifier IS NULL OR regressor IS NULL",
        "schema_mismatch": "NOT (classifier.fits AND regressor.fits)",
    }
    return select_columns(
        aggregate_by(
            servable_df,
            ["models_dir"],
            **{kind: latest_model_expr(kind) for kind in KINDS},
        ),
        "models_dir",
        classifier_path="classifier.file_path",
        regressor_path="regressor.file_path",
        status=first_matching_label(failure_conditions, "ready"),
        gates_passed="(classifier.good AND regressor.good) IS TRUE",
    )
