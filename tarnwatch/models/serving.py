"""Score samples with a pair of models: a safety classifier and a WQI regressor."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.errors import ModelError
from tarnwatch.functions import index
from tarnwatch.functions.features import CORE_FEATURES
from tarnwatch.models import registry
from tarnwatch.models.ensembles import KINDS, Examples, Model, Settings, fit_model
from tarnwatch.models.preparation import Preparation
from tarnwatch.operators.columns import with_columns
from tarnwatch.operators.training import BODY_YEAR_KEYS
from tarnwatch.runtime import run_concurrently, materialize

# Untuned forest hyperparameters, used when a job is given no model directory.
DEFAULT_FOREST_PARAMS = Settings(n_trees=30, max_depth=9, min_leaf_rows=2)

SCORE_COLUMNS = (
    "predicted_wqi",
    "predicted_class",
    "is_safe",
    "safe_probability",
    "confidence",
)


def fit_forests(
    train_df: DataFrame,
    kinds: Sequence[str] = KINDS,
    settings: Settings = DEFAULT_FOREST_PARAMS,
    features: Sequence[str] = CORE_FEATURES,
    keys: Sequence[str] = BODY_YEAR_KEYS,
) -> list[Model]:
    """Fit untuned forests on the full training table. The same rows give the same forests."""
    spark = train_df.sparkSession
    materialized_df = materialize(
        train_df.select(*dict.fromkeys([*keys, *features, "wqi"]))
    )
    inputs = run_concurrently(
        spark,
        partial(Preparation.learn, materialized_df, features, scale=False),
        partial(Examples.of, materialized_df, keys),
    )
    return run_concurrently(
        spark, *(partial(fit_model, kind, settings, *inputs) for kind in kinds)
    )


@dataclass(frozen=True)
class ModelPair:
    """A classifier and a regressor that both expect the core features, in order."""

    classifier: Model
    regressor: Model

    def __post_init__(self):
        for model in self:
            if tuple(model.preparation.features) != CORE_FEATURES:
                raise ModelError(
                    f"The {model.kind} expects {model.preparation.features}, not the core features."
                )

    def __iter__(self) -> Iterator[Model]:
        return iter((self.classifier, self.regressor))

    @classmethod
    def load(
        cls, spark: SparkSession, models_dir: str, calibrated: bool = False
    ) -> "ModelPair":
        """Load the pair served from ``models_dir``. If ``calibrated``, require its calibrator."""
        paths = [registry.latest_model_path(spark, models_dir, kind) for kind in KINDS]
        loaders = (
            partial(registry.load_model, spark, path, calibrated) for path in paths
        )
        pair = cls(*run_concurrently(spark, *loaders))
        if calibrated and pair.regressor.calibrator is None:
            raise ModelError(
                f"The regressor that {models_dir} serves has no calibrator."
            )
        return pair

    def save(self, spark: SparkSession, models_dir: str) -> None:
        """Save both models under the same timestamp."""
        timestamp = registry.new_model_timestamp(spark, models_dir)
        run_concurrently(
            spark,
            *(
                partial(registry.save_model, spark, m, models_dir, timestamp)
                for m in self
            ),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add :data:`SCORE_COLUMNS`. The class and safety flag derive from the predicted WQI."""
        predictions_df = self.regressor.predict(features_df, "predicted_wqi")
        return with_columns(
            self.classifier.predict(predictions_df, "safe_probability"),
            predicted_class=index.classify_index("predicted_wqi"),
            is_safe=index.is_safe("predicted_wqi"),
            confidence="greatest(safe_probability, 1 - safe_probability)",
        )
