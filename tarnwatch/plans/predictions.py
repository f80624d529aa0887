"""Jobs for feature preparation, model scoring and prediction explanations.

Jobs that need models accept ``models_dir``. If it is omitted, they first train untuned random
forests on the water-body records in the data directory. A saved calibrator changes safety verdicts,
so it is only applied when ``calibrated`` is set.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.errors import ModelError
from tarnwatch.functions import index
from tarnwatch.functions.features import CORE_FEATURES, availability, feature_group
from tarnwatch.functions.ranges import SUSPECT_NITRATE
from tarnwatch.functions.values import TOLERANCE, literal, to_utc_date
from tarnwatch.jobs import job
from tarnwatch.models import explain, projection, registry
from tarnwatch.models.ensembles import KINDS, REGRESSOR, Model, Settings
from tarnwatch.models.explain import Explainer
from tarnwatch.models.preparation import Preparation
from tarnwatch.models.serving import (
    DEFAULT_FOREST_PARAMS,
    SCORE_COLUMNS,
    ModelPair,
    fit_forests,
)
from tarnwatch.operators import inference, series
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.skew import ensure_parallelism
from tarnwatch.parameters import MODEL_PARAMETERS
from tarnwatch.plans.lookup import add_trend_slopes, build_lookup
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources.outputs import Outputs, read_report
from tarnwatch.sources.samples import read_samples
from tarnwatch.sources.waterbodies import read_labelled

log = logging.getLogger(__name__)

_LOOKUP_PREDICTION_COLUMNS = {
    "predicted_wqi": "double",
    "predicted_class": "string",
    "is_safe": "boolean",
    "confidence": "double",
}

_FORECAST_MONTHS = 12
_IS_FLAT_FORECAST = f"max(abs(forecast_wqi - baseline_wqi)) OVER (PARTITION BY request_id) <= {TOLERANCE}"


def load_or_train_models(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> ModelPair:
    """Load the model pair from ``models_dir``, or train a new pair if no directory is given."""
    if models_dir:
        return ModelPair.load(spark, models_dir)
    return ModelPair(*fit_forests(read_labelled(spark, data_dir)))


def _load_or_train_and_save_models(
    data_dir: str,
    models_dir: str | None,
    writer: Outputs,
    calibrated: bool,
    forest: Settings = DEFAULT_FOREST_PARAMS,
) -> ModelPair:
    """Like :func:`load_or_train_models`, but save new models with the outputs and reload them."""
    spark = writer.spark
    if not models_dir:
        trained_models = fit_forests(read_labelled(spark, data_dir), settings=forest)
        ModelPair(*trained_models).save(spark, writer.models_dir)
    return ModelPair.load(spark, models_dir or writer.models_dir, calibrated)


def _load_or_train_regressor(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> Model:
    if models_dir:
        path = registry.latest_model_path(spark, models_dir, REGRESSOR)
        return registry.load_model(spark, path, calibrated=False)
    return fit_forests(read_labelled(spark, data_dir), [REGRESSOR])[0]


def _read_scorable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.filter_scorable_samples(
        ensure_parallelism(read_samples(spark, data_dir))
    )


def build_request_features(results_df: DataFrame) -> DataFrame:
    """Build features from each successful request's medians and flag whether it can be scored."""
    year_expr = f"year({to_utc_date('requested_at')})"
    features_df = inference.with_features(results_df.filter("status = 'ok'"), year_expr)
    return with_columns(features_df, scored=inference.is_scorable())


@job()
def inference_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate samples and build the 18 core features in the order the models expect.

    Writes ``rejected_samples`` with each sample's rejection reasons.
    """
    samples_df = read_samples(spark, data_dir)
    Outputs(spark, output_dir).table(
        "rejected_samples", inference.rejected_samples(samples_df)
    )
    if n_suspect := samples_df.filter(f"nitrate > {literal(SUSPECT_NITRATE)}").count():
        log.warning(
            "%d samples have so much nitrate that it may be given as NO3.", n_suspect
        )
    return select_columns(
        inference.filter_scorable_samples(samples_df), "sample_id", *CORE_FEATURES
    )


@job()
def impute_and_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reuse_from: str | None = None,
) -> DataFrame:
    """Fit imputation and scaling statistics on the training table and apply them to the samples.

    Writes the statistics to the ``preparation`` report. Set ``reuse_from`` to the output directory
    of a previous run to reuse its statistics instead of refitting.
    """
    if reuse_from:
        preprocessor = Preparation(
            **read_report(spark, reuse_from, "preparation")["figures"]
        )
    else:
        training_df = materialize(
            select_columns(read_labelled(spark, data_dir), *CORE_FEATURES)
        )
        preprocessor = Preparation.learn(training_df, CORE_FEATURES)
    Outputs(spark, output_dir).report("preparation", figures=asdict(preprocessor))
    features_df = inference.filter_scorable_samples(read_samples(spark, data_dir))
    return preprocessor.apply(features_df, "sample_id")


@job()
def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per state how often each feature is derived from measured versus imputed values."""
    # Only the null pattern matters, so pre-aggregate by pattern before exploding by feature.
    null_masks = {name: f"IF({name} IS NULL, NULL, true)" for name in MODEL_PARAMETERS}
    valid_df = inference.filter_scorable_samples(read_samples(spark, data_dir))
    pattern_counts_df = with_columns(
        aggregate_by(
            select_columns(valid_df, "state_code", **null_masks),
            ["state_code", *null_masks],
            n="count(*)",
        ),
        n_in_state="sum(n) OVER (PARTITION BY state_code)",
    )
    feature_rows = (
        {
            "feature": literal(name),
            "availability": availability(name),
            "feature_group": literal(feature_group(name)),
        }
        for name in CORE_FEATURES
    )
    return aggregate_by(
        explode_rows(
            pattern_counts_df, ["state_code", "n", "n_in_state"], feature_rows
        ),
        ["state_code", "feature", "availability", "feature_group"],
        n_samples="sum(n)",
        share_pct="100 * sum(n) / max(n_in_state)",
    )


@job(stores_result=True)
def score_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    calibrated: bool = False,
    forest: Settings = DEFAULT_FOREST_PARAMS,
) -> DataFrame:
    """Score every valid sample with the saved safety classifier and WQI regressor.

    ``forest`` sets the hyperparameters if the job trains its own models. Writes ``sample_scores``,
    which also includes each score's margins and colour, and ``rejected_samples`` with each sample's
    rejection reasons.
    """
    writer = Outputs(spark, output_dir)
    models = _load_or_train_and_save_models(
        data_dir, models_dir, writer, calibrated, forest
    )
    predictions_df = models.score(_read_scorable_samples(spark, data_dir))
    extra_columns = {
        **index.margins("predicted_wqi"),
        "colour": index.class_colour("predicted_class"),
    }
    scores_df, _ = writer.tables(
        sample_scores=select_columns(
            predictions_df, "sample_id", *SCORE_COLUMNS, **extra_columns
        ).drop("band"),
        rejected_samples=inference.rejected_samples(read_samples(spark, data_dir)),
    )
    return scores_df.drop(*extra_columns)


@job()
def zip_lookup_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    calibrated: bool = False,
) -> DataFrame:
    """Add the predicted WQI, class, safety flag and confidence to each successful lookup.

    ``scored`` indicates whether a request's medians are within the models' valid ranges. If a model
    is missing or expects different features, the job logs a warning and returns null predictions.
    Models trained by the job are saved under ``models``.
    """
    writer = Outputs(spark, output_dir)

    def try_get_models() -> ModelPair | None:
        try:
            return _load_or_train_and_save_models(
                data_dir, models_dir, writer, calibrated
            )
        except ModelError as exc:
            log.warning("Answering without predictions. %s", exc)
            return None

    results_df, models = run_concurrently(
        spark,
        lambda: materialize(build_lookup(spark, data_dir).answers()),
        try_get_models,
    )
    df = build_request_features(results_df)
    if models:
        masked_predictions = {
            name: f"IF(scored, {name}, NULL)" for name in _LOOKUP_PREDICTION_COLUMNS
        }
        df = with_columns(models.score(df), **masked_predictions)
    else:
        null_predictions = {
            name: f"{dtype}(NULL)" for name, dtype in _LOOKUP_PREDICTION_COLUMNS.items()
        }
        df = with_columns(df, **null_predictions)
    return select_columns(
        df, "request_id", "wqi", "scored", *_LOOKUP_PREDICTION_COLUMNS
    )


@job()
def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    feature: str | None = None,
) -> DataFrame:
    """Rank the features of both models by importance and compare their ranks.

    Set ``feature`` to filter the result to a single feature.
    """
    importance_df = explain.importance_table(
        spark, load_or_train_models(spark, data_dir, models_dir)
    )
    return explain.compare_feature(importance_df, feature) if feature else importance_df


@job()
def feature_importance_summary(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Return each model's top feature and the combined importance share of its top ten features."""
    return explain.importance_summary(
        feature_importance(spark, data_dir, models_dir=models_dir)
    )


def add_model_explanations(
    spark: SparkSession, models: ModelPair, features_df: DataFrame, exact: bool = False
) -> DataFrame:
    """Add one explanation column per model, named after the model's ``kind``."""
    explainer_factories = (partial(Explainer, spark, model, exact) for model in models)
    for explainer in run_concurrently(spark, *explainer_factories):
        features_df = explainer.explain(features_df, explainer.model.kind)
    return features_df


@job()
def prediction_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Decompose both models' predictions into a base value plus one contribution per feature.

    Boosted models use Shapley values (in log-odds for the classifier). Random forests use Shapley
    values if ``exact`` is set, and decision-path contributions otherwise.
    """
    models = load_or_train_models(spark, data_dir, models_dir)
    explained_df = add_model_explanations(
        spark, models, _read_scorable_samples(spark, data_dir), exact
    )
    explanation_rows = ({"model": literal(kind), "explanation": kind} for kind in KINDS)
    return explain.contribution_rows(
        explode_rows(explained_df, ["sample_id"], explanation_rows)
    )


@job(stores_result=True)
def decision_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Return each sample's predicted verdict and the top features supporting it.

    The factors match the classifier contributions from :func:`prediction_contributions` for the
    same ``exact`` setting. Writes ``decisions``, which also includes plain-text explanations.
    """
    models = load_or_train_models(spark, data_dir, models_dir)
    predictions_df = models.regressor.predict(
        _read_scorable_samples(spark, data_dir), "predicted_wqi"
    )
    explained_df = Explainer(spark, models.classifier, exact).explain(
        predictions_df, "explanation"
    )
    decisions_df = select_columns(
        explain.with_decision(explained_df, "explanation"),
        "sample_id",
        "predicted_wqi",
        "verdict",
        "confidence_pct",
        factors="supporting.feature",
        factor_contributions="supporting.contribution",
        sentences="sentences",
    )
    return Outputs(spark, output_dir).table("decisions", decisions_df).drop("sentences")


@job()
def model_year_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    start_years: Sequence[int] = (2010, 2024),
) -> DataFrame:
    """Forecast each state's mean predicted WQI one, two and five years ahead."""
    regressor = _load_or_train_regressor(spark, data_dir, models_dir)
    features_df = _read_scorable_samples(spark, data_dir)
    return projection.forecast_groups(regressor, features_df, "state_code", start_years)


@job()
def model_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    periods: int = 12,
    period: str = "month",
) -> DataFrame:
    """Forecast samples that have no history by advancing the regressor's year feature."""
    regressor = _load_or_train_regressor(spark, data_dir, models_dir)
    features_df = inference.filter_scorable_samples(read_samples(spark, data_dir))
    return projection.forecast_samples(
        regressor, features_df, "sample_id", periods, period
    )


def _forecast_with_model(slopes_df: DataFrame, regressor: Model) -> DataFrame:
    """Return a 12-month forecast, or the rejection reasons, for each request without a trend."""
    no_trend_df = with_columns(
        slopes_df.filter("slope_per_day IS NULL"), sample_date="forecast_start"
    )
    features_df = inference.filter_scorable_samples(no_trend_df)
    forecasts_df = projection.forecast_samples(
        regressor, features_df, "request_id", _FORECAST_MONTHS
    )
    rejected_df = select_columns(
        inference.rejected_samples(no_trend_df),
        "request_id",
        "reasons",
        months_ahead=f"explode(sequence(0, {_FORECAST_MONTHS - 1}))",
    )
    baseline_expr = (
        "max(IF(months_ahead = 0, forecast_wqi, NULL)) OVER (PARTITION BY request_id)"
    )
    return with_columns(
        forecasts_df.unionByName(rejected_df, allowMissingColumns=True),
        method="IF(reasons IS NULL, 'model', 'out_of_range')",
        baseline_wqi=baseline_expr,
    )


@job()
def lookup_model_forecast(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Forecast with the regressor for successful requests that have no historical trend.

    If the medians are outside the model's valid ranges, ``method`` is ``out_of_range`` and
    ``reasons`` is populated instead of the forecast. Forecasts beyond the last training year are
    constant and flagged with ``is_flat``.
    """
    slopes_df, regressor = run_concurrently(
        spark,
        lambda: add_trend_slopes(build_lookup(spark, data_dir)),
        lambda: _load_or_train_regressor(spark, data_dir, models_dir),
    )
    return with_columns(
        _forecast_with_model(slopes_df, regressor), is_flat=_IS_FLAT_FORECAST
    )


@job(stores_result=True)
def lookup_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
) -> DataFrame:
    """Forecast 12 months per successful request from its history, falling back to the regressor.

    ``method`` records which was used. If neither applies, it is ``out_of_range`` and the forecasts
    are null. Writes ``outlooks``.
    """
    writer = Outputs(spark, output_dir)
    slopes_df, models = run_concurrently(
        spark,
        lambda: add_trend_slopes(build_lookup(spark, data_dir)),
        lambda: _load_or_train_and_save_models(
            data_dir, models_dir, writer, calibrated=False
        ),
    )
    trends_df = slopes_df.filter("slope_per_day IS NOT NULL")
    trend_forecasts_df = with_columns(
        series.extrapolate_trends(trends_df, "request_id", _FORECAST_MONTHS),
        method="'historical_linear'",
        period="months_ahead",
    )
    model_forecasts_df = with_columns(
        _forecast_with_model(slopes_df, models.regressor), period="months_ahead + 1"
    )
    forecasts_df = trend_forecasts_df.unionByName(
        model_forecasts_df, allowMissingColumns=True
    )
    final_wqi_expr = f"max(IF(period = {_FORECAST_MONTHS}, forecast_wqi, NULL)) OVER (PARTITION BY request_id)"
    outlooks_df = select_columns(
        forecasts_df.join(
            select_columns(slopes_df, "request_id", wqi="baseline_wqi"), "request_id"
        ),
        *(
            "request_id",
            "period",
            "wqi",
            "method",
            "forecast_date",
            "forecast_wqi",
            "baseline_wqi",
        ),
        wqi_change=f"{final_wqi_expr} - baseline_wqi",
        trend="trend",
        is_flat=_IS_FLAT_FORECAST,
    )
    return writer.table("outlooks", outlooks_df)
