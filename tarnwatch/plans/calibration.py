"""Jobs that fit and validate monotone calibration to correct a regressor's bias in a new region."""

import logging
import statistics
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.errors import InputError, ModelError
from tarnwatch.functions.statistics import SIGNIFICANCE_LEVEL
from tarnwatch.functions.values import (
    TOLERANCE,
    count_non_null,
    finite_or_default,
    first_matching_label,
    literal,
)
from tarnwatch.jobs import job
from tarnwatch.models import registry
from tarnwatch.models.ensembles import REGRESSOR, Model
from tarnwatch.models.serving import fit_forests
from tarnwatch.operators import calibration, inference, metrics, splits
from tarnwatch.operators.calibration import (
    ERROR_COMPARISON_AGGREGATES,
    ERROR_AFTER,
    ERROR_BEFORE,
    HIGH_ERROR_THRESHOLD,
    calibrate,
    fit_calibrator,
)
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.signed_ranks import MAX_EXACT_SAMPLE_SIZE, signed_rank_tests
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.plans.lookup import harvest_zip_samples
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources.coverage import read_usable_coverage
from tarnwatch.sources.outputs import Outputs, get_latest_output_path
from tarnwatch.sources.schemas import HARVESTED_SAMPLES
from tarnwatch.sources.tables import read_csv
from tarnwatch.sources.waterbodies import read_labelled

log = logging.getLogger(__name__)

CALIBRATOR_FOLDS = 5

# A validation-to-training error ratio above this suggests overfitting.
_OVERFIT_RATIO = 1.5
_MAX_STABLE_FOLD_STD = 2
_MIN_HOLDOUT_ROWS = 10

_CASE_COLUMNS = ("survey_id", "actual_wqi", "predicted_wqi")
_DETAILED_CASE_COLUMNS = (
    *_CASE_COLUMNS,
    "zip_code",
    "state_code",
    "classification",
    "dissolved_oxygen",
)


def _read_cases(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = _CASE_COLUMNS
) -> DataFrame:
    return select_columns(read_usable_coverage(spark, data_dir), *columns)


def _load_calibrated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _read_cases(spark, data_dir, _DETAILED_CASE_COLUMNS)
    return calibrate(cases, fit_calibrator(cases))


def _fit_and_save(
    cases: DataFrame,
    keys: Sequence[str],
    validation_share: float,
    path: str,
    writer: Outputs,
) -> DataFrame:
    """Fit on the training split, validate and save the curve, and write all calibrated cases."""
    split_cases = splits.with_validation_split(cases, keys, validation_share)
    curve = fit_calibrator(split_cases.filter("split = 'train'"))
    calibrated, is_monotone = run_concurrently(
        writer.spark,
        lambda: writer.table("calibrated_cases", calibrate(split_cases, curve)),
        curve.never_fall,
    )
    if not is_monotone:
        raise ModelError("The calibration curve falls somewhere and is not saved.")
    prediction_columns = {"before": "predicted_wqi", "after": "calibrated_wqi"}
    split_metrics = metrics.compare_errors(
        calibrated, ["split"], prediction_columns
    ).collect()
    writer.report("calibration", splits=split_metrics)
    mae_by_split = {row["split"]: row.after_mae or 0 for row in split_metrics}
    if mae_by_split.get("validation", 0) > _OVERFIT_RATIO * mae_by_split.get(
        "train", 0
    ):
        log.warning(
            "The calibrator may be overfitted; its MAE by split is %s.", mae_by_split
        )
    registry.save_calibrator(writer.spark, curve, path, splits=split_metrics)
    return calibrated


def _passes_validation(calibrated: DataFrame) -> bool:
    validation = calibrated.filter("split = 'validation'")
    return bool(
        validation.selectExpr(f"avg({ERROR_AFTER}) < {HIGH_ERROR_THRESHOLD}").first()[0]
    )


@job(stores_result=True, gate=_passes_validation)
def calibrate_from_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    validation_share: float = 0.2,
) -> DataFrame:
    """Fit, validate and save a calibrator from the coverage records' actual and predicted WQI.

    It applies only to the earlier model that made those predictions, so it is saved separately as
    ``calibrator``. Writes ``calibrated_cases`` and the report ``calibration``. The command fails
    unless the validation MAE is under 10.
    """
    writer = Outputs(spark, output_dir)
    path = f"{writer.folder}/calibrator"
    return _fit_and_save(
        _read_cases(spark, data_dir), ["survey_id"], validation_share, path, writer
    )


@job(stores_result=True)
def calibrate_from_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    samples_path: str | None = None,
    min_parameters: int = 4,
    validation_share: float = 0.2,
    models_dir: str | None = None,
) -> DataFrame:
    """Calibrate the regressor for a new region using harvested samples.

    Without ``samples_path`` the job harvests samples first, and without ``models_dir`` it trains a
    regressor. The calibrator is saved and loaded alongside the regressor; scoring jobs can opt in
    to applying it. Writes ``calibrated_cases`` and the report ``calibration``.
    """
    writer = Outputs(spark, output_dir)

    def get_or_create_samples_csv() -> str:
        if samples_path:
            return samples_path
        harvest_zip_samples(spark, data_dir, writer.folder)
        return get_latest_output_path(spark, writer.folder, HARVESTED_SAMPLES.name)

    def load_or_train_regressor() -> tuple[Model, str]:
        registry_dir = models_dir or writer.models_dir
        if not models_dir:
            [model] = fit_forests(read_labelled(spark, data_dir), [REGRESSOR])
            registry.save_model(
                spark,
                model,
                registry_dir,
                registry.new_model_timestamp(spark, registry_dir),
            )
        path = registry.latest_model_path(spark, registry_dir, REGRESSOR)
        return registry.load_model(
            spark, path, calibrated=False
        ), registry.calibrator_path(path)

    csv_path, (regressor, calibrator_path) = run_concurrently(
        spark, get_or_create_samples_csv, load_or_train_regressor
    )
    samples = read_csv(spark, csv_path, HARVESTED_SAMPLES)
    valid_samples = with_columns(
        samples, **{name: finite_or_default(name) for name in PARAMETER_NAMES}
    ).filter(
        f"wqi BETWEEN 0 AND 100 AND {count_non_null(PARAMETER_NAMES)} >= {min_parameters}"
    )
    features = with_columns(
        inference.filter_scorable_samples(valid_samples, "sample_year"),
        actual_wqi="wqi",
    )
    keys = ("zip_code", "sample_date")
    predictions = regressor.predict(features, "predicted_wqi")
    cases = materialize(
        select_columns(predictions, *keys, "actual_wqi", "predicted_wqi")
    )
    if cases.isEmpty():
        raise InputError(f"{csv_path} holds no sample that the regressor can score.")
    return _fit_and_save(cases, keys, validation_share, calibrator_path, writer)


@job()
def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the monotone curve that maps the earlier model's predictions to the actual index."""
    cases = _read_cases(spark, data_dir)
    prediction_counts = aggregate_by(cases, ["predicted_wqi"], n_samples="count(*)")
    return calibrate(prediction_counts, fit_calibrator(cases))


def _cross_validate(
    cases: DataFrame, writer: Outputs
) -> tuple[DataFrame, float | None]:
    """Return the out-of-fold calibrated cases and the mean MAE across folds."""
    fold_cases = splits.with_fold(
        select_columns(cases, *_CASE_COLUMNS), ["survey_id"], CALIBRATOR_FOLDS
    )
    curves = fit_calibrator(fold_cases, splits.training_folds(CALIBRATOR_FOLDS))
    calibrated = writer.table(
        "out_of_fold_cases", calibrate(fold_cases, curves, "fold")
    )
    fold_metrics = sorted(
        aggregate_by(calibrated, ["fold"], **ERROR_COMPARISON_AGGREGATES).collect()
    )
    fold_maes = [fold.mae_after for fold in fold_metrics if fold.mae_after is not None]
    mean_mae = statistics.fmean(fold_maes) if fold_maes else None
    is_stable = bool(fold_maes) and statistics.pstdev(fold_maes) < _MAX_STABLE_FOLD_STD
    writer.report(
        "calibrator_folds", folds=fold_metrics, mean_mae=mean_mae, is_stable=is_stable
    )
    return calibrated, mean_mae


@job(stores_result=True)
def calibrator_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation of the calibrator on the coverage records.

    Writes ``out_of_fold_cases`` and the report ``calibrator_folds``, including a stability check.
    """
    return _cross_validate(_read_cases(spark, data_dir), Outputs(spark, output_dir))[0]


@job()
def calibrator_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of the calibrator's MAE by refitting on 1,000 bootstrap samples."""
    return calibration.bootstrap_mae_interval(materialize(_read_cases(spark, data_dir)))


@job()
def calibrator_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether more coverage records would still improve the calibrator."""
    return calibration.learning_curve(
        calibration.with_record_position(_read_cases(spark, data_dir))
    )


@job()
def linear_versus_monotone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monotone and linear calibration on held-out records."""
    return calibration.compare_with_linear_calibration(
        calibration.with_record_position(_read_cases(spark, data_dir))
    )


def _hold_out_states(
    cases: DataFrame, writer: Outputs
) -> tuple[DataFrame, float | None]:
    """Return per-state errors and the pooled MAE of the held-out states."""
    state_errors = writer.table("state_errors", calibration.state_holdout(cases))
    [pooled] = calibration.pooled_holdout_error(state_errors).collect()
    writer.report("state_holdout", unseen_states=pooled)
    if pooled.n_samples < _MIN_HOLDOUT_ROWS:
        log.warning("The unseen states hold only %d records.", pooled.n_samples)
    return state_errors, pooled.mae_after


@job(stores_result=True)
def calibrator_state_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the calibrator on entire states held out from training.

    Writes ``state_errors`` and the report ``state_holdout`` with the pooled holdout error.
    """
    cases = _read_cases(spark, data_dir, (*_CASE_COLUMNS, "state_code"))
    return _hold_out_states(cases, Outputs(spark, output_dir))[0]


@job()
def calibration_error_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare errors before and after calibration by class, oxygen level and state."""
    return calibration.error_strata(_load_calibrated_cases(spark, data_dir))


@job()
def calibration_significance(
    spark: SparkSession, data_dir: str, *, max_exact: int = MAX_EXACT_SAMPLE_SIZE
) -> DataFrame:
    """Test whether calibration significantly reduces held-out error, by state and oxygen level.

    Each record is calibrated out of fold, with folds assigned by ``survey_id`` modulo 5. The
    signed-rank p-value is exact for groups of up to ``max_exact`` records.
    """
    cases = _read_cases(spark, data_dir, _DETAILED_CASE_COLUMNS)
    fold_cases = with_columns(
        cases, fold=f"int(pmod(survey_id, {CALIBRATOR_FOLDS})) + 1"
    )
    curves = fit_calibrator(fold_cases, splits.training_folds(CALIBRATOR_FOLDS))
    error_reductions = select_columns(
        calibrate(fold_cases, curves, "fold"),
        "state_code",
        gain=f"{ERROR_BEFORE} - {ERROR_AFTER}",
        oxygen_level=f"explode(array_compact(array('all', {calibration.OXYGEN_LEVEL})))",
    )
    verdict_conditions = {
        "unclear": f"p_value >= {SIGNIFICANCE_LEVEL}",
        "better": "positive_rank_sum > negative_rank_sum",
    }
    test_results = signed_rank_tests(
        error_reductions, ["state_code", "oxygen_level"], max_exact, TOLERANCE
    )
    return with_columns(
        test_results, verdict=first_matching_label(verdict_conditions, "worse")
    )


@job()
def calibration_worst_cases(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List the coverage records with the largest errors after calibration."""
    return calibration.worst_cases(_load_calibrated_cases(spark, data_dir), count)


@job()
def calibration_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile records with a calibrated error over ten points: rate, oxygen level and states."""
    return calibration.failure_profile(
        materialize(_load_calibrated_cases(spark, data_dir))
    )


def _check_sample_size(cases: DataFrame, writer: Outputs) -> None:
    ordered = calibration.with_record_position(cases)
    mae_interval, learning_curve, linear_comparison = run_concurrently(
        writer.spark,
        lambda: calibration.bootstrap_mae_interval(cases),
        lambda: calibration.learning_curve(ordered),
        lambda: calibration.compare_with_linear_calibration(ordered),
    )
    writer.report(
        "calibrator_sample_size",
        error_interval=mae_interval,
        learning_curve=learning_curve,
        against_a_line=linear_comparison,
    )


def _find_failures(cases: DataFrame, writer: Outputs) -> DataFrame:
    calibrated = materialize(calibrate(cases, fit_calibrator(cases)))
    profile = materialize(calibration.failure_profile(calibrated))
    writer.table("error_strata", calibration.error_strata(calibrated))
    writer.report(
        "calibrator_failures",
        profile=profile,
        worst_cases=calibration.worst_cases(calibrated),
    )
    return profile


@job(gate=lambda gates: gates.filter("NOT passed").isEmpty())
def validate_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all calibrator checks and return the results of the three release gates.

    In addition to the cross-validation and state holdout outputs, writes ``error_strata``
    and the reports ``calibrator_sample_size`` and ``calibrator_failures``. The command fails unless
    all gates pass.
    """
    writer = Outputs(spark, output_dir)
    cases = materialize(_read_cases(spark, data_dir, _DETAILED_CASE_COLUMNS))
    (_, cv_mae), (_, holdout_mae), profile, _ = run_concurrently(
        spark,
        lambda: _cross_validate(cases, writer),
        lambda: _hold_out_states(cases, writer),
        lambda: _find_failures(cases, writer),
        lambda: _check_sample_size(cases, writer),
    )
    gates = (
        ("cross_validation", literal(cv_mae), HIGH_ERROR_THRESHOLD),
        ("state_holdout", literal(holdout_mae), HIGH_ERROR_THRESHOLD),
        ("high_errors", "n_failures", 1),
    )
    gate_exprs = (
        {
            "gate": literal(name),
            "n_samples": "n_samples",
            "measure": f"double({metric})",
            "passed": f"(double({metric}) < {threshold}) IS TRUE",
        }
        for name, metric, threshold in gates
    )
    return explode_rows(profile, [], gate_exprs)
