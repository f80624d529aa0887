"""Jobs that evaluate and compare models on holdout predictions."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tarnwatch.errors import InputError
from tarnwatch.functions.statistics import SIGNIFICANCE_LEVEL
from tarnwatch.functions.values import literal
from tarnwatch.jobs import job
from tarnwatch.operators import intervals, metrics, paired
from tarnwatch.operators.bootstrap import (
    CONFIDENCE_PCT,
    Metric,
    QuantileMetric,
    WeightedMetric,
    bootstrap_intervals,
)
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.normality import shapiro_wilk
from tarnwatch.operators.resampling import N_BUNDLES, N_RESAMPLES
from tarnwatch.operators.splits import SEED
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources.schemas import HOLDOUT_PREDICTIONS
from tarnwatch.sources.tables import read_table

BASELINE_MODEL = "calibrated"
_CASE_KEYS = ["model_name", "case_id"]


def _read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, HOLDOUT_PREDICTIONS)
    return metrics.filter_valid_estimates(predictions).dropDuplicates(_CASE_KEYS)


def _read_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, HOLDOUT_PREDICTIONS)
    return metrics.filter_valid_probabilities(predictions).dropDuplicates(_CASE_KEYS)


def _pairs(spark: SparkSession, data_dir: str, baseline: str) -> DataFrame:
    return paired.pair_with_baseline(_read_estimates(spark, data_dir), baseline)


@job()
def prediction_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's predictions for duplicates, missing data and out-of-range values."""
    failure_conditions = {
        "n_missing_actual": "actual_wqi IS NULL OR isnan(actual_wqi)",
        "n_bad_actual": "NOT isnan(actual_wqi) AND actual_wqi NOT BETWEEN 0 AND 100",
        "n_missing_prediction": "predicted_wqi IS NULL OR isnan(predicted_wqi)",
        "n_infinite_prediction": "abs(predicted_wqi) = double('inf')",
        "n_bad_probability": "(safe_probability BETWEEN 0 AND 1) IS NOT TRUE",
    }
    predictions = read_table(spark, data_dir, HOLDOUT_PREDICTIONS)
    flags = {
        name: f"bool_or({condition})" for name, condition in failure_conditions.items()
    }
    model_counts = aggregate_by(
        aggregate_by(predictions, _CASE_KEYS, copies="count(*)", **flags),
        ["model_name"],
        n_cases="count(*)",
        n_repeats="sum(copies - 1)",
        **{name: f"count_if({name})" for name in failure_conditions},
    )
    total_cases = predictions.selectExpr("count(DISTINCT case_id)").scalar()
    checked = with_columns(
        model_counts.withColumn("all_cases", total_cases),
        n_skipped="all_cases - n_cases",
        passed=f"all_cases = n_cases AND {' + '.join(failure_conditions)} = 0",
    )
    return select_columns(
        checked,
        "model_name",
        "n_cases",
        "n_repeats",
        "n_skipped",
        *failure_conditions,
        "passed",
    )


@job()
def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, rates, Brier score and exact ROC AUC."""
    probability_counts = metrics.counts_by_probability(
        _read_probabilities(spark, data_dir), "model_name"
    )
    return metrics.classification_summary(probability_counts, "model_name")


@job()
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's four confusion matrix cells as counts and percentages of its cases."""
    count_exprs = {
        name: f"count_if({condition})"
        for name, condition in metrics.CONFUSION_OUTCOMES.items()
    }
    model_counts = aggregate_by(
        _read_probabilities(spark, data_dir),
        ["model_name"],
        total="count(*)",
        **count_exprs,
    )
    cells = (
        {
            "outcome": literal(name),
            "n_cases": name,
            "share_pct": f"100 * {name} / total",
        }
        for name in count_exprs
    )
    return explode_rows(model_counts, ["model_name"], cells)


@job()
def reliability_table(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute each model's reliability curve (predicted vs. observed) and calibration error."""
    return metrics.reliability_curve(
        _read_probabilities(spark, data_dir), "model_name", bins
    )


@job()
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics, R-squared and residual statistics."""
    return metrics.regression_summary(_read_estimates(spark, data_dir), "model_name")


@job()
def error_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error within each band of the actual water quality index (WQI)."""
    return metrics.band_errors(_read_estimates(spark, data_dir), "model_name")


@job()
def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each model's residuals for normality and heteroscedasticity."""
    return metrics.residual_tests(_read_estimates(spark, data_dir), "model_name")


@job()
def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 normal Q-Q plot points for each model's residuals."""
    return metrics.qq_plot_points(_read_estimates(spark, data_dir), "model_name")


@job()
def bootstrap_metric_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bundles: int = N_BUNDLES,
    roc_steps: int = intervals.ROC_STEPS,
) -> DataFrame:
    """Compute 95% bootstrap intervals for each model's classification and regression metrics.

    All cases are used. Resamples draw from ``n_bundles`` random buckets of cases, or from
    ``roc_steps`` ROC curve steps per class; increasing either slightly refines the intervals.
    """
    probabilities = _read_probabilities(spark, data_dir)
    estimates = _read_estimates(spark, data_dir)
    classification_intervals, regression_intervals = run_concurrently(
        spark,
        lambda: intervals.classification_intervals(
            probabilities, "model_name", roc_steps
        ),
        lambda: materialize(
            intervals.regression_intervals(estimates, *_CASE_KEYS, n_bundles)
        ),
    )
    return classification_intervals.unionByName(regression_intervals)


@job()
def bootstrap_any_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence_pcts: Sequence[int] = (90, 95, 99),
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute bootstrap intervals for each model's median error and ECE, per confidence level."""

    def compute_intervals(name: str, cases: DataFrame, metric: Metric) -> DataFrame:
        labelled = with_columns(cases, metric=literal(name))
        keys = ["model_name", "metric"]
        return bootstrap_intervals(
            labelled, keys, metric, confidence_pcts, n_resamples, seed
        )

    error_intervals, ece_intervals = run_concurrently(
        spark,
        partial(
            compute_intervals,
            "median_error",
            _read_estimates(spark, data_dir),
            metrics.median_error(),
        ),
        partial(
            compute_intervals,
            "ece",
            _read_probabilities(spark, data_dir),
            metrics.calibration_error(),
        ),
    )
    return error_intervals.union(ece_intervals)


@job()
def bootstrap_own_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    quantile_of: str = "predicted_wqi - actual_wqi",
    share: float = 0.95,
    aggregate: str | None = None,
    confidence_pct: float = CONFIDENCE_PCT,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's bootstrap confidence interval for a custom SQL metric.

    The SQL may reference ``actual_wqi`` and ``predicted_wqi``. An ``aggregate`` must count each row
    ``weight`` times. If it is omitted, the metric is the exact ``share`` quantile of the numeric
    expression ``quantile_of``; by default, the 95th percentile of predicted minus actual. Prefer
    that form to the ``percentile`` aggregate, which collects all values of a resample in one task.
    """
    columns = {name: name for name in ("actual_wqi", "predicted_wqi")}
    metric = (
        WeightedMetric(columns, aggregate)
        if aggregate
        else QuantileMetric(quantile_of, share)
    )
    cases = _read_estimates(spark, data_dir)
    confidence_pcts = [float(confidence_pct)]
    try:
        return bootstrap_intervals(
            cases, ["model_name"], metric, confidence_pcts, n_resamples, seed
        )
    except AnalysisException as error:
        expr, expr_kind = (
            (aggregate, "aggregate") if aggregate else (quantile_of, "number")
        )
        raise InputError(
            f"{expr} is not a usable {expr_kind}: {error.getMessage()}"
        ) from error


@job()
def shapiro_wilk_test(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_MODEL
) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each model's residuals and gains over the baseline.

    The paired t-test is only valid if the gains are normally distributed. For more than 5,000
    values the p-value is extrapolated and flagged as such.
    """
    cases = materialize(_read_estimates(spark, data_dir))
    residuals = select_columns(
        cases, "model_name", series="'residual'", value=metrics.RESIDUAL
    )
    pairs = paired.pair_with_baseline(cases, baseline)
    gains = select_columns(pairs, "model_name", series="'gain'", value="gain")
    return with_columns(
        shapiro_wilk(residuals.union(gains), ["model_name", "series"], "value"),
        is_normal=f"IF(series = 'gain', p_value >= {SIGNIFICANCE_LEVEL}, p_value > {SIGNIFICANCE_LEVEL})",
    )


@job()
def paired_error_test(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_MODEL
) -> DataFrame:
    """Compare each model with the baseline: paired t-test, normality check and effect size."""
    return paired.t_test(_pairs(spark, data_dir, baseline))


@job()
def signed_rank_test(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_MODEL
) -> DataFrame:
    """Compare each model with the baseline using the non-parametric Wilcoxon signed-rank test."""
    return paired.signed_ranks(_pairs(spark, data_dir, baseline))


@job()
def permutation_test(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_MODEL
) -> DataFrame:
    """Run a paired permutation test on each model's error difference from the baseline."""
    return paired.sign_flips(materialize(_pairs(spark, data_dir, baseline)))


@job()
def bootstrap_mae_difference(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_MODEL
) -> DataFrame:
    """Compute a 95% bootstrap interval for each model's MAE reduction from the baseline."""
    return paired.gain_interval(materialize(_pairs(spark, data_dir, baseline)))
