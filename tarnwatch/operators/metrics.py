"""Evaluation metrics, computed for multiple models or folds at once.

Regression metrics use ``actual_wqi`` and ``predicted_wqi``; classification metrics use
``actual_wqi`` and ``safe_probability``. ``key`` is the grouping column.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from tarnwatch.functions import statistics
from tarnwatch.functions.index import CLASS_CUTOFFS, SAFE_THRESHOLD
from tarnwatch.functions.statistics import SIGNIFICANCE_LEVEL
from tarnwatch.functions.values import case_when, is_finite, literal
from tarnwatch.operators.bootstrap import SumBasedMetric, QuantileMetric
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.ranks import running_totals, cumulative_value_counts
from tarnwatch.runtime import materialize

RESIDUAL = "(actual_wqi - predicted_wqi)"
_ACTUAL_SAFE = f"actual_wqi >= {SAFE_THRESHOLD}"
_PREDICTED_SAFE = "safe_probability > 0.5D"

# The cells of the confusion matrix; safe water is the positive class.
CONFUSION_OUTCOMES = {
    "true_positives": f"{_ACTUAL_SAFE} AND {_PREDICTED_SAFE}",
    "false_positives": f"NOT {_ACTUAL_SAFE} AND {_PREDICTED_SAFE}",
    "false_negatives": f"{_ACTUAL_SAFE} AND NOT {_PREDICTED_SAFE}",
    "true_negatives": f"NOT {_ACTUAL_SAFE} AND NOT {_PREDICTED_SAFE}",
}

# Rates derived from the confusion matrix. Precision, recall and F1 are 0 if the denominator is 0.
CLASSIFICATION_RATES = {
    "accuracy": f"try_divide(true_positives + true_negatives, {' + '.join(CONFUSION_OUTCOMES)})",
    "safe_precision": "coalesce(try_divide(true_positives, true_positives + false_positives), 0)",
    "safe_recall": "coalesce(try_divide(true_positives, true_positives + false_negatives), 0)",
    "f1": (
        "coalesce(try_divide(2 * true_positives,"
        " 2 * true_positives + false_positives + false_negatives), 0)"
    ),
}


def filter_valid_estimates(predictions: DataFrame) -> DataFrame:
    """Keep rows with ``actual_wqi`` in [0, 100] and a finite ``predicted_wqi``."""
    return predictions.filter(
        f"actual_wqi BETWEEN 0 AND 100 AND {is_finite('predicted_wqi')}"
    )


def filter_valid_probabilities(predictions: DataFrame) -> DataFrame:
    """Keep rows with ``actual_wqi`` in [0, 100] and ``safe_probability`` in [0, 1]."""
    return predictions.filter(
        "actual_wqi BETWEEN 0 AND 100 AND safe_probability BETWEEN 0 AND 1"
    )


def _explained_fraction(unexplained_variance: str) -> str:
    fraction = f"1 - try_divide({unexplained_variance}, var_pop(actual_wqi))"
    return f"IF(min(actual_wqi) < max(actual_wqi), {fraction}, NULL)"


def error_aggregates(prediction_col: str, prefix: str = "") -> dict[str, str]:
    """Build SQL aggregates for the MAE, RMSE and R-squared of ``prediction_col``."""
    mse = f"avg(pow(actual_wqi - {prediction_col}, 2))"
    return {
        f"{prefix}mae": f"avg(abs(actual_wqi - {prediction_col}))",
        f"{prefix}rmse": f"sqrt({mse})",
        f"{prefix}r2": _explained_fraction(mse),
    }


def compare_errors(
    predictions: DataFrame, keys: Sequence[str], prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute per-group error metrics for each prediction column, prefixed with its given name."""
    metric_exprs = {}
    for name, prediction_col in prediction_cols.items():
        metric_exprs |= error_aggregates(prediction_col, f"{name}_")
    return aggregate_by(predictions, keys, n_cases="count(*)", **metric_exprs)


def regression_summary(predictions: DataFrame, key: str) -> DataFrame:
    """Compute error metrics, explained variance and residual statistics per group."""
    error_exprs = error_aggregates("predicted_wqi")
    return aggregate_by(
        predictions,
        [key],
        n_cases="count(*)",
        mae=error_exprs["mae"],
        mse=f"avg(pow({RESIDUAL}, 2))",
        rmse=error_exprs["rmse"],
        r2=error_exprs["r2"],
        explained_variance=_explained_fraction(f"var_pop({RESIDUAL})"),
        mean_residual=f"avg({RESIDUAL})",
        std_residual=f"stddev_pop({RESIDUAL})",
        min_residual=f"min({RESIDUAL})",
        max_residual=f"max({RESIDUAL})",
    )


def band_errors(predictions: DataFrame, key: str) -> DataFrame:
    """Compute the MAE for each class band of the actual index. Upper bounds are exclusive."""
    bands = (
        (
            f"actual_wqi < {high}",
            f"named_struct('band_low', {low}, 'band_high', {high})",
        )
        for low, high in pairwise((0, *reversed(CLASS_CUTOFFS), 100))
    )
    banded_df = with_columns(
        predictions.filter("actual_wqi < 100"), band=case_when(bands)
    ).select("*", "band.*")
    return aggregate_by(
        banded_df,
        [key, "band_low", "band_high"],
        n_cases="count(*)",
        mae=f"avg(abs({RESIDUAL}))",
    )


def counts_by_probability(predictions: DataFrame, key: str) -> DataFrame:
    """Count outcomes per distinct probability, with running totals of safe and unsafe cases."""
    count_exprs = {
        name: f"count_if({condition})" for name, condition in CONFUSION_OUTCOMES.items()
    }
    probability_counts = with_columns(
        aggregate_by(predictions, [key, "safe_probability"], **count_exprs),
        safe="true_positives + false_negatives",
        unsafe="false_positives + true_negatives",
    )
    return running_totals(
        probability_counts, [key], ["safe_probability"], ["safe", "unsafe"]
    )


def classification_summary(probability_counts: DataFrame, key: str) -> DataFrame:
    """Compute the confusion matrix, classification rates, Brier score and exact ROC AUC.

    ``probability_counts`` is the result of :func:`counts_by_probability`.
    """
    totals = aggregate_by(
        probability_counts,
        [key],
        n_cases="sum(safe + unsafe)",
        **{name: f"sum({name})" for name in CONFUSION_OUTCOMES},
        misses="sum(safe * pow(1 - safe_probability, 2) + unsafe * pow(safe_probability, 2))",
        pairs_in_order="sum(safe * (unsafe_before + unsafe / 2))",
        pairs="double(sum(safe)) * sum(unsafe)",
    )
    return select_columns(
        totals,
        key,
        "n_cases",
        *CONFUSION_OUTCOMES,
        **CLASSIFICATION_RATES,
        brier="misses / n_cases",
        roc_auc="try_divide(pairs_in_order, pairs)",
    )


def _probability_bin(n_bins: int) -> str:
    width = 1 / n_bins
    branches = (
        (f"safe_probability < {literal(edge * width)}", str(edge - 1))
        for edge in range(1, n_bins)
    )
    return case_when(branches, str(n_bins - 1))


def median_error() -> QuantileMetric:
    """Return the median absolute error as a bootstrap metric."""
    return QuantileMetric(f"abs({RESIDUAL})")


def calibration_error(n_bins: int = 10) -> SumBasedMetric:
    """Return the expected calibration error of :func:`reliability_curve` as a bootstrap metric."""
    bin_expr = _probability_bin(n_bins)
    error_expr = f"int({_ACTUAL_SAFE}) - safe_probability"
    bin_errors = {
        f"gap_{bin_id}": f"IF({bin_expr} = {bin_id}, {error_expr}, 0)"
        for bin_id in range(n_bins)
    }
    return SumBasedMetric(
        bin_errors, f"({' + '.join(f'abs({name})' for name in bin_errors)}) / n_cases"
    )


def reliability_curve(predictions: DataFrame, key: str, n_bins: int = 10) -> DataFrame:
    """Compare predicted probabilities with observed safe rates in equal-width bins.

    Includes the expected calibration error. Empty bins use their midpoint as ``mean_probability``.
    """
    bin_stats = aggregate_by(
        with_columns(predictions, bin=_probability_bin(n_bins)),
        [key, "bin"],
        figures=f"struct(count(*) AS n, avg(safe_probability) AS told, avg(int({_ACTUAL_SAFE})) AS seen)",
    )
    group_stats = aggregate_by(
        bin_stats,
        [key],
        bins="map_from_entries(collect_list(struct(bin, figures)))",
        ece="sum(figures.n * abs(figures.seen - figures.told)) / sum(figures.n)",
    )
    return select_columns(
        with_columns(group_stats, bin=f"explode(sequence(0, {n_bins - 1}))"),
        key,
        "bin",
        n_cases="coalesce(bins[bin].n, 0)",
        mean_probability=f"coalesce(bins[bin].told, (bin + 0.5D) / {n_bins})",
        safe_share="coalesce(bins[bin].seen, 0)",
        ece="ece",
    )


def rank_correlation(
    materialized_df: DataFrame, key: str, x_col: str, y_col: str
) -> DataFrame:
    """Compute the Spearman ``correlation`` of two columns per group; ties get their mean rank."""
    centred_rank = "mean_rank - (n_total + 1) / 2"
    x_ranks = select_columns(
        cumulative_value_counts(materialized_df, [key], x_col),
        key,
        x_col,
        first_rank=centred_rank,
    )
    pair_counts = aggregate_by(materialized_df, [key, x_col, y_col], n="count(*)").join(
        x_ranks, [key, x_col]
    )
    sums_by_y = aggregate_by(
        pair_counts,
        [key, y_col],
        n="sum(n)",
        first_sum="sum(n * first_rank)",
        first_squares="sum(n * pow(first_rank, 2))",
    )
    ranked_df = with_columns(
        running_totals(sums_by_y, [key], [y_col]), rank="n_before + (n - n_total) / 2"
    )
    rho = "try_divide(sum(first_sum * rank), sqrt(sum(first_squares) * sum(n * pow(rank, 2))))"
    return aggregate_by(
        ranked_df, [key], correlation=f"IF(abs({rho}) > 1, sign({rho}), {rho})"
    )


def residual_tests(predictions: DataFrame, key: str) -> DataFrame:
    """Test the residuals for normality (Jarque-Bera) and heteroscedasticity (Spearman)."""
    residuals = materialize(
        select_columns(predictions, key, "predicted_wqi", residual=RESIDUAL)
    )
    normality_stats = aggregate_by(
        residuals,
        [key],
        n_cases="count(*)",
        jarque_bera=statistics.jarque_bera("residual"),
    ).filter("n_cases >= 3")
    correlations = rank_correlation(
        with_columns(residuals, size="abs(residual)"), key, "size", "predicted_wqi"
    )
    t_statistic = "correlation * sqrt(try_divide(n_cases - 2, 1 - pow(correlation, 2)))"
    p_value = statistics.student_t_p_value(t_statistic, "n_cases - 2")
    test_results = with_columns(
        normality_stats.join(correlations, key),
        normality_p=statistics.normality_p("jarque_bera"),
        spread_p=f"IF(abs(correlation) = 1, 0D, {p_value})",
    )
    return select_columns(
        test_results,
        key,
        "n_cases",
        "jarque_bera",
        "normality_p",
        is_normal=f"normality_p > {SIGNIFICANCE_LEVEL}",
        spread_corr="correlation",
        spread_p="spread_p",
        is_heteroscedastic=f"spread_p < {SIGNIFICANCE_LEVEL} AND abs(correlation) > 0.1",
    )


def qq_plot_points(
    predictions: DataFrame, key: str, max_points: int = 100
) -> DataFrame:
    """Pair residuals at evenly spaced ranks with normal quantiles (1% to 99%) for a Q-Q plot."""
    value_counts = cumulative_value_counts(
        select_columns(predictions, key, observed=RESIDUAL), [key], "observed"
    )
    n_intervals = f"(least(n_total, {max_points}) - 1)"

    def first_point_at_or_after(position: str) -> str:
        return (
            f"(({position}) * {n_intervals} + n_total - 2) DIV nullif(n_total - 1, 0)"
        )

    point_ranges = with_columns(
        value_counts,
        first_point=first_point_at_or_after("n_before"),
        last_point=f"least({first_point_at_or_after('n_before + n')} - 1, {n_intervals})",
    ).filter("first_point <= last_point")
    return select_columns(
        with_columns(
            point_ranges,
            point_no="explode(sequence(int(first_point), int(last_point)))",
        ),
        key,
        "point_no",
        theoretical=statistics.normal_quantile(
            f"0.01D + 0.98D * point_no / {n_intervals}"
        ),
        observed="observed",
    )
