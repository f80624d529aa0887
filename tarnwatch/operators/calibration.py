"""Isotonic calibration of model predictions, with validation checks.

All functions expect input that is cheap to rescan, with ``actual_wqi`` and a model's
``predicted_wqi``. The checks also need the coverage records' id, state, class and oxygen level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from tarnwatch.functions.index import QUALITY_CLASSES
from tarnwatch.functions.values import TOLERANCE, first_matching_label, literal, is_in
from tarnwatch.operators import splits
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.isotonic import Curves, fit_isotonic_curves, bootstrap_errors
from tarnwatch.operators.ranks import running_totals
from tarnwatch.operators.resampling import N_RESAMPLES, interval_aggregates
from tarnwatch.operators.skew import fan_out_join
from tarnwatch.runtime import materialize

# Error, in index points, above which a record is a failure. The holdout MAE must also be below it.
HIGH_ERROR_THRESHOLD = 10

# Fraction of the records, in 128ths, used for training at each learning curve stage.
LEARNING_CURVE_STAGES = {1: 20, 2: 40, 3: 60, 4: 80, 5: 100}

ERROR_BEFORE = "abs(actual_wqi - predicted_wqi)"
ERROR_AFTER = "abs(actual_wqi - calibrated_wqi)"
ERROR_COMPARISON_AGGREGATES = {
    "n_samples": "count(*)",
    "mae_before": f"avg({ERROR_BEFORE})",
    "mae_after": f"avg({ERROR_AFTER})",
    "improvement_pct": f"100 - try_divide(100 * avg({ERROR_AFTER}), avg({ERROR_BEFORE}))",
}

OXYGEN_LEVEL = first_matching_label(
    {
        "low": "dissolved_oxygen > 0 AND dissolved_oxygen <= 6",
        "medium": "dissolved_oxygen > 6 AND dissolved_oxygen <= 8",
        "high": "dissolved_oxygen > 8 AND dissolved_oxygen <= 100",
    }
)

_MIN_ROWS_TO_RESAMPLE = 5
_NARROW_INTERVAL_WIDTH = 3
_PLATEAU_RANGE = 1
_MIN_STATE_ROWS = 3


def fit_calibrator(predictions: DataFrame, curve_ids_expr: str = "array(0)") -> Curves:
    """Fit a least-squares isotonic regression of actual values on predictions."""
    return fit_isotonic_curves(
        predictions, "predicted_wqi", "actual_wqi", curve_ids_expr
    )


def calibrate(
    predictions: DataFrame, calibrator: Curves, curve_id_expr: str = "0"
) -> DataFrame:
    """Apply the calibrator to ``predicted_wqi`` and add the result as ``calibrated_wqi``."""
    return calibrator.read(
        predictions, "predicted_wqi", "calibrated_wqi", curve_id_expr
    )


def bootstrap_mae_interval(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean and 95% interval of the held-out MAE over bootstrap refits."""
    n_samples = predictions.count()
    errors = bootstrap_errors(
        predictions, "survey_id", "predicted_wqi", "actual_wqi", N_RESAMPLES
    )
    interval = aggregate_by(
        errors.filter(literal(n_samples >= _MIN_ROWS_TO_RESAMPLE)),
        [],
        n_samples=f"{n_samples}L",
        n_resamples=str(N_RESAMPLES),
        mean_mae="round(avg(mae), 10)",
        **interval_aggregates("mae"),
    )
    return with_columns(
        interval, is_narrow=f"ci_upper - ci_lower < {_NARROW_INTERVAL_WIDTH}"
    )


def with_record_position(predictions: DataFrame) -> DataFrame:
    """Materialize the rows with their 0-based position by id (``n_before``) and ``n_total``."""
    records = select_columns(
        predictions, "survey_id", "actual_wqi", "predicted_wqi", everything="0", n="1L"
    )
    return materialize(running_totals(records, ["everything"], ["survey_id"]))


def _n_train(stage: int) -> str:
    return f"(n_total * {LEARNING_CURVE_STAGES[stage]} DIV 128)"


def learning_curve(ordered_df: DataFrame) -> DataFrame:
    """Fit on growing prefixes of the records and return each stage's MAE on the remainder."""
    train_stages_expr = ", ".join(
        f"IF(n_before < {_n_train(s)}, {s}, NULL)" for s in LEARNING_CURVE_STAGES
    )
    curves = fit_calibrator(ordered_df, f"array_compact(array({train_stages_expr}))")
    stages = (
        {"stage": str(stage), "n_train": _n_train(stage)}
        for stage in LEARNING_CURVE_STAGES
    )
    test_df = explode_rows(ordered_df, ordered_df.columns, stages).filter(
        "n_train BETWEEN 1 AND n_before"
    )
    errors = aggregate_by(
        calibrate(test_df, curves, "stage"),
        ["stage", "n_train"],
        n_test="count(*)",
        mae=f"avg({ERROR_AFTER})",
    )
    late_stage_mae = "IF(stage >= 3, mae, NULL)"
    summary = aggregate_by(
        errors,
        [],
        stages="collect_list(struct(*))",
        has_plateau=f"count({late_stage_mae}) = 3 AND max({late_stage_mae}) - min({late_stage_mae}) < {_PLATEAU_RANGE}",
    )
    return summary.selectExpr("inline(stages)", "has_plateau")


def compare_with_linear_calibration(ordered_df: DataFrame) -> DataFrame:
    """Return one row comparing uncalibrated, linear and isotonic MAE on the trailing holdout."""
    is_train = f"n_before < {_n_train(max(LEARNING_CURVE_STAGES))}"
    train_df = ordered_df.filter(is_train)
    linear_fit = train_df.selectExpr(
        "IF(min(predicted_wqi) < max(predicted_wqi), named_struct("
        "'slope', regr_slope(actual_wqi, predicted_wqi),"
        " 'intercept', regr_intercept(actual_wqi, predicted_wqi)), NULL)"
    ).scalar()
    error_exprs = {
        "raw_mae": ERROR_BEFORE,
        "linear_mae": "abs(actual_wqi - line.intercept - line.slope * predicted_wqi)",
        "monotone_mae": ERROR_AFTER,
    }
    comparison = aggregate_by(
        calibrate(ordered_df, fit_calibrator(train_df)).withColumn("line", linear_fit),
        [],
        n_train=f"count_if({is_train})",
        n_test=f"count_if(NOT {is_train})",
        slope="max(line.slope)",
        intercept="max(line.intercept)",
        **{
            name: f"avg(IF({is_train}, NULL, {error}))"
            for name, error in error_exprs.items()
        },
    )
    return with_columns(
        comparison, monotone_wins=f"(monotone_mae < linear_mae - {TOLERANCE}) IS TRUE"
    )


def state_holdout(predictions: DataFrame) -> DataFrame:
    """Return per-state MAE before and after calibration, training on a random 80% of the states."""
    states = predictions.select("state_code").distinct()
    state_splits = select_columns(
        splits.with_shuffled_position(states, ["state_code"], stratum="0"),
        "state_code",
        split="IF(place < stratum_size * 4 DIV 5, 'train', 'test')",
    )
    split_df = fan_out_join(predictions, state_splits, ["state_code"])
    calibrated_df = calibrate(
        split_df, fit_calibrator(split_df.filter("split = 'train'"))
    )
    errors = aggregate_by(
        calibrated_df, ["state_code", "split"], **ERROR_COMPARISON_AGGREGATES
    )
    return select_columns(
        errors, "state_code", "n_samples", "split", "mae_before", "mae_after"
    )


def pooled_holdout_error(state_errors: DataFrame) -> DataFrame:
    """Return one row with the MAE over all records in the test states of :func:`state_holdout`."""
    pooled_mae = "sum(mae_after * n_samples) / sum(n_samples)"
    return aggregate_by(
        state_errors.filter("split = 'test'"),
        [],
        n_samples="coalesce(sum(n_samples), 0)",
        mae_after=pooled_mae,
        passed=f"({pooled_mae} < {HIGH_ERROR_THRESHOLD}) IS TRUE",
    )


def error_strata(calibrated_df: DataFrame) -> DataFrame:
    """Return pre- and post-calibration MAE by class, oxygen level and state, ranked worst first."""
    strata = {
        "class": f"IF({is_in('classification', QUALITY_CLASSES[:-1])}, classification, NULL)",
        "oxygen": OXYGEN_LEVEL,
        "state": "state_code",
    }
    stratified_df = explode_rows(
        calibrated_df,
        ["actual_wqi", "predicted_wqi", "calibrated_wqi"],
        (
            {"dimension": literal(name), "stratum": stratum}
            for name, stratum in strata.items()
        ),
    ).filter("stratum IS NOT NULL")
    errors = aggregate_by(
        stratified_df, ["dimension", "stratum"], **ERROR_COMPARISON_AGGREGATES
    )
    rank_window = "PARTITION BY dimension ORDER BY round(mae_after, 9) DESC, stratum"
    return with_columns(
        errors.filter(f"dimension != 'state' OR n_samples >= {_MIN_STATE_ROWS}"),
        worst_rank=f"row_number() OVER ({rank_window})",
    )


def _collect_top_rows(
    df: DataFrame, order_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return one row whose ``leaders`` array holds the first rows by ascending ``order_cols``."""
    top_rows = df.orderBy(*order_cols).limit(limit)
    fields = [*order_cols, *(name for name in df.columns if name not in order_cols)]
    return top_rows.agg(sort_array(collect_list(struct(*fields))).alias("leaders"))


def worst_cases(calibrated_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the records with the largest absolute errors after calibration."""
    errors = with_columns(
        calibrated_df, abs_error=ERROR_AFTER, precedence=f"0 - round({ERROR_AFTER}, 9)"
    )
    ranked_df = _collect_top_rows(errors, ["precedence", "survey_id"], limit).select(
        posexplode("leaders")
    )
    output_cols = (
        "survey_id",
        "zip_code",
        "state_code",
        "actual_wqi",
        "calibrated_wqi",
        "abs_error",
        "dissolved_oxygen",
    )
    return ranked_df.selectExpr(
        "pos + 1 AS worst_rank", *(f"col.{name}" for name in output_cols)
    )


def failure_profile(calibrated_df: DataFrame) -> DataFrame:
    """Summarize high-error records in one row: failure rate, mean oxygen and top states.

    The input is scanned twice, so it should be materialized.
    """
    is_failure = f"{ERROR_AFTER} > {HIGH_ERROR_THRESHOLD} + {TOLERANCE}"
    failures_by_state = aggregate_by(
        calibrated_df.filter(is_failure), ["state_code"], precedence="-count(*)"
    )
    top_states = _collect_top_rows(
        failures_by_state, ["precedence", "state_code"], 5
    ).select("leaders.state_code")
    profile = aggregate_by(
        calibrated_df,
        [],
        n_samples="count(*)",
        n_failures=f"count_if({is_failure})",
        failure_pct=f"try_divide(100 * count_if({is_failure}), count(*))",
        failure_mean_oxygen=f"avg(IF({is_failure}, dissolved_oxygen, NULL))",
        overall_mean_oxygen="avg(dissolved_oxygen)",
    )
    return profile.withColumn("top_states", top_states.scalar())
