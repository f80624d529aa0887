"""Forecast trends with the regressor by varying the year and holding other features constant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnwatch.errors import InputError, ModelError
from tarnwatch.functions import index
from tarnwatch.models.ensembles import Model
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.skew import spread

HORIZON_YEARS = (0, 1, 2, 5)

# Threshold, in WQI points, for a change in the prediction to count as a trend.
TREND_POINTS = 5

_MONTHS_PER_PERIOD = {"month": 1, "year": 12}


def _require_year_feature(regressor: Model) -> None:
    if "sample_year" not in regressor.preparation.features:
        raise ModelError("A regressor that does not know the year has no trend.")


def forecast_groups(
    regressor: Model, features_df: DataFrame, key: str, start_years: Sequence[int]
) -> DataFrame:
    """Forecast each group's mean WQI for each start year and one, two and five years ahead."""
    horizons = (
        {
            "start_year": str(start),
            "years_ahead": str(offset),
            "sample_year": str(start + offset),
        }
        for start in start_years
        for offset in HORIZON_YEARS
    )
    _require_year_feature(regressor)
    fixed_features = [
        name for name in regressor.preparation.features if name != "sample_year"
    ]
    means_df = aggregate_by(
        regressor.predict(
            explode_rows(features_df, [key, *fixed_features], horizons), "estimate"
        ),
        [key, "start_year", "years_ahead"],
        n_samples="count(*)",
        mean_wqi="avg(estimate)",
    )
    changes_df = with_columns(
        means_df,
        wqi_change=_last_minus_first("mean_wqi", f"{key}, start_year", "years_ahead"),
    )
    return with_columns(changes_df, trend=index.trend("wqi_change", TREND_POINTS))


def forecast_samples(
    regressor: Model,
    features_df: DataFrame,
    key: str,
    periods: int = 12,
    period: str = "month",
) -> DataFrame:
    """Forecast each row's WQI at monthly or yearly intervals, starting on its ``sample_date``."""
    if period not in _MONTHS_PER_PERIOD or periods < 1:
        raise InputError(
            "An outlook needs one or more periods of a 'month' or a 'year'."
        )
    _require_year_feature(regressor)
    step_col = f"{period}s_ahead"
    # Repartition before the explode so that the window below needs no additional shuffle.
    steps_df = with_columns(
        spread(features_df, key), **{step_col: f"explode(sequence(0, {periods - 1}))"}
    )
    dated_df = with_columns(
        steps_df,
        forecast_date=f"add_months(sample_date, {_MONTHS_PER_PERIOD[period]} * {step_col})",
    )
    shifted_df = with_columns(
        dated_df, sample_year="year(forecast_date) + (month(forecast_date) - 1) / 12"
    )
    change_expr = _last_minus_first("forecast_wqi", key, step_col)
    return select_columns(
        with_columns(regressor.predict(shifted_df, "forecast_wqi"), change=change_expr),
        key,
        step_col,
        "forecast_date",
        year_value="sample_year",
        forecast_wqi="forecast_wqi",
        **{f"slope_per_{period}": f"change / {periods}"},
        trend=index.trend("change", TREND_POINTS),
    )


def _last_minus_first(value_col: str, partition_by: str, order_by: str) -> str:
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {window_frame})"
    return f"last({value_col}) {window} - first({value_col}) {window}"
