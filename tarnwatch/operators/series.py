"""Summaries and forecasts of daily water quality index (WQI) time series.

A series has one row per ``key`` and ``sample_date``, so its date range bounds every window's size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tarnwatch.functions import index, statistics
from tarnwatch.functions.values import TOLERANCE, clip, sorted_array_median
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    aggregate_by,
)

MIN_POINTS = 3

# A series with more points than this is fitted on its last six months only.
LONG_SERIES_POINTS = 30
RECENT_WINDOW_DAYS = 180

# Threshold, in WQI points, for a forecast change to count as a trend.
MIN_TREND_POINTS = 2


class TailWindow(NamedTuple):
    """Trailing window of a series: its last ``n_points``, plus all within ``n_days`` of the latest."""

    n_points: int
    n_days: int = 0


# History needed by :func:`fit_trends`: enough points to detect a long series, and the recent window.
TREND_WINDOW = TailWindow(LONG_SERIES_POINTS + 1, RECENT_WINDOW_DAYS)


def summarise_series(daily: DataFrame, key: str) -> DataFrame:
    """Return each series' date range, WQI statistics, number of safe days and latest value."""
    return aggregate_by(
        daily,
        [key],
        n_days="count(*)",
        n_measurements="sum(n_measurements)",
        first_date="min(sample_date)",
        last_date="max(sample_date)",
        mean_wqi="avg(wqi)",
        min_wqi="min(wqi)",
        max_wqi="max(wqi)",
        n_safe_days=f"count_if({index.is_safe('wqi')})",
        latest_wqi="max_by(wqi, sample_date)",
        latest_class="max_by(wqi_class, sample_date)",
    )


def recent_days(daily: DataFrame, key: str, n_days: int = 30) -> DataFrame:
    """Return each series' latest ``n_days`` days with data, ranked by ``recency`` (1 is the latest)."""
    recency = f"row_number() OVER (PARTITION BY {key} ORDER BY sample_date DESC)"
    latest = with_columns(daily, recency=recency).filter(f"recency <= {n_days}")
    return select_columns(
        latest, key, "recency", "sample_date", "wqi", band=index.classify_index("wqi")
    )


def fit_trends(daily: DataFrame, key: str) -> DataFrame:
    """Fit a least-squares slope to each non-constant series with enough points.

    ``forecast_start`` and ``baseline_wqi`` are the series' latest date and its WQI.
    """
    window = f"OVER (PARTITION BY {key})"
    with_day_offsets = select_columns(
        daily,
        key,
        "sample_date",
        "wqi",
        n_points=f"count(*) {window}",
        day=f"datediff(sample_date, max(sample_date) {window})",
    )
    training_points = with_day_offsets.filter(
        f"n_points >= {MIN_POINTS}"
        f" AND (n_points <= {LONG_SERIES_POINTS} OR day >= -{RECENT_WINDOW_DAYS})"
    )
    trends = aggregate_by(
        training_points,
        [key],
        varies="min(wqi) < max(wqi)",
        slope_per_day=f"IF(abs(regr_slope(wqi, day)) < {TOLERANCE}, 0D, regr_slope(wqi, day))",
        forecast_start="max(sample_date)",
        baseline_wqi="max_by(wqi, sample_date)",
    )
    return trends.filter("varies").drop("varies")


def extrapolate_trends(trends: DataFrame, key: str, months: int = 12) -> DataFrame:
    """Extrapolate each trend from its start date and baseline, with one row per month ahead."""

    def forecast_wqi(n_months: str | int) -> str:
        days = f"datediff(add_months(forecast_start, {n_months}), forecast_start)"
        return clip(f"baseline_wqi + slope_per_day * {days}", 0, 100)

    classified = with_columns(
        trends,
        trend=index.trend(f"{forecast_wqi(months)} - baseline_wqi", MIN_TREND_POINTS),
    )
    return select_columns(
        with_columns(classified, months_ahead=f"explode(sequence(1, {months}, 1))"),
        key,
        "months_ahead",
        forecast_date="add_months(forecast_start, months_ahead)",
        baseline_wqi="baseline_wqi",
        slope_per_day="slope_per_day",
        forecast_wqi=forecast_wqi("months_ahead"),
        trend="trend",
    )


def fit_expanding_trends(daily: DataFrame, key: str) -> DataFrame:
    """Compute the :func:`fit_trends` result as of each date in each series, without look-ahead."""
    window = f"PARTITION BY {key} ORDER BY day"
    with_epoch_days = with_columns(daily, day="unix_date(sample_date)")
    with_counts = with_columns(
        with_epoch_days, n_points=f"row_number() OVER ({window})"
    )

    def over_fit_window(aggregate: str) -> str:
        expanding = f"{aggregate} OVER ({window} ROWS UNBOUNDED PRECEDING)"
        rolling = f"{aggregate} OVER ({window} RANGE {RECENT_WINDOW_DAYS} PRECEDING)"
        return f"IF(n_points <= {LONG_SERIES_POINTS}, {expanding}, {rolling})"

    fitted = with_columns(
        with_counts,
        varies=f"{over_fit_window('min(wqi)')} < {over_fit_window('max(wqi)')}",
        slope=over_fit_window("regr_slope(wqi, day)"),
    )
    return select_columns(
        fitted.filter(f"n_points >= {MIN_POINTS} AND varies"),
        key,
        slope_per_day=_snap_to_zero("slope"),
        forecast_start="sample_date",
        baseline_wqi="wqi",
    )


def backtest(daily: DataFrame, key: str, months: int = 12) -> DataFrame:
    """Compute rolling-origin forecast errors for a materialized series, by ``months_ahead``.

    Each forecast is compared with its target month's median; months without data are skipped.
    ``no_change_mae`` is the error of a naive forecast that carries the last WQI forward.
    """
    by_month = with_columns(daily, month="trunc(sample_date, 'month')")
    actuals = aggregate_by(by_month, [key, "month"], outcome="median(wqi)")
    forecasts = extrapolate_trends(fit_expanding_trends(daily, key), key, months)
    forecasts_by_month = with_columns(forecasts, month="trunc(forecast_date, 'month')")
    errors = aggregate_by(
        forecasts_by_month.join(actuals, [key, "month"]),
        [key, "months_ahead"],
        n_forecasts="count(*)",
        bias=_snap_to_zero("avg(forecast_wqi - outcome)"),
        mae=_snap_to_zero("avg(abs(forecast_wqi - outcome))"),
        no_change_mae=_snap_to_zero("avg(abs(baseline_wqi - outcome))"),
    )
    return with_columns(errors, beats_no_change=f"no_change_mae - mae > {TOLERANCE}")


def _snap_to_zero(value: str) -> str:
    return f"IF(abs({value}) < {TOLERANCE}, 0D, {value})"


def seasonal_trends(daily: DataFrame, key: str) -> DataFrame:
    """Run the seasonal Kendall test on each series and estimate its Sen's slope per year.

    To remove seasonality, each monthly median is compared only with the same month in other
    years. Series with no calendar month observed in at least two years are omitted.
    """
    monthly_medians = aggregate_by(
        with_columns(daily, year="year(sample_date)", month="month(sample_date)"),
        [key, "month", "year"],
        wqi="median(wqi)",
    )
    seasons = aggregate_by(
        monthly_medians,
        [key, "month"],
        years="sort_array(collect_list(struct(year, wqi)))",
    )
    is_tie = f"abs(b.wqi - a.wqi) <= {TOLERANCE}"
    slope = f"IF({is_tie}, 0, (b.wqi - a.wqi) / (b.year - a.year))"
    pairwise_slopes = f"transform(slice(years, i + 2, size(years)), b -> {slope})"
    # A group of t tied values is visited t times, so each subtracts 1/t of the tie correction.
    tie_counts = f"transform(years, a -> size(filter(years, b -> {is_tie})))"
    uncorrected_term = "(size(years) - 1L) * (2 * size(years) + 5)"
    season_stats = with_columns_no_inline(
        seasons,
        slopes=f"flatten(transform(years, (a, i) -> {pairwise_slopes}))",
        variance=f"aggregate({tie_counts}, 0L, (sum, t) -> sum + {uncorrected_term} - (t - 1) * (2 * t + 5))",
    )
    totals = aggregate_by(
        season_stats,
        [key],
        n_months="sum(size(years))",
        slopes="sort_array(flatten(collect_list(slopes)))",
        s_variance="sum(variance) / 18",
    )
    kendall_stats = with_columns_no_inline(
        totals.filter("size(slopes) > 0"),
        slope=sorted_array_median("slopes"),
        kendall_s="aggregate(slopes, 0L, (sum, slope) -> sum + bigint(sign(slope)))",
    )
    p_value = statistics.normal_two_sided_p_value(
        "try_divide(abs(kendall_s) - 1, sqrt(s_variance))"
    )
    return select_columns(
        with_columns(kendall_stats, p_value=f"IF(kendall_s = 0, 1D, {p_value})"),
        key,
        "n_months",
        n_pairs="bigint(size(slopes))",
        slope_per_year=f"IF(abs(slope) < {TOLERANCE}, 0D, slope)",
        kendall_s="kendall_s",
        s_variance="s_variance",
        p_value="p_value",
        trend=index.trend(
            f"IF(p_value < {statistics.SIGNIFICANCE_LEVEL}, kendall_s, 0)", 0
        ),
    )
