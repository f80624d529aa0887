"""Tests for station time series, forecasts and archive profiling."""

from datetime import date, timedelta
from functools import partial

import pytest

from tarnwatch.errors import InputError
from tarnwatch.operators import series
from tarnwatch.plans import sensor_archive, stations
from tests.support import (
    collect_by_key,
    run_reference_sql,
    make_timestamp,
    get_physical_plan,
    reading,
    rows_of,
)

LAST_DAY = date(2024, 1, 31)


def make_daily_index_rows(name: str, wqi_by_days_ago: dict[int, float]) -> list[tuple]:
    return [
        (name, LAST_DAY - timedelta(days_ago), float(wqi))
        for days_ago, wqi in wqi_by_days_ago.items()
    ]


def test_forecast_requires_enough_points_and_variance_in_trend_window(spark):
    rows = [
        *make_daily_index_rows("rising", {20: 60, 10: 70, 0: 80}),
        *make_daily_index_rows("short", {1: 10, 0: 90}),
        *make_daily_index_rows("flat", {2: 50, 1: 50, 0: 50}),
        *make_daily_index_rows("flat lately", {181: 0, **dict.fromkeys(range(30), 50)}),
        *make_daily_index_rows(
            "thirty points", {900: 99, **dict.fromkeys(range(29), 50)}
        ),
        *make_daily_index_rows("no slope", {2: 50, 1: 60, 0: 50}),
    ]
    daily_df = spark.createDataFrame(rows, "name string, sample_date date, wqi double")
    forecasts_df = series.extrapolate_trends(
        series.fit_trends(daily_df, "name"), "name"
    )
    first_month = collect_by_key(forecasts_df.where("months_ahead = 1"), "name")
    assert {name: row.trend for name, row in first_month.items()} == {
        "rising": "improving",
        "thirty points": "declining",
        "no slope": "stable",
    }
    assert first_month["rising"].slope_per_day == pytest.approx(1)
    assert (
        first_month["rising"].forecast_date,
        first_month["rising"].forecast_wqi,
    ) == (date(2024, 2, 29), 100)


def test_approx_quartiles_are_within_rank_error_tolerance(spark, rough_data):
    results = run_reference_sql("lab_results_ingest", rough_data).to_pandas()
    results = results.dropna(subset=["parameter", "measured_value"])
    groups = results.groupby(
        ["parameter", results.sample_date.map(lambda day: day.year)]
    )
    actual = rows_of(stations.approx_parameter_quantiles(spark, rough_data))
    assert len(actual) == groups.ngroups
    for parameter, year, n, q1, median, q3, lower_fence, upper_fence in actual:
        values = groups.get_group((parameter, year)).measured_value
        assert n == len(values)
        for probability, quantile in ((0.25, q1), (0.5, median), (0.75, q3)):
            assert (values < quantile).sum() <= (probability + 0.001) * n + 1
            assert (values <= quantile).sum() >= (probability - 0.001) * n - 1
        assert (lower_fence, upper_fence) == pytest.approx(
            (4 * q1 - 3 * q3, 4 * q3 - 3 * q1)
        )


def test_sensor_extract_filters_by_site_parameter_and_full_utc_days(spark, data_with):
    boundary_times = [
        make_timestamp(8, 23),
        make_timestamp(9, 0),
        make_timestamp(10, 23),
        make_timestamp(11, 0),
    ]
    rows = [
        reading("1", timestamp, float(i)) for i, timestamp in enumerate(boundary_times)
    ]
    rows += [
        reading("2", make_timestamp(10), 9.0),
        reading("1", make_timestamp(10), 9.0, code="00300"),
    ]
    extract = partial(
        sensor_archive.sensor_extract, spark, data_with(sensor_readings=rows)
    )
    result_df = extract(
        site_codes=["1"], parameters=["ph"], end_date=date(2024, 12, 10), days_back=1
    )
    assert rows_of(result_df, "measured_value") == [(1.0,), (2.0,)]
    assert "GreaterThanOrEqual(measured_at" in get_physical_plan(result_df)
    with pytest.raises(InputError):
        extract(parameters=["lead"])


def test_archive_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny_data):
    plan = get_physical_plan(stations.site_forecast(spark, tiny_data))
    assert "result_comment" not in plan and "loaded_at" not in plan
    assert "EqualTo(sample_media,Water)" in plan and "In(characteristic_name" in plan
    assert plan.count("Arguments: hashpartitioning") == 2
