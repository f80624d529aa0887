"""Tests comparing station counts from daily sketches with exact counts from the measurements."""

import shutil
from datetime import date, timedelta
from itertools import combinations_with_replacement

import pandas as pd
import pytest

from tarnwatch.operators.sketches import daily_summaries, with_period_counts
from tarnwatch.plans import periods
from tarnwatch.runtime import materialize
from tests.support import run_reference_sql, rows_of


def assert_counts(row, measurements_pdf: pd.DataFrame, start: date, end: date) -> None:
    period_pdf = measurements_pdf[
        measurements_pdf.day.between(start.toordinal(), end.toordinal())
    ]
    state_pdf = period_pdf[period_pdf.state_code == row.state_code]
    assert row.n_state_measurements == state_pdf.n.sum()
    for estimate, pdf in (
        (row.n_state_stations, state_pdf),
        (row.n_stations, period_pdf),
    ):
        assert estimate == pytest.approx(pdf.site_id.nunique(), rel=0.05)


def test_computes_request_and_monthly_counts_from_summaries_only(
    spark, rough_data, tmp_path
):
    results_pdf = run_reference_sql("lab_results_ingest", rough_data).to_pandas()
    valid_results_pdf = results_pdf.dropna(subset=["parameter", "measured_value"])
    daily_counts = valid_results_pdf.assign(
        day=valid_results_pdf.sample_date.map(date.toordinal)
    ).value_counts(["site_id", "day"])
    stations_pdf = run_reference_sql("stations_ingest", rough_data).to_pandas()[
        ["site_id", "state_code"]
    ]
    measurements_pdf = daily_counts.reset_index(name="n").merge(
        stations_pdf, how="left"
    )
    requests_pdf = pd.read_parquet(f"{rough_data}/search_requests.parquet").set_index(
        "request_id"
    )
    valid_requests_pdf = (
        run_reference_sql("request_validation", rough_data)
        .to_pandas()
        .query("status == 'ok'")
    )

    growth_rows = periods.network_growth(
        spark, rough_data, str(tmp_path / "first"), months=3
    ).collect()
    assert {row.state_code for row in growth_rows} == set(
        measurements_pdf.state_code.dropna()
    )
    for row in growth_rows[::7]:
        month = pd.Period(row.month, "M")
        assert_counts(row, measurements_pdf, (month - 2).start_time, month.end_time)

    for name in ("search_requests", "zip_places"):
        shutil.copytree(
            f"{rough_data}/{name}.parquet", tmp_path / "asked" / f"{name}.parquet"
        )
    count_rows = periods.station_counts_by_period(
        spark, str(tmp_path / "asked"), summaries_dir=str(tmp_path / "first")
    ).collect()
    assert sorted(row.request_id for row in count_rows) == sorted(
        valid_requests_pdf.request_id
    )
    for row in count_rows:
        assert_counts(
            row,
            measurements_pdf,
            *requests_pdf.loc[row.request_id, ["start_date", "end_date"]],
        )


def test_large_network_estimates_are_within_five_percent_for_every_period(spark):
    first_day = date(1969, 12, 28)
    measurements_df = spark.range(11 * 30_000).selectExpr(
        "string(id DIV 30000 * 9000 + id % 30000) AS site_id",
        f"date_add(DATE '{first_day}', int(id DIV 30000)) AS sample_date",
        "1D AS measured_value",
    )
    stations_df = spark.range(0, 120_000, 3).selectExpr(
        "string(id) AS site_id", "'AA' AS state_code"
    )
    summaries_df = materialize(daily_summaries(measurements_df, stations_df))
    assert summaries_df.selectExpr(
        "count(*) = 22 AND max(length(stations)) < 17000"
    ).first()[0]

    day_ranges = list(combinations_with_replacement(range(-1, 13), 2))
    periods_df = spark.createDataFrame(
        [
            (start, end, "AA", first_day + timedelta(start), first_day + timedelta(end))
            for start, end in day_ranges
        ],
        "a int, b int, state_code string, start_date date, end_date date",
    )
    for start, end, *_, n_measurements, n_state_stations, n_stations in rows_of(
        with_period_counts(periods_df, summaries_df)
    ):
        n_days = max(min(end, 10) - max(start, 0) + 1, 0)
        exact_count = n_days and 30_000 + 9_000 * (n_days - 1)
        assert n_measurements == 10_000 * n_days
        assert (n_state_stations, n_stations) == pytest.approx(
            (exact_count / 3, exact_count), rel=0.05
        )
