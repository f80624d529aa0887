"""Test that overlapping searches share measurements and still return exact per-search results."""

import random
import re
from datetime import date, timedelta
from statistics import median

import pyarrow as pa
import pytest

from tarnwatch.operators import series, skew
from tarnwatch.plans import lookup, report
from tests.support import (
    assert_matches_reference_sql,
    make_lab_result,
    get_physical_plan,
    place,
    request,
    rows_of,
    make_station,
    write_table,
)

N_RESULTS = 600


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    """Write a synthetic dataset with a few stations and many searches, each with a distinct radius."""
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("town")

    def make_random_date() -> date:
        return date(1969, 12, 1) + timedelta(rng.randrange(64))

    def make_random_result() -> dict:
        name = rng.choice(["pH", "Nitrate", "Turbidity"])
        value = rng.choice(["ND", "7", f"{rng.uniform(0, 14):.2f}"])
        return make_lab_result(
            f"s{rng.randrange(6)}", name, value, sample_date=make_random_date()
        )

    def make_random_request(request_id: int) -> dict:
        date_range = dict(
            zip(
                ("start_date", "end_date"),
                sorted([make_random_date(), make_random_date()]),
            )
        )
        return request(
            request_id,
            f"0000{request_id % 2}",
            radius_miles=10.0 + request_id,
            **date_range,
        )

    write_table(
        data_dir, "zip_places", [place(f"0000{n}", 0.1 + n / 2, 10.5) for n in range(2)]
    )
    write_table(
        data_dir, "stations", [make_station(f"s{n}", n / 8, 10.5) for n in range(6)]
    )
    write_table(
        data_dir, "lab_results", [make_random_result() for _ in range(N_RESULTS)]
    )
    write_table(
        data_dir,
        "search_requests",
        [make_random_request(request_id) for request_id in range(40)],
    )
    write_table(data_dir, "sensor_site_files", [])
    write_table(data_dir, "sensor_readings", [])
    return str(data_dir)


def count_bundle_scans(plans: list[str]) -> int:
    """Count passes over the bundled measurements (cogroup nodes) in the physical plans."""
    return len(
        re.findall(r"^\(\d+\) FlatMapCoGroupsInArrow", "\n".join(plans), re.MULTILINE)
    )


@pytest.mark.parametrize("tail", [series.TailWindow(5), series.TailWindow(3, 10)])
def test_tail_window_returns_series_suffix_without_changing_lookup_results(
    spark, town, tail
):
    zip_lookup = lookup.build_lookup(spark, town)
    full_series = rows_of(zip_lookup.daily_index("search_id"))

    def is_in_tail(search_id: int, day: date) -> bool:
        remaining_dates = [
            row[1] for row in full_series if row[0] == search_id and row[1] >= day
        ]
        return (
            len(remaining_dates) <= tail.n_points
            or (max(remaining_dates) - day).days <= tail.n_days
        )

    expected = [row for row in full_series if is_in_tail(*row[:2])]
    assert 0 < len(expected) < len(full_series)
    assert rows_of(zip_lookup.daily_index("search_id", tail)) == expected
    assert_matches_reference_sql(
        zip_lookup.answers().select(*lookup.LOOKUP_RESULT_COLUMNS), "zip_lookup", town
    )


def test_report_computes_results_and_recent_days_in_one_pass(spark, town, stored_plans):
    zip_lookup = lookup.build_lookup(spark, town)
    result_df = report._get_results_with_recent_days(zip_lookup)
    assert count_bundle_scans([*stored_plans, get_physical_plan(result_df)]) == 1
    exploded_df = result_df.selectExpr("search_id", "explode(recent_days) AS line")
    expected_df = series.recent_days(zip_lookup.daily_index("search_id"), "search_id")
    dates_df = exploded_df.selectExpr("search_id", "date(left(line, 10))")
    assert rows_of(dates_df) == rows_of(expected_df, "search_id", "sample_date")


def test_forecast_slopes_match_full_series_and_use_one_pass(
    spark, data_with, stored_plans
):
    # Sample every 20 days so that one date falls exactly on the boundary of the recent window.
    rng = random.Random(3)
    sample_dates = [date(2024, 12, 31) - timedelta(20 * n) for n in range(45)]
    data_dir = data_with(
        zip_places=[place("00001", 0.1, 10.5)],
        stations=[make_station("A", 0.1, 10.5)],
        lab_results=[
            make_lab_result("A", "pH", rng.choice("45678"), sample_date=d)
            for d in sample_dates
        ],
        search_requests=[
            request(n, "00001", start_date=sample_dates[n]) for n in (8, 29, 30, 31, 44)
        ],
        sensor_site_files=[],
        sensor_readings=[],
    )
    zip_lookup = lookup.build_lookup(spark, data_dir)
    slopes = dict(
        rows_of(lookup.add_trend_slopes(zip_lookup), "request_id", "slope_per_day")
    )
    assert count_bundle_scans(stored_plans) == 1
    trends_df = series.fit_trends(zip_lookup.daily_index("request_id"), "request_id")
    assert slopes == pytest.approx(
        dict(rows_of(trends_df, "request_id", "slope_per_day")), rel=1e-9
    )


def test_daily_index_is_computed_once_above_broadcast_threshold(
    spark, town, stored_plans, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    daily_index_df = lookup.lookup_daily_index(spark, town)
    assert count_bundle_scans([*stored_plans, get_physical_plan(daily_index_df)]) == 1
    assert_matches_reference_sql(daily_index_df, "lookup_daily_index", town)
