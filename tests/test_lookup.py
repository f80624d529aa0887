"""Lookup tests on a synthetic dataset where each ZIP code covers a different scenario."""

import gzip
from datetime import date

import pytest

from tarnwatch.plans import geography, lookup
from tarnwatch.sources.outputs import get_latest_output_path, read_output
from tests.support import (
    NAN,
    assert_matches_reference_sql,
    collect_by_key,
    make_lab_result,
    make_timestamp,
    get_physical_plan,
    place,
    reading,
    request,
    rows_of,
    make_station,
    write_table,
)

# The same sensor is listed three times, at two distinct locations.
SENSOR_LIST = (
    "site_no\tsite_tp_cd\tdec_lat_va\tdec_long_va\n15s\t7s\t16s\t16s\n"
    "0001\tST\t0\t20.01\n0001\tST\t0\t20.01\n0001\tST\t0.1\t19.9\n"
)
INPUT_TABLES = {
    "zip_places": [place(f"0000{n}", 0, 10 * n, state_code="AA") for n in range(1, 7)],
    "stations": [
        make_station("near", 0, 10),
        make_station("also near", 0.1, 10),
        make_station("well", 0, 10, site_type="Well"),
        make_station("sea", 0, 10, site_type="Ocean"),
        make_station("beyond the sensor", 0.5, 20),
        make_station("35 miles off", 0.5, 30),
        make_station("closed", 0, 40),
        make_station("mute", 0, 50),
    ],
    "lab_results": [
        *(make_lab_result("near", "pH", value) for value in ("6", "6", "ND")),
        *(
            make_lab_result("also near", name, "9")
            for name in ("pH", "Nitrate", "Turbidity")
        ),
        make_lab_result("also near", "pH", "8", sample_date=date(2024, 7, 1)),
        make_lab_result("also near", "pH", "7", sample_date=date(2024, 8, 1)),
        make_lab_result("well", "Specific conductance", "3001"),
        make_lab_result("sea", "pH", "1"),
        make_lab_result("beyond the sensor", "pH", "1"),
        make_lab_result("35 miles off", "pH", "7"),
        make_lab_result("closed", "pH", "7", sample_date=date(2021, 6, 1)),
        make_lab_result("mute", "pH", "<0.5"),
    ],
    "sensor_site_files": [{"file_id": 1, "body": SENSOR_LIST}],
    "sensor_readings": [
        reading("0001", make_timestamp(31, hour=23), 8.0),
        reading("0001", make_timestamp(1), NAN),
    ],
    "search_requests": [
        *(request(n, f"0000{n}") for n in range(1, 7)),
        request(7, " 00001\t", include_groundwater=False),
        request(8, "00001", include_groundwater=True),
        request(9, "00001", start_date=date(2024, 7, 1)),
        request(10, "99999"),
        request(11, "1"),
        request(12, "00001", radius_miles=NAN),
        request(13, None, end_date=date(2023, 1, 1)),
    ],
}


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("world")
    for name, rows in INPUT_TABLES.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def test_every_request_gets_result_or_failure_reason(spark, world, output_dir):
    results_df = lookup.zip_lookup(spark, world, output_dir)
    columns = ("request_id", "status", "step", "data_source", "n_measurements", "ph")
    assert rows_of(results_df, *columns) == [
        (1, "ok", 1, "WQP", 8, 7.0),
        (2, "ok", 1, "USGS NWIS", 1, 8.0),
        (3, "ok", 2, "WQP", 1, 7.0),
        (4, "ok", 3, "WQP", 1, 7.0),
        (5, "no_values", 1, "WQP", 1, None),
        (6, "no_data", None, None, None, None),
        (7, "ok", 1, "WQP", 8, 7.0),
        (8, "ok", 1, "WQP", 9, 7.0),
        (9, "ok", 1, "WQP", 2, 7.5),
        (10, "unknown_zip", None, None, None, None),
        (11, "bad_zip", None, None, None, None),
        (12, "bad_radius", None, None, None, None),
        (13, "bad_dates", None, None, None, None),
    ]
    assert rows_of(results_df.filter("high_conductance"), "request_id", "n_sites") == [
        (8, 3)
    ]

    unanswered = collect_by_key(
        read_output(spark, output_dir, "unanswered_requests"), "request_id"
    )
    assert set(unanswered) == {5, 6, 10, 11, 12, 13}
    assert unanswered[6].searches_tried == [
        "Local search (25 mi, 1 year)",
        "Expanded radius (40 mi, 1 year)",
        "Extended history (4yr) (25 mi, 4 years)",
    ]
    assert [len(unanswered[request_id].searches_tried) for request_id in (5, 10)] == [
        1,
        0,
    ]


def test_measurement_scans_push_down_date_filters_and_semi_join_sites(
    spark, data_with, stored_plans
):
    data_dir = data_with(**INPUT_TABLES | {"search_requests": [request(1, "00001")]})
    request_lookup = lookup.build_lookup(spark, data_dir)
    assert set(collect_by_key(request_lookup.network.sites, "site_id")) == {
        "near",
        "also near",
        "well",
    }
    assert rows_of(request_lookup.answers(), "n_measurements", "ph") == [(8, 7.0)]
    calendars_plan, medians_plan = (
        plan for plan in stored_plans if "lab_results" in plan
    )
    for plan, start_date in (
        (calendars_plan, "2021-01-01"),
        (medians_plan, "2024-01-01"),
    ):
        pushed_filters = " ".join(
            line for line in plan.splitlines() if line.startswith("PushedFilters")
        )
        assert f"GreaterThanOrEqual(sample_date,{start_date})" in pushed_filters
        assert f"GreaterThanOrEqual(measured_at,{start_date}" in pushed_filters
        assert (
            "LessThanOrEqual(sample_date,2024-12-31)" in pushed_filters
            and "LeftSemi" in plan
        )


def test_daily_index_aggregates_values_across_sites(spark, world):
    daily_df = lookup.lookup_daily_index(spark, world).filter("request_id IN (1, 5)")
    # On the first day pH 6 scores 90, nitrate 9 scores 70 and turbidity 9 scores 80.
    assert rows_of(daily_df) == [
        (1, date(2024, 6, 1), 5, 2, 3, round((9.9 + 7 + 6.4) / 0.29, 2), "Good"),
        (1, date(2024, 7, 1), 1, 1, 1, 90.0, "Excellent"),
        (1, date(2024, 8, 1), 1, 1, 1, 100.0, "Excellent"),
    ]


def test_monitoring_gaps_count_only_surface_stations_with_values(spark, world):
    half_degree_miles = pytest.approx(34.55, abs=0.01)
    assert rows_of(geography.zip_monitoring_gaps(spark, world)) == [
        ("00001", 2, 7, date(2024, 8, 1), "near", 0.0),
        ("00002", 0, 0, None, "beyond the sensor", half_degree_miles),
        ("00003", 0, 0, None, "35 miles off", half_degree_miles),
        ("00004", 1, 1, date(2021, 6, 1), "closed", 0.0),
        ("00005", 0, 0, None, None, None),
        ("00006", 0, 0, None, None, None),
    ]


def test_zip_comparison_ranks_ties_equally_and_reports_lowest_scoring_parameter(
    spark, data_with
):
    tied_results = [
        make_lab_result("tied", name, "12")
        for name in ("Temperature, water", "Turbidity")
    ]
    tied_results += [
        make_lab_result("tied", "Temperature, water", "-10"),
        make_lab_result("tied", "Nitrate", "20"),
    ]
    sites = [make_station("tied", 0, 70)]
    data_with(
        zip_places=[place("00007", 0, 70)], stations=sites, lab_results=tied_results
    )
    coverage_pct = pytest.approx(100 * 4 / 6)
    # For the last ZIP code, temperature 1 and nitrate 20 both score 40 with the same weight.
    assert rows_of(lookup.zip_comparison(spark, data_with(**INPUT_TABLES))) == [
        ("00001", "AA", "ok", 1, 84.14, coverage_pct, 4, 4, 95.0, "nitrate"),
        ("00002", "AA", "ok", 1, 90.0, coverage_pct, 3, 3, 95.0, "ph"),
        ("00003", "AA", "ok", 2, 100.0, coverage_pct, 1, 1, 95.0, None),
        ("00004", "AA", "ok", 3, 100.0, coverage_pct, 1, 1, 95.0, None),
        ("00005", "AA", "no_values", 1, None, coverage_pct, None, None, None, None),
        ("00006", "AA", "no_data", None, None, coverage_pct, None, None, None, None),
        ("00007", "Unknown", "ok", 1, 51.43, 100.0, 1, 5, 51.43, "nitrate"),
    ]


def test_search_steps_are_clamped_rounded_and_deduplicated(spark, data_with):
    requests = [
        request(1, "00001", radius_miles=0.1, start_date=date(2024, 12, 31)),
        request(2, "00001", radius_miles=1e308, start_date=date(2019, 6, 1)),
        request(3, "00001", radius_miles=33.35, start_date=date(2020, 1, 1)),
    ]
    steps_df = lookup.search_ladder(
        spark,
        data_with(search_requests=requests, zip_places=INPUT_TABLES["zip_places"]),
    )
    assert rows_of(steps_df, "request_id", "step", "radius_miles", "description") == [
        (1, 1, 5.0, "Local search (5 mi, 1 month)"),
        (1, 2, 40.0, "Expanded radius (40 mi, 1 month)"),
        (1, 3, 5.0, "Extended history (4yr) (5 mi, 4 years)"),
        (2, 1, 100.0, "Local search (100 mi, 5.6 years)"),
        (3, 1, 33.4, "Local search (33 mi, 5 years)"),
        (3, 2, 50.0, "Expanded radius (50 mi, 5 years)"),
    ]


def test_reads_single_request_from_export(spark, world, output_dir):
    exported_df = lookup.lookup_export(spark, world, output_dir)
    request_df = lookup.read_exported_request(spark, output_dir, 7)
    assert request_df.count() == 8
    assert rows_of(request_df) == rows_of(exported_df.filter("request_id = 7"))
    assert "Join" not in get_physical_plan(exported_df)


def test_requests_without_trend_are_listed_for_model_forecast(spark, world, output_dir):
    forecasts_df = lookup.lookup_forecast(spark, world, output_dir)
    assert_matches_reference_sql(forecasts_df, "lookup_forecast", world)
    second_month_df = forecasts_df.filter("months_ahead = 2")
    assert rows_of(second_month_df, "request_id", "forecast_date") == [
        (n, date(2025, 2, 28)) for n in (1, 7, 8)
    ]
    needs_model_df = read_output(spark, output_dir, "needs_model_forecast")
    assert set(collect_by_key(needs_model_df, "request_id")) == {2, 3, 4, 9}


def test_sample_collection_skips_invalid_zip_codes_and_records_search_metadata(
    spark, world, output_dir
):
    zip_codes = ["00001", "00001 ", "00003", "99999", "oops"]
    samples_df = lookup.harvest_zip_samples(
        spark, world, output_dir, zip_codes=zip_codes, radius_miles=5, history_years=1
    )
    assert rows_of(
        samples_df, "zip_code", "site_id", "ph", "radius_miles", "auto_adjusted"
    ) == [("00001", "also near", 6.0, 40.0, True)]
    written_df = spark.read.csv(
        get_latest_output_path(spark, output_dir, "harvested_samples"), header=True
    )
    assert rows_of(written_df, "sample_year", "description") == [
        ("2024", "Expanded radius (40 mi, 1 year)")
    ]


def test_lookup_handles_empty_measurement_tables(spark, data_with):
    data_dir = data_with(**{**INPUT_TABLES, "lab_results": [], "sensor_readings": []})
    assert_matches_reference_sql(
        lookup.zip_lookup(spark, data_dir), "zip_lookup", data_dir
    )
