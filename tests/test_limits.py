"""Boundary-value tests for places, requests and samples, with hand-computed expected results."""

from datetime import date

import pytest

from tarnwatch.plans import ingest, lookup, samples, training
from tests.support import (
    INF,
    NAN,
    make_lab_result,
    make_timestamp,
    place,
    reading,
    request,
    rows_of,
    make_station,
)
from tests.test_training import record

# One degree of a great circle: 6,371 km * pi / 180 * 0.621371 miles per km.
MILES_PER_DEGREE = 69.093303


def test_override_replaces_entire_row_before_coordinate_validation(spark, data_with):
    places = [place("00001", 90, -180, state_code="AA"), place("00002", 90.01, 0)]
    places += [
        place("00003", 1, 1, state_code="AA"),
        place("00003", 2, 2, is_override=True),
    ]
    places += [place("00004", 1, 1), place("00004", NAN, 1, is_override=True)]
    places += [place("00005", 5, 5, is_override=True)]
    merged_df = ingest.zip_gazetteer_merge(spark, data_with(zip_places=places))
    actual = rows_of(merged_df, "zip_code", "latitude", "state_code")
    assert actual == [("00001", 90, "AA"), ("00003", 2, None), ("00005", 5, None)]


def test_sensor_measurements_drop_invalid_readings_and_use_utc_date(spark, data_with):
    valid_readings = [reading("01", make_timestamp(1, hour=23), 7.0)] * 2
    valid_readings += [reading("01", make_timestamp(2, hour=0), -999999.0, "00300")]
    invalid_readings = [reading(None, make_timestamp(1), 7.0), reading("01", None, 7.0)]
    invalid_readings += [
        reading("01", make_timestamp(1), INF),
        reading("01", make_timestamp(1), 7.0, "400"),
    ]
    measurements_df = ingest.sensor_measurements(
        spark, data_with(sensor_readings=valid_readings + invalid_readings)
    )
    assert rows_of(measurements_df) == [
        *[("01", date(2024, 12, 1), "pH", "ph", 7.0)] * 2,
        (
            "01",
            date(2024, 12, 2),
            "Dissolved oxygen (DO)",
            "dissolved_oxygen",
            -999999.0,
        ),
    ]


def test_index_margins_at_threshold_and_in_highest_and_lowest_classes(spark, data_with):
    # Nitrate alone gives index values of 100, 85, 70, 40 and 15.
    rows = [
        {"sample_id": n, "nitrate": value}
        for n, value in enumerate([1, 5, 10, 20, 50, None])
    ]
    margins_df = samples.index_margins(spark, data_with(water_samples=rows))
    assert [row[1:] for row in rows_of(margins_df)] == [
        (100, "Excellent", None, "Good", None, 10, None, "SAFE", 80),
        (85, "Good", "Excellent", "Fair", 5, 15, 90, "SAFE", 65),
        (70, "Good", "Excellent", "Fair", 20, 0, 70, "SAFE", 50),
        (40, "Poor", "Fair", "Very Poor", 10, 15, None, "UNSAFE", 80),
        (15, "Very Poor", "Poor", None, 10, None, None, "UNSAFE", 80),
    ]


def test_ratings_change_exactly_at_thresholds(spark, data_with):
    # Values for each parameter, grouped by rating: excellent, good, concerning and poor.
    values_by_parameter = {
        "ph": ((6.8, 7.5), (6.5, 8.5), (6.0, 9.0), (5.99, 20.0)),
        "dissolved_oxygen": ((8.0,), (6.0, 7.99), (4.0,), (3.99,)),
        "temperature": ((10.0, 20.0), (5.0, 25.0), (4.99, 25.01), ()),
        "turbidity": ((0.99,), (1.0,), (5.0,), (10.0,)),
        "nitrate": ((4.99,), (5.0, 9.99), (10.0,), (10.01,)),
        "conductance": ((150.0, 500.0), (50.0, 800.0), (49.9, 800.1), ()),
    }
    cases = [
        (name, rating, value)
        for name, groups in values_by_parameter.items()
        for rating, values in zip(("excellent", "good", "concerning", "poor"), groups)
        for value in values
    ]
    rows = [{"sample_id": n, name: value} for n, (name, _, value) in enumerate(cases)]
    data_dir = data_with(water_samples=[*rows, {"sample_id": 99, "ph": NAN}])
    expected = [(n, name, rating) for n, (name, rating, _) in enumerate(cases)]
    assert rows_of(samples.parameter_assessment(spark, data_dir)) == expected


def test_request_validation_reports_first_failed_check(spark, data_with):
    requests = [
        request(1, "\t00001 ", end_date=date(2024, 1, 1)),
        request(2, "1", end_date=date(2023, 12, 31), radius_miles=0.0),
        request(3, "1", radius_miles=0.0),
        request(4, "00001", radius_miles=INF),
        request(5, "٠٠٠٠١"),
        request(6, "00002"),
    ]
    data_dir = data_with(search_requests=requests, zip_places=[place("00001", 10, 20)])
    validated_df = lookup.request_validation(spark, data_dir)
    assert rows_of(validated_df, "request_id", "status", "latitude") == [
        (1, "ok", 10),
        (2, "bad_dates", None),
        (3, "bad_radius", None),
        (4, "bad_radius", None),
        (5, "bad_zip", None),
        (6, "unknown_zip", None),
    ]


def test_waterbody_wide_keeps_means_of_first_complete_group_per_year(spark, data_with):
    records = [
        *(record("A", "ph", value) for value in (6, 6, 9, NAN)),
        record("A", "nitrate", 10),
    ]
    records += [
        record("A", "temperature", 5, country="Bland"),
        record("B", "ph", 7, gdp=None),
    ]
    wide_df = training.waterbody_wide(spark, data_with(waterbody_records=records))
    actual = rows_of(
        wide_df, "water_body_id", "country", "ph", "temperature", "nitrate"
    )
    assert actual == [("A", "Aland", 7, None, pytest.approx(2.258))]


@pytest.fixture
def date_line(data_with) -> str:
    """Write inputs for a 69-mile, then 100-mile, search on the equator 0.5 degrees from the date line."""
    lines = [
        ("site_no", "site_tp_cd", "dec_lat_va", "dec_long_va"),
        ("15s", "7s", "16s", "16s"),
    ]
    lines += [("1", "ST", 1, 178.5), ("2", "LK", 1.01, 179.5)]
    lines += [("3", "ST", 0, -179.9), ("4", "GW", 0, 179.5)]
    body = "".join("\t".join(map(str, line)) + "\n" for line in lines)
    return data_with(
        zip_places=[place("00001", 0, 179.5)],
        search_requests=[
            request(1, "00001", radius_miles=69.0, start_date=date(2020, 1, 1))
        ],
        stations=[
            make_station("across", 0, -180),
            make_station("one degree off", 1, 179.5),
            make_station("well", 0, 179.5, site_type="Well"),
        ],
        sensor_site_files=[{"file_id": 1, "body": body}],
        lab_results=[
            make_lab_result("one degree off", "pH", "7"),
            make_lab_result("well", "pH", "7"),
        ],
        sensor_readings=[
            reading(site, make_timestamp(31, hour=23), 7.0) for site in "1123"
        ],
    )


def test_radius_search_crosses_date_line(spark, date_line):
    assert rows_of(lookup.stations_within_radius(spark, date_line)) == [
        (1, 1, "across", pytest.approx(MILES_PER_DEGREE / 2)),
        (1, 2, "across", pytest.approx(MILES_PER_DEGREE / 2)),
        (1, 2, "one degree off", pytest.approx(MILES_PER_DEGREE)),
    ]


def test_bounding_box_includes_corners_but_stops_at_date_line(spark, date_line):
    actual = rows_of(lookup.sensor_sites_in_box(spark, date_line))
    assert actual == [(1, 1, "1"), (1, 2, "1"), (1, 2, "2")]


def test_prefers_first_step_sensor_data_over_second_step_portal_data(spark, date_line):
    actual = rows_of(lookup.search_selection(spark, date_line))
    assert actual == [(1, 1, "USGS NWIS", 69.0, date(2020, 1, 1), 2, 1)]
