"""Test spatial joins and station selection, including polar and antimeridian edge cases."""

import random
from datetime import date
from itertools import combinations
from pathlib import Path

import pytest

from tarnwatch.errors import InputError
from tarnwatch.plans import geography, stations
from tarnwatch.sources.gazetteer import (
    merge_overrides,
    read_gazetteer,
    with_zip_distance,
)
from tarnwatch.sources.outputs import get_latest_output_path
from tests.brute_force import great_circle_miles
from tests.support import (
    NAN,
    collect_by_key,
    make_lab_result,
    place,
    rows_of,
    make_station,
)


def test_spatial_join_finds_all_pairs_at_poles_and_across_antimeridian(
    spark, data_with
):
    rng = random.Random(4)
    points = [
        (90.0, 0.0),
        (-90.0, 33.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (10.0, 10.0),
        (10.0, 10.0),
    ]
    for _ in range(80):
        points.append(
            (rng.choice([1, -1]) * rng.uniform(86, 90), rng.uniform(-180, 180))
        )
        points.append(
            (rng.uniform(60, 64), rng.choice([1, -1]) * rng.uniform(176, 180))
        )
    points_by_zip = {f"{i:05d}": point for i, point in enumerate(points)}
    data_dir = data_with(
        zip_places=[
            place(zip_code, *point) for zip_code, point in points_by_zip.items()
        ]
    )
    distances = (
        (a, b, great_circle_miles(points_by_zip[a], points_by_zip[b]))
        for a, b in combinations(points_by_zip, 2)
    )
    expected = [
        (a, b, pytest.approx(miles, abs=1e-6))
        for a, b, miles in distances
        if miles <= 100
    ]
    assert rows_of(geography.zip_distances(spark, data_dir)) == expected


def test_override_replaces_entire_row_even_without_valid_coordinates(spark, data_with):
    rows = [
        place("00001", 1, 1, county_name="Old"),
        place("00001", 2, 2, is_override=True),
        place("00002", 3, 3),
        place("00002", NAN, 3, is_override=True),
    ]
    gazetteer_df = read_gazetteer(spark, data_with(zip_places=rows))
    assert rows_of(gazetteer_df, "zip_code", "latitude", "county_name") == [
        ("00001", 2.0, None)
    ]
    assert rows_of(merge_overrides(gazetteer_df)) == rows_of(gazetteer_df)


def test_zip_distance_is_null_for_unknown_zip_code(spark, data_with):
    data_dir = data_with(zip_places=[place("00001", 40, -74), place("00002", 34, -118)])
    pairs_df = spark.createDataFrame(
        [("00001", "00002"), ("00001", "9")], "zip_a string, zip_b string"
    )
    results = collect_by_key(
        with_zip_distance(pairs_df, read_gazetteer(spark, data_dir)), "zip_b"
    )
    assert results["00002"].distance_miles == pytest.approx(
        great_circle_miles((40, -74), (34, -118))
    )
    assert results["9"].distance_miles is None


@pytest.fixture
def three_stations(data_with) -> str:
    return data_with(
        stations=[
            make_station("origin", 0, 0, state_code="AA", county_code="1"),
            make_station("north", 5, 0, state_code="B/É", county_code="2"),
            make_station("nowhere", None, None, county_code="2"),
        ],
        lab_results=[
            make_lab_result(site, "pH", "7") for site in ("origin", "north", "nowhere")
        ],
    )


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        ({"box": (-1, 4, 1, 6), "circle": (0, 0, 10)}, {"north"}),
        ({"circle": (0, 0, 10), "states": ["B/É"]}, {"origin"}),
        ({"states": ["AA"], "county": "2"}, {"origin"}),
        ({"county": "2", "site_ids": ["origin"]}, {"north", "nowhere"}),
        ({"site_ids": ["origin"], "end_date": date(2024, 5, 31)}, set()),
    ],
)
def test_extract_uses_highest_precedence_station_selector(
    spark, three_stations, selection, expected
):
    extract_df = stations.extract_results(spark, three_stations, **selection)
    assert set(collect_by_key(extract_df, "site_id")) == expected


def test_extract_requires_station_selector(spark, three_stations):
    with pytest.raises(InputError, match="Select stations"):
        stations.extract_results(spark, three_stations)


def test_state_extract_is_partitioned_by_state(spark, three_stations, output_dir):
    extract_df = stations.state_extract(spark, three_stations, output_dir)
    assert rows_of(extract_df, "state_code") == [("AA",), ("B/É",)]
    assert (
        len(
            list(
                Path(get_latest_output_path(spark, output_dir, "extract")).glob(
                    "state=*"
                )
            )
        )
        == 2
    )
