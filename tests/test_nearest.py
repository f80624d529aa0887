"""Tests comparing the nearest-neighbour join with a brute-force search over all pairs."""

import random

import pytest

from tarnwatch.errors import InputError
from tarnwatch.operators import nearest
from tarnwatch.operators.nearest import nearest_points
from tests.brute_force import great_circle_miles
from tests.support import NAN, rows_of

POINT_SCHEMA = "site int, latitude double, longitude double"
CENTRE_SCHEMA = "place int, centre_latitude double, centre_longitude double"


def random_points_near(
    rng: random.Random, latitude: float, longitude: float, spread_degrees: float, n: int
) -> list:
    def jitter(coordinate: float) -> float:
        return coordinate + rng.uniform(-spread_degrees, spread_degrees)

    if abs(latitude) == 90:
        polar_samples = (
            (1 - rng.uniform(0, spread_degrees) / 90, rng.uniform(-180, 180))
            for _ in range(n)
        )
        return [
            (scale * latitude, random_longitude)
            for scale, random_longitude in polar_samples
        ]
    return [(jitter(latitude), (jitter(longitude) + 180) % 360 - 180) for _ in range(n)]


def run_nearest_join(spark, points: list, centres: list, k: int):
    input_dfs = (
        spark.createDataFrame(
            [(row_id, *coords) for row_id, coords in enumerate(rows)], schema
        )
        for rows, schema in ((points, POINT_SCHEMA), (centres, CENTRE_SCHEMA))
    )
    return nearest_points(*input_dfs, k, "site")


def assert_matches_brute_force(actual_df, points: list, centres: list, k: int) -> None:
    expected = [
        (place, rank, site, pytest.approx(miles, abs=1e-6))
        for place, centre in enumerate(centres)
        for rank, (miles, site) in enumerate(
            sorted(
                (great_circle_miles(centre, point), n) for n, point in enumerate(points)
            )[:k],
            1,
        )
    ]
    assert (
        rows_of(actual_df, "place", "nearness_rank", "site", "distance_miles")
        == expected
    )


def test_matches_brute_force_worldwide_with_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_first = nearest._first
    clusters = [(90, 0, 1), (-90, 0, 1), (0, 180, 1), (40, -75, 3), (-12, 33, 0.01)]
    points = [
        point
        for cluster in clusters
        for point in random_points_near(rng, *cluster, 400)
    ]
    points += [(40.0, -75.0)] * 1000
    centres = [
        centre
        for cluster in clusters
        for centre in random_points_near(rng, *cluster, 10)
    ]
    centres += [
        *random_points_near(rng, 0, 0, 90, 30),
        (0.0, -180.0),
        (40.0, -75.0),
        (40.0, -75.0),
    ]

    def record_candidate_count(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_first(candidates_df, *args)

    monkeypatch.setattr(nearest, "_first", record_candidate_count)
    assert_matches_brute_force(
        run_nearest_join(spark, points, centres, 5), points, centres, 5
    )
    assert candidate_counts[-1] < 100 * len(centres)


def test_returns_all_valid_points_at_any_distance_when_fewer_than_k(spark):
    points = [(10.0, 20.0), (10.0, 20.0), (-9.0, -160.0)]
    centres = [(-10.0, -159.0)]
    actual_df = run_nearest_join(
        spark, [*points, (None, 0.0), (NAN, 0.0)], [*centres, (91.0, 0.0)], 5
    )
    assert_matches_brute_force(actual_df, points, centres, 5)
    assert run_nearest_join(spark, [], centres, 5).count() == 0
    with pytest.raises(InputError):
        run_nearest_join(spark, points, centres, 0)
