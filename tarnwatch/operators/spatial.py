"""Spatial joins between points and the circles or bounding boxes that contain them.

The globe is divided into a grid. Each point maps to one cell and each area to every cell it
overlaps, so an equi-join on the cell yields each nearby pair once and skips distant pairs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tarnwatch.functions import geometry
from tarnwatch.functions.values import parse_decimal, literal
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
)
from tarnwatch.operators.skew import fan_out_join

# Cells are half a degree wide, about the size of a typical search. Large radii use wider cells.
_LONGITUDE_CELLS = 720

CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")
MILES_FROM_CENTRE = geometry.haversine_miles(*CENTRE_COLUMNS, "latitude", "longitude")


def with_parsed_position(frame: DataFrame) -> DataFrame:
    """Parse the ``latitude`` and ``longitude`` strings; set both to null if either is invalid."""
    axes = ("latitude", "longitude")
    parsed = with_columns(frame, **{axis: parse_decimal(axis) for axis in axes})
    is_valid = geometry.is_valid_coordinate(*axes)
    return with_columns(
        parsed, **{axis: f"IF({is_valid}, {axis}, NULL)" for axis in axes}
    )


def join_within_radius(
    points: DataFrame, centres: DataFrame, radius_miles: float
) -> DataFrame:
    """Join points to every centre within ``radius_miles`` and add ``distance_miles``.

    Centres have ``centre_latitude`` and ``centre_longitude``. The join is correct at the poles and
    across the antimeridian.
    """
    radius = literal(float(radius_miles))
    circles = with_columns(
        centres, **geometry.circle_bounding_offsets("centre_latitude", radius)
    )
    n_longitude_cells = math.ceil(
        math.pi * geometry.EARTH_RADIUS_MILES / max(radius_miles, 1)
    )
    candidates = join_candidate_areas(
        points, circles, around=min(n_longitude_cells, _LONGITUDE_CELLS)
    )
    with_distance = with_columns(candidates, distance_miles=MILES_FROM_CENTRE)
    return with_distance.filter(f"distance_miles <= {radius}").drop("west", "east")


def join_candidate_areas(
    points: DataFrame, areas: DataFrame, *keys: str, around: int = _LONGITUDE_CELLS
) -> DataFrame:
    """Join points to candidate areas on grid cell and ``keys``, ahead of an exact containment test.

    Points have ``latitude`` and ``longitude``. Areas extend ``north_south`` and ``east_west``
    degrees from their centre. Each pair includes the area's ``west`` and ``east`` bounds, rounded
    to six decimals; these may extend past the antimeridian.
    """
    candidates = fan_out_join(
        _with_grid_cell(points, around),
        _explode_to_cells(areas, around),
        ["_cell", *keys],
    )
    return candidates.filter("latitude BETWEEN south AND north").drop(
        "_cell", "south", "north"
    )


def filter_candidate_points(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep points in grid cells that overlap any area, a superset of the points inside the areas.

    The grid has about 260,000 cells, so the overlapping cells are always safe to broadcast.
    """
    area_cells = _explode_to_cells(areas, _LONGITUDE_CELLS).select("_cell").distinct()
    indexed_points = _with_grid_cell(points, _LONGITUDE_CELLS)
    return indexed_points.join(broadcast(area_cells), "_cell", "left_semi").drop(
        "_cell"
    )


def _grid_index(degrees: str, around: int) -> str:
    return f"floor({degrees} * {around} / 360)"


def _cell(row: str, column: str, around: int) -> str:
    return f"{row} * {around} + pmod({column}, {around})"


def _with_grid_cell(points: DataFrame, around: int) -> DataFrame:
    row, column = (_grid_index(axis, around) for axis in ("latitude", "longitude"))
    return with_columns(points, _cell=_cell(row, column, around))


def _explode_to_cells(areas: DataFrame, around: int) -> DataFrame:
    """Explode each area into one row per overlapping grid cell, with its bounding box."""
    edges = {
        "south": "centre_latitude - north_south",
        "north": "centre_latitude + north_south",
        "west": "centre_longitude - east_west",
        "east": "centre_longitude + east_west",
    }
    rounded = with_columns_no_inline(
        areas, **{name: f"round({edge}, 6)" for name, edge in edges.items()}
    )
    boxes = rounded.drop("north_south", "east_west")
    south, north, west, east = (_grid_index(edge, around) for edge in edges)
    grid_rows = with_columns(boxes, _row=f"explode(sequence({south}, {north}))")
    cells = with_columns(
        grid_rows,
        _column=f"explode(sequence({west}, least({east}, {west} + {around - 1})))",
    )
    return select_columns(cells, *boxes.columns, _cell=_cell("_row", "_column", around))
