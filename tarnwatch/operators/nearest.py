"""k-nearest-neighbour (kNN) join of centres to points, with no distance limit.

Coordinates are converted to 3D Cartesian, so the poles and the antimeridian need no special
handling, and indexed in a hierarchical grid of cubes, each with a point count and a bounding box.
A branch-and-bound search starts at the coarsest level. The nearest boxes that together hold k points
give an upper bound on a centre's k-th distance; cubes beyond it are pruned and the remaining dense
ones are expanded. Each centre thus joins only a few cubes and points, even if all points are distant.
"""

from functools import reduce

from pyspark.sql import DataFrame

from tarnwatch.errors import InputError
from tarnwatch.functions.geometry import is_valid_coordinate
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    aggregate_by,
)
from tarnwatch.operators.skew import fan_out_join, spread
from tarnwatch.operators.spatial import CENTRE_COLUMNS, MILES_FROM_CENTRE
from tarnwatch.runtime import materialize, materialize_with_metrics

# A cube with at most this many points is a leaf: distances to its points are computed directly.
MAX_LEAF_POINTS = 32

# Each level splits a cube's edge into four. At the deepest level, an edge is about 12 metres.
_MAX_LEVEL = 10
_AXIS_BITS = 2 * _MAX_LEVEL

# Tolerance, in Earth radii, for floating-point error in the distances used for pruning.
_DISTANCE_TOLERANCE = 1e-9

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ("latitude", "longitude")


def nearest_points(
    points: DataFrame, centres: DataFrame, k: int, id_col: str
) -> DataFrame:
    """Join each centre to its ``k`` nearest points, adding ``distance_miles`` and ``nearness_rank``.

    Points need ``latitude``, ``longitude`` and a unique ``id_col``, which breaks ties in ascending
    order. Centres need ``centre_latitude`` and ``centre_longitude``. Rows with invalid coordinates
    are dropped, and centres with identical coordinates share one search.
    """
    if k < 1:
        raise InputError("At least one nearest point must be asked for.")
    valid_points = points.filter(is_valid_coordinate(*_POSITION_COLUMNS))
    candidates = materialize(
        _first(valid_points, _POSITION_COLUMNS, id_col, k).drop("nearness_rank")
    )
    indexed_points = _assign_cubes(candidates)
    bbox_aggs = {
        f"{agg}_{axis}": f"{agg}({axis})" for axis in _AXES for agg in ("min", "max")
    }
    cubes = materialize(
        aggregate_by(
            indexed_points, ["level", "parent", "cube"], n="count(*)", **bbox_aggs
        )
    )

    centres = materialize(centres.filter(is_valid_coordinate(*CENTRE_COLUMNS)))
    unique_centres = with_columns(
        centres.select(*CENTRE_COLUMNS).distinct(), **_to_cartesian(*CENTRE_COLUMNS)
    )
    frontier = with_columns(
        spread(unique_centres, *CENTRE_COLUMNS), parent=_cube_id("0"), bound="3D"
    )
    leaves = []
    for level in range(1, _MAX_LEVEL + 1):
        candidate_cubes = fan_out_join(
            frontier, cubes.filter(f"level = {level}"), ["parent"]
        )
        should_expand = f"n > {MAX_LEAF_POINTS} AND level < {_MAX_LEVEL}"
        nearby, metrics = materialize_with_metrics(
            _prune_by_bound(candidate_cubes, k), n_open=f"count_if({should_expand})"
        )
        leaves.append(
            nearby.filter(f"NOT ({should_expand})").select(*CENTRE_COLUMNS, "cube")
        )
        if not metrics.n_open:
            break
        frontier = select_columns(
            nearby.filter(should_expand),
            *CENTRE_COLUMNS,
            *_AXES,
            "bound",
            parent="cube",
        )

    cube_points = indexed_points.filter(f"level <= {level}").select("cube", "point.*")
    pairs = fan_out_join(reduce(DataFrame.union, leaves), cube_points, ["cube"]).drop(
        "cube"
    )
    distances = with_columns(pairs, distance_miles=MILES_FROM_CENTRE)
    nearest = _first(distances, CENTRE_COLUMNS, f"distance_miles, {id_col}", k)
    return fan_out_join(centres, nearest, CENTRE_COLUMNS)


def _first(rows: DataFrame, keys: tuple[str, ...], order: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per group. Spark applies the limit per task, so groups stay small."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return with_columns(rows, nearness_rank=rank).filter(f"nearness_rank <= {k}")


def _to_cartesian(latitude: str, longitude: str) -> dict[str, str]:
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    return {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }


def _cube_id(level: str) -> str:
    """Return SQL for the bit-packed ID of the cube containing ``x``, ``y``, ``z`` at ``level``."""
    finest_coords = (
        f"least(floor(({a} + 1) * {2 ** (_AXIS_BITS - 1)}), {2**_AXIS_BITS - 1})"
        for a in _AXES
    )
    level_coords = [
        f"shiftright({coord}, {_AXIS_BITS} - 2 * ({level}))" for coord in finest_coords
    ]
    fields = enumerate([*level_coords, f"bigint({level})"])
    return " | ".join(f"shiftleft({field}, {i * _AXIS_BITS})" for i, field in fields)


def _assign_cubes(points: DataFrame) -> DataFrame:
    """Return one row per ``point`` and ``level``, with its ``cube`` and that cube's ``parent``."""
    cartesian = select_columns(
        points, point="struct(*)", **_to_cartesian(*_POSITION_COLUMNS)
    )
    levels = with_columns(cartesian, level=f"explode(sequence(1, {_MAX_LEVEL}))")
    return with_columns(levels, cube=_cube_id("level"), parent=_cube_id("level - 1"))


def _prune_by_bound(candidates: DataFrame, k: int) -> DataFrame:
    """Tighten each centre's distance ``bound`` using its candidate cubes and prune those beyond it."""
    min_terms = (f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES)
    max_terms = (f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES)
    distances = with_columns_no_inline(
        candidates,
        least=f"sqrt({' + '.join(min_terms)})",
        most=f"sqrt({' + '.join(max_terms)})",
    )
    window = f"PARTITION BY {', '.join(CENTRE_COLUMNS)}"
    upper_bounds = select_columns(
        distances.filter("least <= bound"),
        *(*CENTRE_COLUMNS, *_AXES, "level", "cube", "n", "bound", "least"),
        proven=f"IF(sum(n) OVER ({window} ORDER BY most) >= {k}, most + {_DISTANCE_TOLERANCE}, bound)",
    )
    bounded = with_columns(
        upper_bounds, bound=f"least(bound, min(proven) OVER ({window}))"
    )
    return bounded.filter("least <= bound").drop("least", "proven")
