"""Validate search requests, plan their fallback attempts and find the sites in range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnwatch.functions import geometry
from tarnwatch.functions.values import (
    clip,
    first_matching_label,
    is_finite,
    literal,
    recode,
    round_half_up,
    ascii_trim,
)
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    records,
    aggregate_by,
)
from tarnwatch.operators.spatial import (
    CENTRE_COLUMNS,
    MILES_FROM_CENTRE,
    filter_candidate_points,
    join_candidate_areas,
)
from tarnwatch.parameters import PORTAL, SENSOR_NETWORK
from tarnwatch.sources.gazetteer import is_zip_code, join_gazetteer

MIN_RADIUS_MILES = 5
MAX_RADIUS_MILES = 100
EXTENDED_HISTORY_DAYS = 4 * 365
STEP_LABELS = {1: "Local search", 2: "Expanded radius", 3: "Extended history (4yr)"}

# Data sources in priority order.
SOURCES = (PORTAL, SENSOR_NETWORK)

# Columns that determine which sites a search covers.
AREA_KEYS = (*CENTRE_COLUMNS, "radius_miles", "include_groundwater", "data_source")

_USES_RADIUS_SEARCH = f"data_source = {literal(PORTAL)}"
_IS_FRESHWATER = "site_group IN ('surface', 'groundwater')"


def validate_requests(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each request, and geocode those whose status is ``ok``."""
    cleaned = with_columns(
        requests,
        zip_code=ascii_trim("zip_code"),
        include_groundwater="coalesce(include_groundwater, false)",
    )
    location_cols = ("latitude", "longitude", "place_name", "state_code", "state_name")
    error_conditions = {
        "bad_dates": "(start_date <= end_date) IS NOT TRUE",
        "bad_radius": f"(radius_miles > 0 AND {is_finite('radius_miles')}) IS NOT TRUE",
        "bad_zip": f"({is_zip_code('zip_code')}) IS NOT TRUE",
        "unknown_zip": "latitude IS NULL",
    }
    geocoded = join_gazetteer(
        cleaned, gazetteer, "zip_code", **{name: name for name in location_cols}
    )
    validated = with_columns(
        geocoded, status=first_matching_label(error_conditions, "ok")
    )
    return with_columns(
        validated,
        **{name: f"IF(status = 'ok', {name}, NULL)" for name in location_cols},
    )


def fallback_attempts(max_radius: float = MAX_RADIUS_MILES) -> str:
    """Return a SQL array of a valid search's attempts: initial, expanded radius, extended history.

    Each has a ``step``, ``radius_miles`` and ``start_date``. Duplicates of the first are dropped.
    """

    def clamp_radius(radius: str) -> str:
        return round_half_up(clip(radius, MIN_RADIUS_MILES, max_radius), 1)

    base_radius = clamp_radius("radius_miles")
    expanded_radius = clamp_radius(
        "greatest(1.5D * radius_miles, radius_miles + 15, 40D)"
    )
    extended_start = f"least(start_date, date_sub(end_date, {EXTENDED_HISTORY_DAYS}))"
    steps = (
        ("1", base_radius, "start_date"),
        ("2", expanded_radius, "start_date"),
        ("3", base_radius, extended_start),
    )
    attempts = records(
        dict(zip(("step", "radius_miles", "start_date"), step)) for step in steps
    )
    is_distinct = (
        f"it.step = 1 OR it.radius_miles > {base_radius} OR it.start_date < start_date"
    )
    return f"filter({attempts}, it -> {is_distinct})"


def plan_attempts(
    searches: DataFrame, max_radius: float = MAX_RADIUS_MILES
) -> DataFrame:
    """Explode each search into one row per attempt from :func:`fallback_attempts`."""
    passthrough_cols = (
        name for name in searches.columns if name not in ("radius_miles", "start_date")
    )
    return searches.selectExpr(
        *passthrough_cols, f"inline({fallback_attempts(max_radius)})"
    )


def attempt_description(step: str, radius: str, start_date: str) -> str:
    """A try in words, such as ``Local search (25 mi, 1 year)``."""

    def pluralise(amount: str, unit: str) -> str:
        return f"concat({amount}, IF({amount} = '1', ' {unit}', ' {unit}s'))"

    days = f"datediff(end_date, {start_date})"
    years = f"replace(string(CAST({days} / 365 AS decimal(12, 1))), '.0')"
    months = f"string(greatest({days} DIV 30, 1))"
    history = (
        f"IF({days} >= 365, {pluralise(years, 'year')}, {pluralise(months, 'month')})"
    )
    return f"concat({recode(step, STEP_LABELS)}, ' (', floor({radius}), ' mi, ', {history}, ')')"


def with_attempt_descriptions(attempts: DataFrame) -> DataFrame:
    """Add ``label``, ``auto_adjusted`` and ``description``."""
    return with_columns(
        attempts,
        label=recode("step", STEP_LABELS),
        auto_adjusted="step > 1",
        description=attempt_description("step", "radius_miles", "start_date"),
    )


def with_search_centre(df: DataFrame) -> DataFrame:
    """Rename ``latitude`` and ``longitude`` to the search centre columns."""
    return df.withColumnsRenamed(dict(zip(("latitude", "longitude"), CENTRE_COLUMNS)))


def join_sites_in_range(
    sites: DataFrame, searches: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Join searches to portal stations by radius and to sensors by bounding box.

    Includes surface water always, groundwater on request, and seawater never. Sites need
    ``data_source``, ``site_group`` and coordinates. Adds ``distance_miles`` to each pair.
    """
    candidates = join_candidate_areas(
        sites.filter(_IS_FRESHWATER),
        _build_search_areas(searches, sources),
        "data_source",
    )
    return (
        with_columns(candidates, distance_miles=MILES_FROM_CENTRE)
        .filter("site_group = 'surface' OR include_groundwater")
        .filter(
            f"IF({_USES_RADIUS_SEARCH}, distance_miles <= radius_miles, longitude BETWEEN west AND east)"
        )
        .drop("west", "east")
    )


def filter_candidate_sites(sites: DataFrame, searches: DataFrame) -> DataFrame:
    """Prefilter to sites that may be in range of any search, without building site-search pairs."""
    return filter_candidate_points(
        sites.filter(_IS_FRESHWATER), _build_search_areas(searches, SOURCES)
    )


def _build_search_areas(searches: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return one row per search and source, with its bounding box offsets in degrees."""
    circle = geometry.circle_bounding_offsets("centre_latitude", "radius_miles")
    box = geometry.bounding_box_offsets("centre_latitude", "radius_miles")
    per_source = with_columns(
        searches, data_source=f"explode(array({', '.join(map(literal, sources))}))"
    )
    return with_columns_no_inline(
        per_source,
        **{a: f"IF({_USES_RADIUS_SEARCH}, {circle[a]}, {box[a]})" for a in circle},
    )


def with_pool_id(searches: DataFrame) -> DataFrame:
    """Add ``pool_id``, shared by searches of the same area whose date ranges overlap transitively.

    A pool's merged date range is processed once for all of its searches, so a frequently requested
    ZIP code costs little more than one requested once.
    """
    intervals = aggregate_by(
        searches,
        [*AREA_KEYS, "start_date"],
        end_date="max(end_date)",
        search_id="min(search_id)",
    )
    window = f"PARTITION BY {', '.join(AREA_KEYS)} ORDER BY start_date"
    prev_max_end = f"max(end_date) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_columns(
        intervals, opens=f"IF(start_date <= {prev_max_end}, NULL, search_id)"
    )
    pools = select_columns(
        flagged, *AREA_KEYS, "start_date", pool_id=f"last(opens, true) OVER ({window})"
    )
    return searches.join(pools, [*AREA_KEYS, "start_date"])
