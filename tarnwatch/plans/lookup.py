"""Jobs that look up the water quality index (WQI) around ZIP codes for a table of requests."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tarnwatch import files
from tarnwatch.functions import index
from tarnwatch.functions.values import literal, to_utc_date
from tarnwatch.jobs import job
from tarnwatch.operators import search, series
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.harvest import PARAMETER_BITMASK, select_daily_samples
from tarnwatch.operators.lookup import SELECTION, Lookup
from tarnwatch.operators.network import Network
from tarnwatch.operators.skew import spread
from tarnwatch.operators.spatial import CENTRE_COLUMNS
from tarnwatch.parameters import PARAMETER_NAMES, PARAMETERS, PORTAL, SENSOR_NETWORK
from tarnwatch.runtime import run_concurrently, materialize, materialize_with_metrics
from tarnwatch.sources import portal
from tarnwatch.sources.gazetteer import read_gazetteer
from tarnwatch.sources.monitoring import (
    read_archive,
    read_requests,
    read_sensor_positions,
)
from tarnwatch.sources.outputs import CSV_OPTIONS, Outputs, get_latest_output_path
from tarnwatch.sources.schemas import HARVESTED_SAMPLES, SEARCH_REQUESTS, to_ddl
from tarnwatch.sources.tables import read_table

LOOKUP_RESULT_COLUMNS = (
    "request_id",
    "status",
    "step",
    "data_source",
    "n_measurements",
    "n_sites",
    *PARAMETER_NAMES,
    "wqi",
    "wqi_class",
    "high_conductance",
)

# The export writes one file per request group. The group count scales to keep files small.
EXPORT_ROWS_PER_GROUP = 100_000
MAX_EXPORT_GROUPS = 20_000
_EXPORT_COLUMNS = {
    "request_id": "bigint",
    "data_source": "string",
    "site_id": "string",
    "sample_date": "date",
    "parameter": "string",
    "measured_value": "double",
}

HARVEST_MAX_RADIUS_MILES = 110
HARVEST_MIN_PARAMETERS = 3
_HARVEST_COLUMNS = (
    "zip_code",
    "sample_date",
    "state_code",
    "site_id",
    *PARAMETER_NAMES,
    "wqi",
    "wqi_class",
    "is_safe",
    "data_source",
    "radius_miles",
    "auto_adjusted",
)


def build_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Build a lookup from the requests and measurements in ``data_dir``."""
    return Lookup(
        read_requests(spark, data_dir), partial(read_archive, spark, data_dir)
    )


def _plan_search_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.plan_attempts(
        search.with_search_centre(
            read_requests(spark, data_dir).filter("status = 'ok'")
        )
    )


def _find_sites_in_radius(
    sites: DataFrame, source: str, attempts: DataFrame
) -> DataFrame:
    site_positions = select_columns(
        sites,
        "site_id",
        "site_group",
        "latitude",
        "longitude",
        data_source=literal(source),
    )
    areas = select_columns(
        attempts,
        "request_id",
        "step",
        *CENTRE_COLUMNS,
        "radius_miles",
        "include_groundwater",
    )
    return search.join_sites_in_range(
        spread(site_positions, "site_id"), areas, [source]
    )


@job()
def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate search requests and resolve their ZIP codes to coordinates and places."""
    return read_requests(spark, data_dir).select(
        "request_id",
        "zip_code",
        "status",
        "latitude",
        "longitude",
        "place_name",
        "state_code",
    )


@job()
def search_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each valid request's search attempts: original, wider radius, then longer lookback."""
    return search.with_attempt_descriptions(
        _plan_search_attempts(spark, data_dir)
    ).select(
        "request_id",
        "step",
        "label",
        "radius_miles",
        "start_date",
        "end_date",
        "auto_adjusted",
        "description",
    )


@job()
def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the portal stations of allowed types within the radius of each search attempt."""
    matches = _find_sites_in_radius(
        portal.read_stations(spark, data_dir),
        PORTAL,
        _plan_search_attempts(spark, data_dir),
    )
    return matches.select("request_id", "step", "site_id", "distance_miles")


@job()
def sensor_sites_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the surface-water sensor sites within the bounding box of each search attempt."""
    sites = read_sensor_positions(spark, data_dir)
    matches = _find_sites_in_radius(
        sites, SENSOR_NETWORK, _plan_search_attempts(spark, data_dir)
    )
    return select_columns(matches, "request_id", "step", site_code="site_id").distinct()


@job()
def search_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each request's first attempt that finds data, preferring portal over sensor data."""
    lookup = build_lookup(spark, data_dir)
    return lookup.for_requests(lookup.chosen.select("search_id", *SELECTION)).drop(
        "search_id"
    )


@job(stores_result=True)
def lookup_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the standardised measurements used to answer each request.

    Writes ``lookup_export`` as gzipped CSV, and ``lookup_export_groups``, which maps each request
    to its part file number for :func:`read_exported_request`. Measurements are shuffled with an
    array of request IDs and only exploded to one row per request at write time.
    """
    writer = Outputs(spark, output_dir)
    bundles, n_rows = build_lookup(spark, data_dir).request_bundles()
    n_groups = min(1 + n_rows // EXPORT_ROWS_PER_GROUP, MAX_EXPORT_GROUPS)
    partition_expr = f"int(pmod(bundle, {n_groups}))"

    def explode_requests(df: DataFrame) -> DataFrame:
        return with_columns(df, request_id="explode(owners)").select(*_EXPORT_COLUMNS)

    measurements = Outputs(spark).table("uses", bundles.uses())
    writer.table(
        "lookup_export_groups",
        select_columns(bundles.members, "request_id", number=partition_expr),
    )
    partitioned = measurements.repartitionById(n_groups, expr(partition_expr))
    writer.csv("lookup_export", explode_requests(partitioned), compression="gzip")
    return explode_requests(measurements)


def read_exported_request(
    spark: SparkSession, output_dir: str, request_id: int
) -> DataFrame:
    """Read one request's rows from the latest export, scanning only its group's part file."""
    path = get_latest_output_path(spark, output_dir, "lookup_export")
    request_filter = col("request_id") == request_id
    groups = spark.read.parquet(
        f"{output_dir}/lookup_export_groups/{path.rsplit('/', 1)[1]}"
    )
    part_prefixes = tuple(
        f"part-{group.number:05d}-" for group in groups.filter(request_filter).collect()
    )
    paths = [
        f"{path}/{name}"
        for name in files.list_directory(spark, path)
        if name.startswith(part_prefixes)
    ]
    reader = spark.read.schema(to_ddl(_EXPORT_COLUMNS)).options(
        **CSV_OPTIONS, multiLine=True
    )
    return reader.csv(paths).filter(request_filter)


@job(stores_result=True)
def zip_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the overall water quality index around each search request's ZIP code.

    An invalid request gets an error status and does not fail the job. Writes ``answers``, and
    ``unanswered_requests`` with each request's failure reason and attempted searches.
    """
    writer = Outputs(spark, output_dir)
    request_columns = ("zip_code", "radius_miles", "start_date", "end_date")
    answers = build_lookup(spark, data_dir).answers()
    stored_answers = writer.table(
        "answers", select_columns(answers, *LOOKUP_RESULT_COLUMNS, *request_columns)
    )
    attempts_expr = (
        f"filter({search.fallback_attempts()}, it -> step IS NULL OR it.step <= step)"
    )
    description_expr = search.attempt_description(
        "it.step", "it.radius_miles", "it.start_date"
    )
    attempt_descriptions = f"transform({attempts_expr}, it -> {description_expr})"
    unanswered = select_columns(
        stored_answers.filter("status != 'ok'"),
        "request_id",
        "zip_code",
        reason="status",
        searches_tried=f"IF(status IN ('no_data', 'no_values'), {attempt_descriptions}, array())",
    )
    writer.table("unanswered_requests", unanswered)
    return stored_answers.drop(*request_columns)


@job()
def lookup_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's daily WQI series, aggregated across all sites in its search."""
    return build_lookup(spark, data_dir).daily_index("request_id")


def add_trend_slopes(lookup: Lookup) -> DataFrame:
    """Materialize each answered request's forecast baseline, start date and trend slope, if any."""
    daily_index = lookup.daily_index("search_id", series.TREND_WINDOW)
    baselines = select_columns(
        lookup.answers().filter("status = 'ok'"),
        "request_id",
        "search_id",
        *PARAMETER_NAMES,
        baseline_wqi="wqi",
        forecast_start=to_utc_date("requested_at"),
    )
    slopes = series.fit_trends(daily_index, "search_id").select(
        "search_id", "slope_per_day"
    )
    return materialize(baselines.join(slopes, "search_id", "left").drop("search_id"))


@job()
def lookup_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 12,
) -> DataFrame:
    """Forecast each request's WQI, starting from its overall value on the request date.

    Writes ``needs_model_forecast`` with the answered requests whose history is too short or too
    flat to fit a trend; ``lookup_model_forecast`` handles those.
    """
    trends = add_trend_slopes(build_lookup(spark, data_dir))
    without_trend = trends.filter("slope_per_day IS NULL").drop("slope_per_day")
    Outputs(spark, output_dir).table("needs_model_forecast", without_trend)
    return series.extrapolate_trends(
        trends.filter("slope_per_day IS NOT NULL"), "request_id", months
    )


def _build_zip_requests(
    zips: DataFrame, radius_miles: float, start_date: date, end_date: date
) -> DataFrame:
    """Build one surface-water search request per ``zip_code`` row."""
    return with_columns(
        zips,
        radius_miles=literal(float(radius_miles)),
        start_date=f"DATE '{start_date}'",
        end_date=f"DATE '{end_date}'",
        include_groundwater="false",
    )


@job(stores_result=True)
def zip_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zip_codes: Sequence[str] | None = None,
    radius_miles: float = 25,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Rank ZIP codes by WQI, per state and overall, and report each one's weakest parameter.

    Runs the same search for every gazetteer ZIP code, optionally filtered to ``zip_codes``. Ties
    share a rank. Writes ``zip_comparison``.
    """
    gazetteer = read_gazetteer(spark, data_dir)
    selected = (
        gazetteer
        if zip_codes is None
        else gazetteer.filter(col("zip_code").isin(*zip_codes))
    )
    zips = select_columns(
        selected,
        "zip_code",
        request_id="xxhash64(zip_code)",
        listed_code="zip_code",
        state="coalesce(state_code, 'Unknown')",
    )
    raw_requests = _build_zip_requests(zips, radius_miles, start_date, end_date)
    requests = search.validate_requests(raw_requests, gazetteer)
    answers = materialize(
        Lookup(requests, partial(read_archive, spark, data_dir)).answers()
    )

    # WQI has two decimal places, so this window ranks at most 10,001 distinct values.
    wqi_counts = aggregate_by(
        answers.filter("wqi IS NOT NULL"), ["status", "wqi"], n="count(*)"
    )
    rank_expr = "int(sum(n) OVER (PARTITION BY status ORDER BY wqi DESC) - n + 1)"
    ranked = answers.join(
        broadcast(select_columns(wqi_counts, "wqi", overall_rank=rank_expr)),
        "wqi",
        "left",
    )
    state_window = "OVER (PARTITION BY state)"
    comparison = select_columns(
        ranked,
        zip_code="listed_code",
        state_code="state",
        **{name: name for name in ("status", "step", "wqi")},
        state_covered_pct=f"100 * count(wqi) {state_window} / count(*) {state_window}",
        state_rank="IF(wqi IS NULL, NULL, rank() OVER (PARTITION BY state ORDER BY wqi DESC))",
        overall_rank="overall_rank",
        state_median_wqi=f"IF(wqi IS NULL, NULL, median(wqi) {state_window})",
        weakest_parameter=index.weakest_parameter(PARAMETERS),
    )
    return Outputs(spark, output_dir).table("zip_comparison", comparison)


@job(stores_result=True, gate=lambda samples: not samples.isEmpty())
def harvest_zip_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zip_codes: Sequence[str] | None = None,
    radius_miles: float = 45,
    history_years: int = 5,
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Extract labelled daily samples around ZIP codes as training data for calibration.

    Defaults to every ZIP code in the search requests table; invalid and unknown codes are skipped.
    Writes ``harvested_samples`` as CSV. The command fails if no samples are found.
    """
    if zip_codes is None:
        zips = read_table(spark, data_dir, SEARCH_REQUESTS)
    else:
        zips = spark.createDataFrame([(code,) for code in zip_codes], "zip_code string")
    start_date = end_date - timedelta(365 * history_years)
    raw_requests = _build_zip_requests(
        zips.select("zip_code"), radius_miles, start_date, end_date
    )

    def build_attempts() -> DataFrame:
        validated = search.validate_requests(
            raw_requests, read_gazetteer(spark, data_dir)
        )
        valid_requests = search.with_search_centre(
            validated.filter("status = 'ok'").distinct()
        )
        planned_attempts = search.plan_attempts(
            valid_requests, HARVEST_MAX_RADIUS_MILES
        )
        return materialize(search.with_attempt_descriptions(planned_attempts))

    attempts, archive = run_concurrently(
        spark, build_attempts, lambda: read_archive(spark, data_dir)
    )
    network = Network.build(archive, attempts, valued=PARAMETER_BITMASK)
    daily_samples = select_daily_samples(network, attempts, HARVEST_MIN_PARAMETERS)
    samples = materialize(
        select_columns(
            daily_samples,
            *_HARVEST_COLUMNS,
            "description",
            sample_year="year(sample_date)",
        )
    )
    # Replace embedded newlines so large CSV files remain splittable across read tasks.
    single_line_exprs = {
        name: rf"translate({name}, '\r\n', '  ')" for name in ("site_id", "state_code")
    }
    sorted_samples = with_columns(samples, **single_line_exprs).sortWithinPartitions(
        "zip_code", "sample_date"
    )
    Outputs(spark, output_dir).csv(HARVESTED_SAMPLES.name, sorted_samples)
    return samples.drop("description", "sample_year")
