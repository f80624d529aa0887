"""Geospatial jobs for ZIP code distances, monitoring coverage and nearest stations."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.jobs import job
from tarnwatch.operators.columns import select_columns, aggregate_by
from tarnwatch.operators.nearest import nearest_points
from tarnwatch.operators.search import MAX_RADIUS_MILES, with_search_centre
from tarnwatch.operators.skew import ensure_parallelism
from tarnwatch.operators.spatial import join_within_radius
from tarnwatch.plans.stations import site_series_summary
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources import portal
from tarnwatch.sources.gazetteer import read_gazetteer

NEARBY_MILES = 25


def _read_zip_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_gazetteer(spark, data_dir).select("zip_code", "latitude", "longitude")
    )


@job()
def zip_distances(
    spark: SparkSession, data_dir: str, *, max_miles: float = MAX_RADIUS_MILES
) -> DataFrame:
    """Compute the distance for every pair of ZIP codes within ``max_miles`` of each other."""
    positions = _read_zip_positions(spark, data_dir)
    centres = with_search_centre(positions).withColumnRenamed("zip_code", "zip_a")
    zip_pairs = join_within_radius(
        ensure_parallelism(positions.withColumnRenamed("zip_code", "zip_b")),
        centres,
        max_miles,
    )
    return zip_pairs.filter("zip_a < zip_b").select("zip_a", "zip_b", "distance_miles")


@job()
def zip_monitoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ZIP code's monitoring coverage within 25 miles and its nearest station.

    Only ZIP codes with no station within 25 miles are searched again at the maximum radius.
    """
    positions, monitored_locations = run_concurrently(
        spark,
        lambda: _read_zip_positions(spark, data_dir),
        lambda: _read_monitored_locations(spark, data_dir),
    )
    nearest_expr = "min(struct(distance_miles, site_id))"
    covered_zips = materialize(
        aggregate_by(
            join_within_radius(
                monitored_locations, with_search_centre(positions), NEARBY_MILES
            ),
            ["zip_code"],
            n_stations="sum(n_stations)",
            n_measurements="sum(n_measurements)",
            last_sample_date="max(last_sample_date)",
            nearest=nearest_expr,
        )
    )
    uncovered_zips = materialize(positions.join(covered_zips, "zip_code", "left_anti"))
    fallback_matches = join_within_radius(
        monitored_locations, with_search_centre(uncovered_zips), MAX_RADIUS_MILES
    )
    fallback_nearest = aggregate_by(
        fallback_matches, ["zip_code"], nearest=nearest_expr
    )
    gaps = uncovered_zips.select("zip_code").join(fallback_nearest, "zip_code", "left")
    return select_columns(
        covered_zips.unionByName(gaps, allowMissingColumns=True),
        "zip_code",
        n_stations="coalesce(n_stations, 0)",
        n_measurements="coalesce(n_measurements, 0)",
        last_sample_date="last_sample_date",
        nearest_site_id="nearest.site_id",
        nearest_miles="nearest.distance_miles",
    )


@job()
def nearest_stations(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Find each ZIP code's nearest monitored surface stations, with their latest WQI.

    There is no distance limit. Ties are broken by site ID.
    """
    latest_columns = ("last_date", "latest_wqi", "latest_class")
    surface_stations = portal.read_stations(spark, data_dir).filter(
        "site_group = 'surface'"
    )
    summaries = site_series_summary(spark, data_dir).select("site_id", *latest_columns)
    stations = surface_stations.select("site_id", "latitude", "longitude").join(
        summaries, "site_id"
    )
    positions = read_gazetteer(spark, data_dir).select(
        "zip_code", "latitude", "longitude"
    )
    nearest = nearest_points(stations, with_search_centre(positions), count, "site_id")
    return nearest.select(
        "zip_code", "nearness_rank", "site_id", "distance_miles", *latest_columns
    )


def _read_monitored_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read surface stations with non-null measurements, aggregated by coordinates."""
    activity = aggregate_by(
        portal.read_measurements(spark, data_dir),
        ["site_id"],
        n_measurements="count(measured_value)",
        last_sample_date="max(IF(measured_value IS NULL, NULL, sample_date))",
    ).filter("n_measurements > 0")
    stations = portal.read_stations(spark, data_dir)
    locations = aggregate_by(
        stations.filter("site_group = 'surface' AND latitude IS NOT NULL").join(
            activity, "site_id"
        ),
        ["latitude", "longitude"],
        site_id="min(site_id)",
        n_stations="count(*)",
        n_measurements="sum(n_measurements)",
        last_sample_date="max(last_sample_date)",
    )
    return ensure_parallelism(materialize(locations))
