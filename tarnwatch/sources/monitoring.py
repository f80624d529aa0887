"""Readers that prepare portal and sensor network data for search."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions.values import literal, is_in
from tarnwatch.operators.columns import select_columns
from tarnwatch.operators.network import Archive
from tarnwatch.operators.search import validate_requests
from tarnwatch.parameters import PORTAL, SENSOR_NETWORK
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources import portal, sensors
from tarnwatch.sources.gazetteer import read_gazetteer
from tarnwatch.sources.schemas import (
    SEARCH_REQUESTS,
    SENSOR_READINGS,
    SENSOR_SITE_FILES,
)
from tarnwatch.sources.tables import read_table

_POSITION_COLUMNS = ("site_id", "site_group", "latitude", "longitude")
_MEASUREMENT_COLUMNS = ("site_id", "sample_date", "parameter", "measured_value")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the search requests."""
    requests_df = read_table(spark, data_dir, SEARCH_REQUESTS)
    return validate_requests(requests_df, read_gazetteer(spark, data_dir))


def read_sensor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct coordinates listed for each surface-water sensor site."""
    sites_df = sensors.parse_site_files(read_table(spark, data_dir, SENSOR_SITE_FILES))
    surface_sites_df = sites_df.filter(is_in("site_type", sensors.SURFACE_SITE_TYPES))
    positions_df = select_columns(
        surface_sites_df,
        "latitude",
        "longitude",
        site_id="site_code",
        site_group="'surface'",
    )
    return positions_df.distinct()


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Read portal and sensor data into an archive of materialized sites and lazy measurements."""
    stations_df, positions_df, results_df, readings_df = run_concurrently(
        spark,
        lambda: portal.read_stations(spark, data_dir),
        lambda: read_sensor_positions(spark, data_dir),
        lambda: portal.read_measurements(spark, data_dir),
        lambda: read_table(spark, data_dir, SENSOR_READINGS),
    )

    def get_measurements(first_day: int, last_day: int) -> DataFrame:
        date_range = (
            f"date_from_unix_date({first_day}) AND date_from_unix_date({last_day})"
        )
        sensor_df = sensors.to_measurements(
            sensors.filter_by_day_range(readings_df, first_day, last_day)
        )
        return _union_sources(
            results_df.filter(f"sample_date BETWEEN {date_range}"),
            sensor_df,
            _MEASUREMENT_COLUMNS,
        )

    return Archive(
        materialize(_union_sources(stations_df, positions_df, _POSITION_COLUMNS)),
        get_measurements,
    )


def _union_sources(
    portal_df: DataFrame, sensor_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    return select_columns(portal_df, *columns, data_source=literal(PORTAL)).unionByName(
        select_columns(sensor_df, *columns, data_source=literal(SENSOR_NETWORK))
    )
