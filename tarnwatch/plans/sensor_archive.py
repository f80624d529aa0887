"""Batch jobs over the sensor network's archived readings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnwatch.errors import InputError
from tarnwatch.functions.values import day_number, is_in
from tarnwatch.jobs import job
from tarnwatch.operators.indexing import find_skewed_site_days, daily_site_index
from tarnwatch.operators.skew import ensure_parallelism
from tarnwatch.parameters import PARAMETER, PARAMETER_NAMES
from tarnwatch.runtime import materialize
from tarnwatch.sources import sensors
from tarnwatch.sources.schemas import SENSOR_READINGS, SENSOR_RESPONSES
from tarnwatch.sources.tables import read_table

_READING_COLUMNS = (
    "site_code",
    "parameter_code",
    "measured_at",
    "local_date",
    "reading",
)


@job()
def sensor_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    site_codes: Sequence[str] = (),
    parameters: Sequence[str] = PARAMETER_NAMES,
    end_date: date | None = None,
    days_back: int = 30,
) -> DataFrame:
    """Extract recent measurements for the selected sensor sites and parameters.

    Defaults to all sites and parameters, with a date range that ends on the latest measurement date
    and starts 30 days earlier. Readings timestamped after they were received are ignored when
    inferring the end date.
    """
    if not parameters or not set(parameters) <= set(PARAMETER):
        raise InputError(f"Choose parameters among {', '.join(PARAMETER)}.")
    readings_df = read_table(spark, data_dir, SENSOR_READINGS)
    if site_codes:
        readings_df = readings_df.filter(col("site_code").isin(list(site_codes)))
    parameter_codes = (PARAMETER[name].sensor_code for name in parameters)
    filtered_df = readings_df.filter(is_in("parameter_code", parameter_codes))
    if end_date is None:
        valid_timestamps_df = filtered_df.filter(
            "(measured_at > received_at) IS NOT TRUE"
        )
        [end_date] = (
            sensors.to_measurements(valid_timestamps_df)
            .selectExpr("max(sample_date)")
            .first()
        )
    if end_date is None:
        return sensors.to_measurements(filtered_df).limit(0)
    day_bounds = map(day_number, (end_date - timedelta(days_back), end_date))
    return sensors.to_measurements(
        sensors.filter_by_day_range(filtered_df, *day_bounds)
    )


@job()
def archived_sensor_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WQI per sensor site and local date from the archived responses.

    Readings are deduplicated across downloads, and no-data sentinel values are dropped.
    """
    readings_df = sensors.flatten_responses(
        ensure_parallelism(read_table(spark, data_dir, SENSOR_RESPONSES))
    )
    valid_df = readings_df.filter(f"reading != {sensors.NO_DATA_CODE}")
    deduplicated_df = valid_df.select(*_READING_COLUMNS).distinct()
    measurements_df = materialize(
        sensors.to_measurements(deduplicated_df, day="local_date")
    )
    return daily_site_index(measurements_df, find_skewed_site_days(measurements_df))
