"""Streaming jobs for the live sensor feed.

Readings can arrive arbitrarily late, so no watermark can safely close a day. They are stored in a
table rather than in streaming state, and each micro-batch recomputes the days it affects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions import index
from tarnwatch.jobs import job
from tarnwatch.operators.columns import with_columns, select_columns
from tarnwatch.operators.indexing import (
    DAILY_INDEX_COLUMNS,
    SITE_DAY_KEYS,
    find_skewed_site_days,
    daily_site_index,
)
from tarnwatch.runtime import materialize, create_scratch_dir
from tarnwatch.sources import sensors
from tarnwatch.sources.loads import TableSpec, TableStore, date_partition_expr
from tarnwatch.sources.schemas import SENSOR_READINGS
from tarnwatch.sources.tables import stream_table
from tarnwatch.streaming.running import apply_batches, run_streams

_WEEK_PARTITION = date_partition_expr(7)

MEASUREMENTS = TableSpec(
    "measurements",
    {
        "site_id": "string",
        "sample_date": "date",
        "parameter": "string",
        "measured_value": "double",
    },
    key=(),
    part=_WEEK_PARTITION,
)
DAILY_INDEX = TableSpec(
    "daily_index", DAILY_INDEX_COLUMNS, SITE_DAY_KEYS, _WEEK_PARTITION
)
ALERTS = TableSpec(
    "alerts",
    {
        "site_id": "string",
        "sample_date": "date",
        "previous_date": "date",
        "previous_class": "string",
        "wqi_class": "string",
        "wqi": "double",
        "direction": "string",
        "became_unsafe": "boolean",
    },
    SITE_DAY_KEYS,
    _WEEK_PARTITION,
)

# Index of the weeks in which each site has data, used to find previous and next days across gaps.
SITE_WEEKS = TableSpec(
    "site_weeks",
    {"site_id": "string", "week": "int"},
    key=(),
    part="pmod(hash(site_id), 16)",
)

_ROUTE_FILTERS = {
    "accepted_readings": "status = 'accepted'",
    "quarantined_readings": "status != 'accepted'",
}


@job(stores_result=True)
def stream_validate_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Validate sensor readings as they arrive, and return all of them with their status.

    Appends valid readings to ``accepted_readings`` and invalid ones to ``quarantined_readings``.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    readings = stream_table(spark, data_dir, SENSOR_READINGS, files_per_batch)
    validated = sensors.validate_readings(readings)
    writers = {
        name: validated.filter(predicate)
        .writeStream.format("parquet")
        .option("path", f"{base_dir}/{name}")
        for name, predicate in _ROUTE_FILTERS.items()
    }
    run_streams(writers, base_dir, poll_seconds)
    reader = spark.read.schema(validated.schema)
    accepted, quarantined = (
        reader.parquet(f"{base_dir}/{name}") for name in _ROUTE_FILTERS
    )
    return accepted.unionByName(quarantined)


@job(stores_result=True)
def stream_daily_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each sensor site's daily index in ``sensor_days`` as readings arrive."""
    tables = TableStore(spark, f"{output_dir or create_scratch_dir(spark)}/sensor_days")
    readings = stream_table(spark, data_dir, SENSOR_READINGS, files_per_batch)
    apply_batches(
        _to_measurements(readings),
        tables,
        partial(_recompute_daily_index, tables),
        poll_seconds,
    )
    return tables.read(DAILY_INDEX)


@job(stores_result=True)
def stream_class_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain an alert in ``sensor_alerts`` for each day on which a sensor site's class changes.

    A late reading can insert, update or delete the alerts for its day and the next day with data.
    """
    tables = TableStore(
        spark, f"{output_dir or create_scratch_dir(spark)}/sensor_alerts"
    )

    def compute_changes(batch: DataFrame) -> dict[TableSpec, DataFrame]:
        changes = _recompute_daily_index(tables, batch)
        updated_days = materialize(changes[DAILY_INDEX])
        return {
            **changes,
            DAILY_INDEX: updated_days,
            **_recompute_alerts(tables, updated_days),
        }

    readings = stream_table(spark, data_dir, SENSOR_READINGS, files_per_batch)
    apply_batches(_to_measurements(readings), tables, compute_changes, poll_seconds)
    return tables.read(ALERTS)


def _to_measurements(readings: DataFrame) -> DataFrame:
    return sensors.to_measurements(readings).drop("characteristic_name")


def _recompute_daily_index(
    tables: TableStore, batch: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Return the measurements to append and their site-days' index over new and existing rows."""
    existing = tables.read(
        MEASUREMENTS, matching=batch.select(*SITE_DAY_KEYS).distinct()
    )
    measurements = existing.unionByName(batch)
    daily_index = daily_site_index(measurements, find_skewed_site_days(measurements))
    return {MEASUREMENTS: batch, DAILY_INDEX: daily_index}


def _recompute_alerts(
    tables: TableStore, updated_days: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Compute alert upserts and deletes from the updated weeks and the adjacent weeks with data."""
    updated_weeks = select_columns(
        updated_days, "site_id", week=_WEEK_PARTITION, is_touched="true"
    ).distinct()
    existing_weeks = tables.read(
        SITE_WEEKS, matching=updated_weeks.select("site_id").distinct()
    )
    weeks = updated_weeks.join(
        with_columns(existing_weeks, is_known="true"), ["site_id", "week"], "full"
    )
    window_spec = "OVER (PARTITION BY site_id ORDER BY week ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    weeks_to_read = with_columns(
        weeks, is_needed=f"bool_or(is_touched) {window_spec}"
    ).filter("is_needed")
    existing_days = tables.read(
        DAILY_INDEX, matching=select_columns(weeks_to_read, "site_id", part="week")
    )

    evaluated = materialize(_evaluate_alerts(existing_days, updated_days))
    stale_alerts = tables.read(
        ALERTS, matching=evaluated.filter("is_removed").select(*SITE_DAY_KEYS)
    )
    alert_changes = evaluated.filter("NOT is_removed").unionByName(
        with_columns(stale_alerts, is_removed="true")
    )
    return {ALERTS: alert_changes, SITE_WEEKS: weeks.filter("is_known IS NULL")}


def _evaluate_alerts(existing_days: DataFrame, updated_days: DataFrame) -> DataFrame:
    """Re-evaluate alerts for each updated day and the same site's next day with data."""
    unchanged = existing_days.join(updated_days, list(SITE_DAY_KEYS), "left_anti")
    series = with_columns(unchanged, revised="false").unionByName(
        with_columns(updated_days, revised="true")
    )
    day_struct = "struct(sample_date, wqi, wqi_class, revised)"
    with_previous = with_columns(
        series,
        previous=f"lag({day_struct}) OVER (PARTITION BY site_id ORDER BY sample_date)",
    )
    has_improved = (
        f"{index.class_rank('wqi_class')} < {index.class_rank('previous.wqi_class')}"
    )
    return select_columns(
        with_previous.filter("revised OR previous.revised"),
        *SITE_DAY_KEYS,
        previous_date="previous.sample_date",
        previous_class="previous.wqi_class",
        wqi_class="wqi_class",
        wqi="wqi",
        direction=f"IF({has_improved}, 'better', 'worse')",
        became_unsafe=f"{index.is_safe('previous.wqi')} AND NOT {index.is_safe('wqi')}",
        is_removed="(wqi_class != previous.wqi_class) IS NOT TRUE",
    )
