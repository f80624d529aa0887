"""Publish each sensor site's final daily index once, when the day's window closes.

Days are event-time windows with a watermark. Spark's state store holds one row per distinct reading
in an open window, which deduplicates readings and spreads a skewed site across all tasks. When the
watermark passes a window, its readings are evicted from state and their exact medians are computed.

Lateness is determined by a reading's event time and arrival time, not by the watermark. Batches are
processed in arrival order, so an on-time reading's window is still open regardless of batch
boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, unix_micros, window

from tarnwatch.errors import InputError
from tarnwatch.functions.values import to_utc_date
from tarnwatch.jobs import job
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.indexing import (
    DAILY_INDEX_COLUMNS,
    SITE_DAY_KEYS,
    find_skewed_site_days,
    daily_site_index,
)
from tarnwatch.runtime import materialize, create_scratch_dir
from tarnwatch.sources.loads import TableSpec, TableStore, date_partition_expr
from tarnwatch.streaming.arrivals import BATCH_ROWS, ArrivalFeed, read_valid_readings
from tarnwatch.streaming.running import (
    read_appended_rows,
    build_append_writer,
    build_load_writer,
)

GRACE_HOURS = 48

CLOSED_DAYS = TableSpec(
    "daily_index", DAILY_INDEX_COLUMNS, key=(), part=date_partition_expr(7)
)


@job(stores_result=True)
def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grace_hours: int = GRACE_HOURS,
    batch_rows: int = BATCH_ROWS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Publish each sensor site's daily index once, when the day closes, and count late readings.

    A UTC day's deadline is ``grace_hours`` after its end. The day closes once an on-time reading
    has an event time at or after that deadline. Appends to ``closed_days/daily_index`` and
    ``closed_days/late_readings``. Subsequent runs resume from the checkpoint.
    """
    if grace_hours < 0:
        raise InputError("A day cannot close before it ends.")
    base_dir = f"{output_dir or create_scratch_dir(spark)}/closed_days"
    tables = TableStore(spark, base_dir)
    late_path = f"{base_dir}/late_readings"
    feed = ArrivalFeed(
        lambda: _with_sample_date(read_valid_readings(spark, data_dir)),
        base_dir,
        batch_rows,
    )
    deadline = f"timestamp_seconds(86400L * (unix_date(sample_date) + 1) + {3600 * grace_hours})"
    is_on_time = f"received_at < {deadline}"

    closed_day_stream = emit_closed_day_readings(
        feed.stream().filter(is_on_time), grace_hours
    )
    late_stream = feed.stream().filter(f"NOT {is_on_time}")
    writers = {
        "days": build_load_writer(closed_day_stream, tables, _compute_closed_day_index),
        "late": build_append_writer(late_stream, late_path),
    }
    feed.run(writers, poll_seconds)

    max_event_time = (
        feed.taken().filter(is_on_time).selectExpr("max(measured_at)").scalar()
    )
    late_readings = read_appended_rows(late_stream, late_path).filter(
        expr(deadline) <= max_event_time
    )
    late_counts = aggregate_by(late_readings, SITE_DAY_KEYS, n_late="count(*)")
    return select_columns(
        tables.read(CLOSED_DAYS).join(late_counts, list(SITE_DAY_KEYS), "full"),
        *SITE_DAY_KEYS,
        n_measurements="coalesce(n_measurements, 0)",
        n_late="coalesce(n_late, 0)",
        n_params="coalesce(n_params, 0)",
        wqi="wqi",
        wqi_class="coalesce(wqi_class, 'Unknown')",
    )


def emit_closed_day_readings(
    on_time_readings: DataFrame, grace_hours: int = GRACE_HOURS
) -> DataFrame:
    """Emit a day's deduplicated measurements in the micro-batch in which its window closes."""
    watermarked = on_time_readings.withWatermark("measured_at", f"{grace_hours} hours")
    # Group by the event time as an integer so that only the window controls state eviction.
    event_micros = unix_micros("measured_at")
    dedup_keys = (
        window("measured_at", "1 day"),
        *SITE_DAY_KEYS,
        "parameter",
        event_micros,
        "reading",
    )
    deduplicated = watermarked.groupBy(*dedup_keys).agg(count("*").alias("n_copies"))
    return select_columns(
        deduplicated, *SITE_DAY_KEYS, "parameter", "n_copies", measured_value="reading"
    )


def _with_sample_date(readings: DataFrame) -> DataFrame:
    return with_columns(readings, sample_date=to_utc_date("measured_at"))


def _compute_closed_day_index(batch: DataFrame) -> dict[TableSpec, DataFrame]:
    # Materialize the batch to avoid reloading the state store each time it is read.
    measurements = materialize(batch)
    return {
        CLOSED_DAYS: daily_site_index(measurements, find_skewed_site_days(measurements))
    }
