"""Streaming monitor for sensor sites. Alerts are append-only: emitted once and never retracted.

Spark's state store holds one small row per site: the latest reading of each parameter, the last
arrival time, and whether the site is silent. An event-time timeout on arrival time triggers the
alert for a silent site, so that alert does not wait for the site's next reading.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tarnwatch.errors import InputError
from tarnwatch.functions.values import literal
from tarnwatch.jobs import job
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.indexing import with_index
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.runtime import create_scratch_dir
from tarnwatch.sources.schemas import to_ddl
from tarnwatch.streaming.arrivals import BATCH_ROWS, ArrivalFeed, read_valid_readings
from tarnwatch.streaming.running import read_appended_rows, build_append_writer

SILENCE_HOURS = 24

_TIMESTAMP_COLUMNS = [f"{name}_at" for name in PARAMETER_NAMES]
_PREVIOUS_VALUE_COLUMNS = [f"{name}_before" for name in PARAMETER_NAMES]
_EVENT_COLUMNS = {
    "site_id": "string",
    "instant": "bigint",
    "alert_type": "string",
    **dict.fromkeys([*PARAMETER_NAMES, *_PREVIOUS_VALUE_COLUMNS], "double"),
}
_STATE_SCHEMA = "measured array<bigint>, readings array<double>, last_arrival bigint, is_silent boolean"

# Timestamps are epoch microseconds. This sentinel marks a parameter that has no reading.
_MISSING_TIMESTAMP = -(2**62)


@job(stores_result=True)
def stream_site_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    silence_hours: float = SILENCE_HOURS,
    batch_rows: int = BATCH_ROWS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream alerts for sensor sites that change WQI class, go silent or resume reporting.

    A site's index uses the latest reading of each parameter, regardless of age. A site is silent
    after ``silence_hours`` without an arrival, provided another site advances the watermark. Alerts
    are appended to ``site_watch/alerts``, and a later run resumes where this one stopped.
    """
    job_dir = f"{output_dir or create_scratch_dir(spark)}/site_watch"
    feed = ArrivalFeed(
        lambda: aggregate_arrivals(read_valid_readings(spark, data_dir)),
        job_dir,
        batch_rows,
    )
    alerts = detect_site_alerts(feed.stream(), silence_hours)
    feed.run({"alerts": build_append_writer(alerts, f"{job_dir}/alerts")}, poll_seconds)
    return read_appended_rows(alerts, f"{job_dir}/alerts")


def aggregate_arrivals(readings: DataFrame) -> DataFrame:
    """Return one row per site and ``received_at``, with the latest reading of each parameter.

    The state update then processes a single row, however many readings a site sends at once.
    """
    reading_template = (
        "IF(parameter = {}, struct(unix_micros(measured_at) AS at, reading), NULL)"
    )
    latest_exprs = {
        name: f"max({reading_template.format(literal(name))})"
        for name in PARAMETER_NAMES
    }
    return select_columns(
        aggregate_by(readings, ["site_id", "received_at"], **latest_exprs),
        "site_id",
        "received_at",
        **{name: f"{name}.reading" for name in PARAMETER_NAMES},
        **{
            ts_col: f"coalesce({name}.at, {_MISSING_TIMESTAMP}L)"
            for ts_col, name in zip(_TIMESTAMP_COLUMNS, PARAMETER_NAMES)
        },
    )


def detect_site_alerts(
    arrivals: DataFrame, silence_hours: float = SILENCE_HOURS
) -> DataFrame:
    """Return the alert stream for a stream of :func:`aggregate_arrivals` rows.

    Micro-batches must be in arrival order. Spark's watermark has millisecond precision, so a
    silence is only detected from the next millisecond onward.
    """
    timeout_micros = round(silence_hours * 3600 * 10**6)
    if timeout_micros < 10**6:
        raise InputError("A silence must last at least a second.")

    def update_site_state(
        key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        site = Site(*state.get) if state.exists else Site.unheard()
        if state.hasTimedOut:
            events = site.fall_silent(timeout_micros)
        else:
            events = site.receive(
                pd.concat(batches).sort_values("instant"), timeout_micros
            )
            state.setTimeoutTimestamp(
                max((site.last_arrival + timeout_micros) // 1000 - 1, 1)
            )
        state.update((site.measured, site.readings, site.last_arrival, site.is_silent))
        yield events.assign(site_id=key[0])[list(_EVENT_COLUMNS)]

    # Delay the watermark by 1 ms, or Spark would drop further rows with the latest timestamp.
    timestamped = with_columns(arrivals, instant="unix_micros(received_at)")
    by_site = timestamped.withWatermark("received_at", "1 millisecond").groupBy(
        "site_id"
    )
    events = by_site.applyInPandasWithState(
        update_site_state,
        to_ddl(_EVENT_COLUMNS),
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    with_current_index = select_columns(
        with_index(events),
        "site_id",
        "instant",
        "alert_type",
        now="struct(wqi_class, wqi)",
        **dict(zip(PARAMETER_NAMES, _PREVIOUS_VALUE_COLUMNS)),
    )
    return select_columns(
        with_index(with_current_index).where(
            "alert_type != 'class_change' OR wqi_class != now.wqi_class"
        ),
        "site_id",
        alert_at="timestamp_micros(instant)",
        alert_type="alert_type",
        previous_class="IF(alert_type = 'class_change', wqi_class, NULL)",
        wqi_class="now.wqi_class",
        wqi="now.wqi",
    )


@dataclass
class Site:
    """Streaming state of one site. A parameter without a reading is stored as NaN."""

    measured: list[int]
    readings: list[float]
    last_arrival: int | None
    is_silent: bool

    @classmethod
    def unheard(cls) -> "Site":
        """Return the initial state of a site, before its first arrival."""
        return cls(
            [_MISSING_TIMESTAMP] * len(_TIMESTAMP_COLUMNS),
            [np.nan] * len(_TIMESTAMP_COLUMNS),
            None,
            False,
        )

    def fall_silent(self, patience: int) -> pd.DataFrame:
        """Mark a timed-out site as silent and return its ``silent`` event."""
        self.is_silent = True
        return _build_events(
            "silent", [self.last_arrival + patience], np.array([self.readings])
        )

    def receive(self, arrivals: pd.DataFrame, patience: int) -> pd.DataFrame:
        """Update the state from time-ordered arrivals and return the resulting events.

        ``patience`` is the silence timeout in microseconds. Every value change emits a candidate
        ``class_change`` event, which is filtered downstream.
        """
        arrival_times = arrivals["instant"].to_numpy()
        measured = np.vstack([self.measured, arrivals[_TIMESTAMP_COLUMNS]])
        readings = np.vstack(
            [self.readings, arrivals[list(PARAMETER_NAMES)].astype(float)]
        )
        sort_order = np.lexsort((readings, measured), axis=0)
        running_max_rank = np.maximum.accumulate(np.argsort(sort_order, axis=0))
        latest_indices = np.take_along_axis(sort_order, running_max_rank, axis=0)
        measured, readings = (
            np.take_along_axis(array, latest_indices, 0)
            for array in (measured, readings)
        )
        before, after = readings[:-1], readings[1:]

        is_first = np.arange(len(arrival_times)) == 0
        is_new = self.last_arrival is None
        previous_times = np.append(
            arrival_times[0] if is_new else self.last_arrival, arrival_times[:-1]
        )
        resumed = arrival_times - previous_times > patience
        unreported = resumed & ~(is_first & self.is_silent)
        changed = ((after != before) & ~np.isnan(after)).any(axis=1) & ~(
            is_first & is_new
        )

        self.measured, self.readings = measured[-1].tolist(), readings[-1].tolist()
        self.last_arrival, self.is_silent = int(arrival_times[-1]), False
        return pd.concat(
            [
                _build_events(
                    "silent", previous_times[unreported] + patience, before[unreported]
                ),
                _build_events("resumed", arrival_times[resumed], after[resumed]),
                _build_events(
                    "class_change",
                    arrival_times[changed],
                    after[changed],
                    before[changed],
                ),
            ]
        )


def _build_events(
    alert_type: str,
    timestamps: Iterable[int],
    values: np.ndarray,
    previous_values: np.ndarray | None = None,
) -> pd.DataFrame:
    combined_values = np.hstack(
        [values, values if previous_values is None else previous_values]
    )
    events = pd.DataFrame(
        combined_values, columns=[*PARAMETER_NAMES, *_PREVIOUS_VALUE_COLUMNS]
    )
    return events.assign(instant=timestamps, alert_type=alert_type)
