"""Tests that stateful streams produce the same rows regardless of batching and restarts."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tarnwatch import files
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.streaming import watch
from tarnwatch.streaming.closed_days import stream_closed_days
from tarnwatch.streaming.watch import Site, stream_site_watch
from tests.support import (
    NAN,
    assert_matches_reference_sql,
    make_timestamp,
    reading,
    rows_of,
)

TICK = timedelta(microseconds=1)


def arrived(
    site: str, at: datetime, ph: float, measured: datetime | None = None
) -> dict:
    return {**reading(site, measured or at, ph), "received_at": at}


def read_state_store(spark, checkpoint_dir: str):
    return spark.read.format("statestore").load(checkpoint_dir)


def test_site_watch_appends_alerts_across_runs_and_keeps_one_state_row_per_site(
    spark, data_with, output_dir
):
    seen_alerts = set()

    def run_and_get_new_alerts(*readings: dict) -> list[tuple]:
        alerts_df = stream_site_watch(
            spark, data_dir := data_with(sensor_readings=readings), output_dir
        )
        assert_matches_reference_sql(alerts_df, "stream_site_watch", data_dir)
        all_alerts = rows_of(
            alerts_df,
            "site_id",
            "alert_at",
            "alert_type",
            "previous_class",
            "wqi_class",
        )
        assert seen_alerts <= set(all_alerts)
        new_alerts = [alert for alert in all_alerts if alert not in seen_alerts]
        seen_alerts.update(all_alerts)
        return new_alerts

    assert run_and_get_new_alerts(
        arrived("A", make_timestamp(1), 7.0),
        arrived("A", make_timestamp(2), 4.0),
        arrived("A", make_timestamp(2), 3.0),
        arrived("B", make_timestamp(2), 7.0),
        arrived("B", make_timestamp(2, 13), 2.0, measured=make_timestamp(1)),
        arrived("B", make_timestamp(2, 14), 2.0, measured=make_timestamp(2, 14) + TICK),
        arrived("B", make_timestamp(3), 7.0),
    ) == [("A", make_timestamp(2), "class_change", "Excellent", "Poor")]
    assert run_and_get_new_alerts(
        arrived("C", make_timestamp(3), 7.0), arrived("B", make_timestamp(3, 13), 7.0)
    ) == [("A", make_timestamp(3), "silent", None, "Poor")]
    assert run_and_get_new_alerts(arrived("A", make_timestamp(4, 13), 7.0)) == [
        ("A", make_timestamp(4, 13), "class_change", "Poor", "Excellent"),
        ("A", make_timestamp(4, 13), "resumed", None, "Excellent"),
        ("C", make_timestamp(4), "silent", None, "Excellent"),
    ]
    state_df = read_state_store(spark, f"{output_dir}/site_watch/_progress/alerts")
    assert rows_of(state_df, "key.site_id") == [("A",), ("B",), ("C",)]


def test_site_watch_resumes_after_failure_between_batches(
    spark, tiny_data, output_dir, monkeypatch
):
    run_stream = partial(stream_site_watch, spark, tiny_data, output_dir)
    original_move = files.move

    def move_then_fail(spark, source: str, target: str) -> None:
        original_move(spark, source, target)
        if target.endswith("1"):
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(files, "move", move_then_fail)
        run_stream()
    count_before_restart = spark.read.parquet(f"{output_dir}/site_watch/alerts").count()
    assert_matches_reference_sql(
        alerts_df := run_stream(), "stream_site_watch", tiny_data
    )
    assert 0 < count_before_restart < alerts_df.count()


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(1, 5)] * 4), min_size=2, max_size=12), st.data()
)
def test_site_events_are_independent_of_batch_boundaries(reading_specs, data):
    rows, arrival_time = [], 0
    for gap, delay, parameter_index, value in reading_specs:
        arrival_time = arrival_time + gap
        name = PARAMETER_NAMES[parameter_index]
        empty_row = dict.fromkeys(PARAMETER_NAMES, NAN) | dict.fromkeys(
            watch._TIMESTAMP_COLUMNS, watch._MISSING_TIMESTAMP
        )
        rows.append(
            empty_row
            | {"instant": arrival_time, name: value, f"{name}_at": arrival_time - delay}
        )
    arrivals_pdf = pd.DataFrame(rows)
    split_index = data.draw(st.integers(1, len(rows) - 1))
    site = Site.unheard()
    events = [site.receive(arrivals_pdf[:split_index], patience=3)]
    if reading_specs[split_index][0] > 3 and data.draw(st.booleans()):
        events.append(site.fall_silent(patience=3))
    events.append(site.receive(arrivals_pdf[split_index:], patience=3))

    def sort_events(events_pdf: pd.DataFrame) -> pd.DataFrame:
        return events_pdf.sort_values(["instant", "alert_type"], ignore_index=True)

    assert sort_events(pd.concat(events)).equals(
        sort_events(Site.unheard().receive(arrivals_pdf, 3))
    )


def test_day_is_published_once_at_deadline_and_evicted_from_state(
    spark, data_with, output_dir
):
    deadline = make_timestamp(4, 0)
    first_day = date(2024, 12, 1)

    def run_and_get_closed_days(*readings: dict) -> list[tuple]:
        days_df = stream_closed_days(
            spark, data_dir := data_with(sensor_readings=readings), output_dir
        )
        assert_matches_reference_sql(days_df, "stream_closed_days", data_dir)
        return rows_of(
            days_df, "site_id", "sample_date", "n_measurements", "n_late", "wqi_class"
        )

    assert not run_and_get_closed_days(
        arrived("A", deadline - 2 * TICK, 4.0, measured=make_timestamp(1)),
        arrived("A", deadline - 2 * TICK, 4.0, measured=make_timestamp(1)),
        arrived("B", deadline - 2 * TICK, 7.0),
        arrived("A", deadline - TICK, 7.0, measured=make_timestamp(1, 0)),
    )
    make_late_reading = partial(
        arrived, at=deadline, ph=7.0, measured=make_timestamp(1)
    )
    assert run_and_get_closed_days(
        make_late_reading("A"),
        make_late_reading("A"),
        make_late_reading("C"),
        arrived("B", deadline, 7.0),
    ) == [
        ("A", first_day, 2, 2, "Good"),
        ("C", first_day, 0, 1, "Unknown"),
    ]
    state_df = read_state_store(spark, f"{output_dir}/closed_days/_progress/days")
    assert rows_of(state_df, "key.sample_date") == [
        (date(2024, 12, 3),),
        (date(2024, 12, 4),),
    ]
    assert spark.read.parquet(f"{output_dir}/closed_days/late_readings").count() == 3


def test_closed_days_stream_resumes_after_mid_batch_failure(
    spark, tiny_data, output_dir, stop_once
):
    run_stream = partial(stream_closed_days, spark, tiny_data, output_dir)
    stop_once(1, after_recording=True)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream()
    published_files = {
        p: p.read_bytes() for p in Path(output_dir).glob("*/daily_index/**/*.parquet")
    }
    assert_matches_reference_sql(run_stream(), "stream_closed_days", tiny_data)
    assert published_files and all(
        path.read_bytes() == content for path, content in published_files.items()
    )


@pytest.mark.parametrize("stream", [stream_site_watch, stream_closed_days])
def test_stream_emits_no_rows_without_valid_readings(spark, data_with, stream):
    invalid_readings = [
        arrived("A", make_timestamp(1), 15.0),
        arrived(None, make_timestamp(1), 7.0),
    ]
    assert stream(spark, data_with(sensor_readings=invalid_readings)).count() == 0
