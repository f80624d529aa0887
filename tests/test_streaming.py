"""Tests that streams and incremental loads give the same tables across batching and restarts."""

import os
import random
import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tarnwatch.functions.values import day_number
from tarnwatch.operators import skew
from tarnwatch.sources.loads import TableSpec, TableStore
from tarnwatch.sources.schemas import LAB_RESULTS
from tarnwatch.sources.tables import read_table
from tarnwatch.streaming import requests, results, sensors
from tests.support import (
    NAN,
    assert_matches_reference_sql,
    make_lab_result,
    make_timestamp,
    get_physical_plan,
    reading,
    rows_of,
)

# Revisions that change a value, change the date or site, invalidate a value, or tie on loaded_at.
REVISIONS = [
    make_lab_result(
        "A", "pH", "7", result_id=1, loaded_at=make_timestamp(1), unit_code="old"
    ),
    make_lab_result("A", "pH", "5", result_id=1, loaded_at=make_timestamp(28)),
    make_lab_result("A", "pH", "8", result_id=2, loaded_at=make_timestamp(2)),
    make_lab_result(
        "A",
        "pH",
        "8",
        result_id=2,
        loaded_at=make_timestamp(15),
        sample_date=date(2020, 1, 1),
    ),
    make_lab_result("C", "pH", "8", result_id=2, loaded_at=make_timestamp(27)),
    make_lab_result("B", "pH", "6", result_id=3, loaded_at=make_timestamp(3)),
    make_lab_result("B", "pH", "ND", result_id=3, loaded_at=make_timestamp(16)),
    make_lab_result("A", "Nitrate", None, result_id=4, loaded_at=make_timestamp(14)),
    make_lab_result("A", "Nitrate", "3", result_id=4, loaded_at=make_timestamp(14)),
    make_lab_result("untouched", "pH", "7", result_id=5, loaded_at=make_timestamp(1)),
]

# Exceeds a third of the loaded_at range in REVISIONS, so loads are split on 10 and 19 December.
LOAD_DAYS = 12


def corrupt_other_partitions(
    table_dir: Path, n_days: int, *excluded_dates: date
) -> dict[Path, bytes]:
    """Corrupt files outside the partitions of `excluded_dates` and return their original bytes."""
    excluded_partitions = {
        f"part={day_number(day) // n_days}" for day in excluded_dates
    }
    paths = (
        path
        for path in table_dir.glob("*/part=*/*.parquet")
        if path.parent.name not in excluded_partitions
    )
    originals = {path: path.read_bytes() for path in paths}
    for path in originals:
        path.write_bytes(b"not Parquet")
    return originals


def test_validation_stream_processes_readings_exactly_once_across_restart(
    spark, data_with, output_dir
):
    valid_reading = reading("1", make_timestamp(1), 7.0)
    data_dir = data_with(sensor_readings=[valid_reading, valid_reading])
    assert sensors.stream_validate_readings(spark, data_dir, output_dir).count() == 2
    invalid_readings = [
        reading("1", make_timestamp(1), 14.1),
        reading("1", None, NAN),
        reading("1", make_timestamp(1), 1.0, "x"),
    ]
    validated_df = sensors.stream_validate_readings(
        spark, data_with(sensor_readings=[valid_reading, *invalid_readings]), output_dir
    )
    assert_matches_reference_sql(validated_df, "stream_validate_readings", data_dir)
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantined_readings")
    assert rows_of(quarantined_df, "status") == [
        ("incomplete",),
        ("out_of_range",),
        ("unmapped",),
    ]


def test_lookup_stream_processes_requests_exactly_once(
    spark, rough_data, output_dir, stop_once
):
    run = partial(
        requests.stream_zip_lookup, spark, rough_data, output_dir, files_per_batch=2
    )
    stop_once(0, after_recording=True)
    with pytest.raises(StreamingQueryException):
        run()
    assert_matches_reference_sql(run(), "stream_zip_lookup", rough_data)


def test_interrupted_load_is_not_visible_until_committed_on_restart(
    spark, data_with, output_dir, stop_once
):
    data_dir = data_with(lab_results=REVISIONS)
    store_dir = f"{output_dir}/current_results"
    run = partial(
        results.lab_results_upsert, spark, data_dir, output_dir, load_days=LOAD_DAYS
    )
    stop_once(1, after_recording=False)
    with pytest.raises(OSError, match="stopped for the test"):
        run()
    first_load_df = TableStore(spark, store_dir).read(results.RESULTS)
    assert rows_of(first_load_df, "result_id", "result_value") == [
        (1, "7"),
        (2, "8"),
        (3, "6"),
        (5, "7"),
    ]
    for _ in range(2):
        assert_matches_reference_sql(run(), "lab_results_upsert", data_dir)
        assert len(TableStore(spark, store_dir).applied) == 3


def test_upsert_is_order_independent_and_idempotent(spark, data_with, output_dir):
    data_dir = data_with(lab_results=REVISIONS)
    store = TableStore(spark, output_dir)
    source_df = read_table(spark, data_dir, LAB_RESULTS)
    loads = [load_df for _, load_df in results.split_into_loads(source_df, LOAD_DAYS)]
    for load_id, load_index in enumerate([2, 0, 1, 0]):
        store.apply(
            f"load-{load_id}", partial(results.upsert_results, store, loads[load_index])
        )
    assert_matches_reference_sql(
        store.read(results.RESULTS), "lab_results_upsert", data_dir
    )


def test_refresh_recomputes_only_affected_days(
    spark, data_with, output_dir, monkeypatch
):
    original_refresh = results.refresh_days
    affected_sites = []

    def spy_refresh(*args) -> dict:
        changes = original_refresh(*args)
        affected_sites.append(set(rows_of(changes[results.DAILY_INDEX], "site_id")))
        return changes

    monkeypatch.setattr(results, "refresh_days", spy_refresh)
    data_dir = data_with(lab_results=REVISIONS)
    daily_df = results.daily_index_refresh(
        spark, data_dir, output_dir, load_days=LOAD_DAYS
    )
    assert_matches_reference_sql(daily_df, "daily_index_refresh", data_dir)
    assert rows_of(daily_df, "site_id", "ph") == [
        ("A", 5.0),
        ("C", 8.0),
        ("untouched", 7.0),
    ]
    assert affected_sites[-1] == {("A",), ("C",)}


def test_year_splits_into_three_loads_and_processed_files_are_not_reread(
    spark, data_with, output_dir
):
    year_rows = [
        make_lab_result(
            "A", "pH", "7", result_id=n, loaded_at=make_timestamp(1, month=n)
        )
        for n in (1, 6, 12)
    ]
    data_dir = data_with(lab_results=year_rows)
    store_dir = f"{output_dir}/current_results"
    run = partial(results.lab_results_upsert, spark, data_dir, output_dir)
    assert run().count() == len(TableStore(spark, store_dir).applied) == 3

    # Corrupt the row data while preserving the file size, modification time and Parquet footer.
    [path] = Path(data_dir, "lab_results.parquet").iterdir()
    content = path.read_bytes()
    file_stat = path.stat()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert run().count() == len(TableStore(spark, store_dir).applied) == 3

    data_with(
        lab_results=[
            make_lab_result(
                "A", "pH", "6", result_id=2, loaded_at=make_timestamp(1, month=2)
            )
        ]
    )
    assert run().count() == len(TableStore(spark, store_dir).applied) == 4


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([1, 2, 4, 30], [[1, 2], [4], [30]]),
        ([1, 29, 30], [[1], [29], [30]]),
        ([1, 1, 30], [[1, 1], [30]]),
    ],
)
def test_input_with_arrival_gaps_splits_into_three_loads_when_possible(
    spark, days, expected
):
    source_df = spark.createDataFrame(
        [(n, make_timestamp(n)) for n in days], "day int, loaded_at timestamp"
    )
    loads = dict(results.split_into_loads(source_df, results.LOAD_DAYS))
    assert [
        [day for (day,) in rows_of(load_df, "day")] for load_df in loads.values()
    ] == expected


def test_new_file_is_single_load_that_reads_only_affected_partitions(
    spark, data_with, output_dir
):
    revised_date = date(2020, 3, 1)
    store_dir = Path(output_dir, "station_days")
    run = partial(
        results.daily_index_refresh, spark, output_dir=output_dir, load_days=1
    )

    def make_revisions(value: str, load_day: int) -> list[dict]:
        overrides = {"sample_date": revised_date, "loaded_at": make_timestamp(load_day)}
        return [
            make_lab_result("A", "pH", value, result_id=n, **overrides)
            for n in range(50)
        ]

    years = range(2015, 2020)
    history = [
        make_lab_result("A", "pH", "7", result_id=y, sample_date=date(y, 6, 1))
        for y in years
    ]
    run(data_with(lab_results=history + make_revisions("7", 1)))
    originals = corrupt_other_partitions(store_dir / "results_by_day", 91, revised_date)
    daily_df = run(data_dir := data_with(lab_results=make_revisions("5", 2)))

    assert (
        len(originals) == len(years)
        and len(TableStore(spark, str(store_dir)).applied) == 2
    )
    assert_matches_reference_sql(daily_df, "daily_index_refresh", data_dir)
    output_df = spark.read.parquet(f"{store_dir}/daily_index/load=000000002-*")
    assert rows_of(output_df, "sample_date", "ph") == [(revised_date, 5.0)]


def test_late_reading_scans_only_its_own_and_adjacent_weekly_partitions(
    spark, data_with, output_dir
):
    store_dir = Path(output_dir, "sensor_alerts")
    history = [
        reading("1", make_timestamp(1, month=month), 7.0) for month in range(1, 13)
    ]
    sensors.stream_class_alerts(spark, data_with(sensor_readings=history), output_dir)
    assert not list(store_dir.glob("alerts/*/part=*"))
    assert len(corrupt_other_partitions(store_dir / "measurements", 7)) == 12
    adjacent_dates = (date(2024, 5, 1), date(2024, 6, 1))
    assert (
        len(corrupt_other_partitions(store_dir / "daily_index", 7, *adjacent_dates))
        == 10
    )

    late_data_dir = data_with(
        sensor_readings=[reading("1", make_timestamp(15, month=5), 4.0)]
    )
    assert rows_of(
        sensors.stream_class_alerts(spark, late_data_dir, output_dir), "sample_date"
    ) == [
        (date(2024, 5, 15),),
        (date(2024, 6, 1),),
    ]


def test_rows_move_between_partitions_and_reads_are_pruned_without_shuffle(
    spark, output_dir
):
    table = TableSpec(
        "things", {"id": "int", "shelf": "int"}, ("id",), part="shelf % 2"
    )
    rng, shelf_by_id = random.Random(11), {}
    for load_id in range(16):
        changed_ids = rng.sample(range(12), 5)
        rows = [
            (key, shelf_by_id.pop(key), True)
            for key in changed_ids
            if key in shelf_by_id
        ]
        shelf_by_id |= {key: rng.randrange(3) for key in changed_ids[1:]}
        rows += [(key, shelf_by_id[key], False) for key in changed_ids[1:]]
        changes = {
            table: spark.createDataFrame(rows, "id int, shelf int, is_removed boolean")
        }
        TableStore(spark, output_dir).apply(f"load-{load_id}", changes.copy)

    store = TableStore(spark, output_dir)
    assert dict(rows_of(store.read(table))) == shelf_by_id
    for shelf in range(3):
        matched_df = store.read(
            table, matching=spark.createDataFrame([(shelf,)], "shelf int")
        )
        assert rows_of(matched_df) == sorted(
            entry for entry in shelf_by_id.items() if entry[1] == shelf
        )
    assert len({path.rsplit("/", 2)[0] for path in store.read(table).inputFiles()}) <= 2
    assert re.search(r"PartitionFilters: \[[^\]]*part#", get_physical_plan(matched_df))
    assert not re.search("Exchange|Window", get_physical_plan(store.read(table)))


@pytest.mark.parametrize(
    ("name", "n_writes"), [("lab_results_upsert", 2), ("daily_index_refresh", 4)]
)
def test_large_load_with_few_revisions_is_written_without_shuffle(
    spark, data_with, output_dir, monkeypatch, name, n_writes
):
    def make_load_rows(ids: range, day: int) -> list[dict]:
        return [
            make_lab_result(
                "A", "pH", str(day), result_id=n, loaded_at=make_timestamp(day)
            )
            for n in ids
        ]

    data_dir = data_with(
        lab_results=make_load_rows(range(50), 1) + make_load_rows(range(47, 100), 28)
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    monkeypatch.setattr("tarnwatch.sources.loads.MIN_FILE_ROWS", 1)
    assert_matches_reference_sql(
        getattr(results, name)(spark, data_dir, output_dir), name, data_dir
    )
    result_plans = [plan for plan in plans if "result_value" in plan]
    assert len(result_plans) == n_writes and not any(
        "- Exchange" in plan for plan in result_plans
    )


def test_upsert_colocates_consecutive_result_ids(spark, data_with, output_dir):
    data_dir = data_with(
        lab_results=[make_lab_result("A", "pH", "7", result_id=n) for n in range(8192)]
    )
    load_df = read_table(spark, data_dir, LAB_RESULTS)
    aqe_key = "spark.sql.adaptive.enabled"
    original_setting = spark.conf.get(aqe_key)
    spark.conf.set(aqe_key, "false")
    try:
        changes_df = results.upsert_results(TableStore(spark, output_dir), load_df)[
            results.RESULTS
        ]
    finally:
        spark.conf.set(aqe_key, original_setting)
    partition_by_id = dict(
        changes_df.selectExpr("result_id", "spark_partition_id()").collect()
    )
    assert (
        0 < sum(partition_by_id[n] != partition_by_id[n + 1] for n in range(8191)) < 8
    )
