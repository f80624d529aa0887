"""Jobs that upsert overlapping portal result downloads into stored tables in incremental loads."""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions.values import literal
from tarnwatch.jobs import job
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    require_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.indexing import (
    DAILY_INDEX_COLUMNS,
    SITE_DAY_KEYS,
    find_skewed_site_days,
    daily_site_index,
)
from tarnwatch.operators.medians import find_skewed_groups
from tarnwatch.runtime import materialize, materialize_with_metrics, create_scratch_dir
from tarnwatch.sources import portal
from tarnwatch.sources.loads import TableSpec, TableStore, date_partition_expr
from tarnwatch.sources.schemas import LAB_RESULTS
from tarnwatch.sources.tables import conform_to_schema, read_raw_table

# IDs are assigned in ascending order, so new results and their revisions touch few ID ranges.
RESULTS = TableSpec(
    "results",
    {
        name: dtype
        for name, dtype in LAB_RESULTS.columns.items()
        if name != "result_comment"
    },
    key=("result_id",),
    part="int(pmod(result_id DIV 4000000, 4096))",
    takes_differences=True,
)
RESULTS_BY_DAY = replace(RESULTS, name="results_by_day", part=date_partition_expr(91))
DAILY_INDEX = TableSpec(
    "daily_index", DAILY_INDEX_COLUMNS, SITE_DAY_KEYS, date_partition_expr(91)
)
APPLIED_FILES = TableSpec(
    "applied_files",
    {
        "file_path": "string",
        "file_size": "bigint",
        "file_modification_time": "timestamp",
    },
    key=(),
    part="0",
)

# A load covers at most this many days of arrival time, and at most a third of the new data's range.
LOAD_DAYS = 1000
MIN_LOADS = 3

# The current version of a result is the row that sorts highest by these columns. The ordering is
# total, so the outcome does not depend on load boundaries or load order.
_PRECEDENCE_COLUMNS = (
    "loaded_at",
    "result_value",
    "unit_code",
    "sample_date",
    "characteristic_name",
    "site_id",
    "sample_media",
)
_VERSION_STRUCT = f"struct({', '.join(_PRECEDENCE_COLUMNS)})"

# Shuffle by ID block to colocate results with adjacent IDs. The more similar those rows are, the
# better downstream shuffles and files compress.
_ID_BLOCK = "result_id DIV 1024"


@job(stores_result=True)
def lab_results_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_days: int = LOAD_DAYS,
) -> DataFrame:
    """Upsert the latest version of each portal result into ``current_results``.

    New or modified files in the data directory are applied in loads of at most ``load_days`` of
    arrival time. Other files are not opened and committed loads are skipped, so rerunning the job
    resumes an interrupted run or applies only the new data.
    """
    tables = TableStore(
        spark, f"{output_dir or create_scratch_dir(spark)}/current_results"
    )
    _apply_new_files(tables, data_dir, upsert_results, load_days)
    return tables.read(RESULTS)


@job(stores_result=True)
def daily_index_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_days: int = LOAD_DAYS,
) -> DataFrame:
    """Refresh the daily station index in ``station_days`` as late and revised results arrive.

    Each load recomputes only the station-days that gain or lose a result. Loads are split and
    resumed as in ``lab_results_upsert``.
    """
    tables = TableStore(
        spark, f"{output_dir or create_scratch_dir(spark)}/station_days"
    )
    _apply_new_files(tables, data_dir, refresh_days, load_days)
    return tables.read(DAILY_INDEX)


def _apply_new_files(
    tables: TableStore,
    data_dir: str,
    compute_changes: Callable[[TableStore, DataFrame], dict[TableSpec, DataFrame]],
    load_days: int,
) -> None:
    """Apply unprocessed files in loads, marking the files as applied in the final load."""
    raw_results = read_raw_table(tables.spark, data_dir, LAB_RESULTS)
    require_columns(raw_results, ("result_id", "loaded_at"), LAB_RESULTS.name)
    input_files = tables.spark.read.format("binaryFile").load(
        [*map(unquote, raw_results.inputFiles())]
    )
    file_metadata = input_files.select("_metadata.*").select(*APPLIED_FILES.columns)
    new_files, metrics = materialize_with_metrics(
        file_metadata.subtract(tables.read(APPLIED_FILES)),
        paths="collect_list(file_path)",
        checksum="hex(bit_xor(xxhash64(*)))",
    )
    if not metrics.paths:
        return

    def compute_load_changes(
        load: DataFrame, is_last: bool
    ) -> dict[TableSpec, DataFrame]:
        applied_files = new_files if is_last else new_files.limit(0)
        return {**compute_changes(tables, load), APPLIED_FILES: applied_files}

    new_results = raw_results.filter(
        f"_metadata.file_path IN ({', '.join(map(literal, metrics.paths))})"
    )
    loads = list(
        split_into_loads(
            conform_to_schema(new_results, LAB_RESULTS).select(*RESULTS.columns),
            load_days,
        )
    )
    for load_number, (interval_name, load) in enumerate(loads, 1):
        tables.apply(
            f"{interval_name}_of_{metrics.checksum}",
            partial(compute_load_changes, load, load_number == len(loads)),
        )


def split_into_loads(
    results: DataFrame, load_days: int
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, rows)`` for each non-empty, equal-width arrival-time interval, oldest first.

    If a gap in arrivals leaves too few intervals, the one with the widest timestamp range is halved.
    """
    arrivals = select_columns(results, instant="unix_micros(loaded_at)").dropna()
    min_micros, max_micros = arrivals.selectExpr("min(instant)", "max(instant)").first()
    if min_micros is None:
        return
    interval_micros = min(
        86_400 * 10**6 * load_days, (max_micros - min_micros) // MIN_LOADS + 1
    )
    binned = with_columns(
        arrivals, start=f"instant - (instant - {min_micros}L) % {interval_micros}L"
    )
    intervals = sorted(
        aggregate_by(
            binned, ["start"], low="min(instant)", high="max(instant)"
        ).collect()
    )
    end_by_start = {
        interval.start: interval.start + interval_micros for interval in intervals
    }
    widest = max(intervals, key=lambda interval: interval.high - interval.low)
    if len(intervals) < MIN_LOADS and widest.low < widest.high:
        midpoint = (widest.low + widest.high) // 2 + 1
        end_by_start |= {widest.start: midpoint, midpoint: end_by_start[widest.start]}
    for start, end in sorted(end_by_start.items()):
        in_interval = f"loaded_at >= timestamp_micros({start}) AND loaded_at < timestamp_micros({end})"
        yield f"{start}_to_{end}", results.filter(in_interval)


def upsert_results(tables: TableStore, load: DataFrame) -> dict[TableSpec, DataFrame]:
    """Return a load's new and updated results, plus delete markers for the rows they replace."""
    existing = tables.read(RESULTS, matching=load.select("result_id"))
    versions = select_columns(load, "result_id", new=_VERSION_STRUCT).unionByName(
        select_columns(existing, "result_id", old=_VERSION_STRUCT),
        allowMissingColumns=True,
    )
    versions = with_columns(versions, block=_ID_BLOCK)
    # Skip the repartition on skew, so heavily duplicated results are reduced map-side first.
    if find_skewed_groups(select_columns(load, block=_ID_BLOCK), ["block"]) is None:
        versions = versions.repartition("block")
    latest_versions = aggregate_by(
        versions, ["block", "result_id"], new="max(new)", old="max(old)"
    )
    change_specs = (
        {"version": "new", "is_removed": "false"},
        {"version": "old", "is_removed": "true"},
    )
    exploded = explode_rows(
        latest_versions.filter("old IS NULL OR new > old"), ["result_id"], change_specs
    )
    changes = exploded.dropna(subset="version").select(
        "result_id", "version.*", "is_removed"
    )
    return {RESULTS: materialize(changes)}


def refresh_days(tables: TableStore, load: DataFrame) -> dict[TableSpec, DataFrame]:
    """Return a load's changes to the results and to the index of each affected station-day."""
    changes = upsert_results(tables, load)[RESULTS]
    existing = tables.read(
        RESULTS_BY_DAY, matching=changes.select(*SITE_DAY_KEYS).distinct()
    )
    unchanged = existing.join(changes.filter("is_removed"), "result_id", "anti")
    current = unchanged.unionByName(changes.filter("NOT is_removed").drop("is_removed"))
    daily_index = daily_site_index(
        portal.index_measurements(current), find_skewed_site_days(current)
    )
    index_upserts = with_columns(daily_index, is_removed="false")
    # A station-day that loses a result is deleted unless it also has a recomputed row.
    index_deletes = (
        changes.filter("is_removed")
        .select(*SITE_DAY_KEYS, "is_removed")
        .dropna()
        .distinct()
    )
    index_changes = index_upserts.unionByName(index_deletes, allowMissingColumns=True)
    return {RESULTS: changes, RESULTS_BY_DAY: changes, DAILY_INDEX: index_changes}
