"""Feed a table's rows to stateful streaming queries in arrival order.

Watermarks rely on earlier rows being processed first, but a table's files are unordered. Rows added
since the last run are therefore range-partitioned by ``received_at`` into batches in a single
distributed pass, and the batches are released to the queries one at a time. Rows with the same
timestamp share a batch, and no batch greatly exceeds the requested size, however large the backlog.
"""

import math
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tarnwatch import files
from tarnwatch.errors import InputError
from tarnwatch.operators.columns import with_columns, select_columns
from tarnwatch.sources import sensors
from tarnwatch.sources.schemas import SENSOR_READINGS
from tarnwatch.sources.tables import read_table
from tarnwatch.streaming.running import run_streams

BATCH_ROWS = 5_000_000

# Minimum number of batches for the initial backlog, so results appear before it is fully processed.
INITIAL_BATCHES = 3

_ROWS_PER_FILE = 500_000


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accepted sensor readings whose event time is no later than their arrival time."""
    validated = sensors.validate_readings(
        read_table(spark, data_dir, SENSOR_READINGS), "received_at"
    )
    accepted = validated.filter("status = 'accepted' AND measured_at <= received_at")
    columns = ("parameter", "measured_at", "reading", "received_at")
    return select_columns(accepted, *columns, site_id="site_code")


class ArrivalFeed:
    """An arrival-ordered feed of a growing table, stored with the query checkpoints in ``base_dir``.

    ``read_source`` returns a current snapshot of the whole table. Rows must be appended in arrival
    order: a new row is skipped if one with a later ``received_at`` has already been ingested.
    """

    def __init__(
        self, read_source: Callable[[], DataFrame], base_dir: str, batch_rows: int
    ):
        if batch_rows < 1:
            raise InputError("A batch must have room for a row.")
        df = read_source()
        self._spark = df.sparkSession
        self._schema = df.schema
        self._open_rows = read_source
        self._folder = base_dir
        self._batch_rows = batch_rows
        self._sorted = f"{base_dir}/_sorted"
        self._released = f"{base_dir}/arrivals"
        files.ensure_directory(self._spark, self._released)

    def stream(self) -> DataFrame:
        """Return the released batches as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._released, recursiveFileLookup=True)

    def taken(self) -> DataFrame:
        """Return all rows released to the queries so far."""
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self._released, recursiveFileLookup=True)

    def run(
        self, writers: Mapping[str, DataStreamWriter], poll_seconds: int | None
    ) -> None:
        """Finish any interrupted run, then process new rows, repeating if ``poll_seconds`` is set.

        A batch is released only after the previous one is processed, and while no query is running.
        """
        sort_passes = self._sortings()
        if sort_passes:
            run_streams(writers, self._folder, None)
            self._release(sort_passes[-1], writers)
        while True:
            if sort_pass := self._sort_new_rows(sort_passes):
                sort_passes.append(sort_pass)
                self._release(sort_pass, writers)
            if not poll_seconds:
                return
            time.sleep(poll_seconds)

    def _sortings(self) -> list[str]:
        """List completed sort passes, oldest first, named ``<number>_<max timestamp>_<attempt>``."""
        names = files.list_directory(self._spark, self._sorted)
        return [
            n
            for n in names
            if files.exists(self._spark, f"{self._sorted}/{n}/_SUCCESS")
        ]

    def _sort_new_rows(self, previous_passes: list[str]) -> str | None:
        rows = self._open_rows()
        if previous_passes:
            high_water_mark = f"timestamp_micros({previous_passes[-1].split('_')[1]}L)"
            boundary_rows = [
                df.filter(f"received_at = {high_water_mark}")
                for df in (rows, self.taken())
            ]
            rows = rows.filter(f"received_at > {high_water_mark}").union(
                DataFrame.exceptAll(*boundary_rows)
            )
        n_rows, max_received_micros = rows.selectExpr(
            "count(*)", "unix_micros(max(received_at))"
        ).first()
        if not n_rows:
            return None
        n_batches = max(
            math.ceil(n_rows / self._batch_rows),
            1 if previous_passes else INITIAL_BATCHES,
        )
        files_per_batch = math.ceil(n_rows / n_batches / _ROWS_PER_FILE)
        partitioned = rows.repartitionByRange(
            n_batches * files_per_batch, "received_at"
        )
        batched = with_columns(
            partitioned,
            batch=f"format_string('%09d', spark_partition_id() DIV {files_per_batch})",
        )
        sort_pass = (
            f"{len(previous_passes):09d}_{max_received_micros}_{uuid.uuid4().hex[:12]}"
        )
        batched.write.parquet(f"{self._sorted}/{sort_pass}", partitionBy="batch")
        return sort_pass

    def _release(self, sort_pass: str, writers: Mapping[str, DataStreamWriter]) -> None:
        for name in files.list_directory(self._spark, f"{self._sorted}/{sort_pass}"):
            if name.startswith("batch="):
                target = f"{self._released}/{sort_pass.split('_')[0]}-{name.removeprefix('batch=')}"
                files.move(self._spark, f"{self._sorted}/{sort_pass}/{name}", target)
                run_streams(writers, self._folder, None)
