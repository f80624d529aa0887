"""Run streaming queries and apply their micro-batches exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tarnwatch import files
from tarnwatch.sources.loads import TableSpec, TableStore

_STATUS_POLL_SECONDS = 1


def run_streams(
    writers: Mapping[str, DataStreamWriter], base_dir: str, poll_seconds: int | None
) -> None:
    """Run named streaming queries with checkpoints under ``base_dir``; stop all if one fails.

    If ``poll_seconds`` is set, keep polling for files. Otherwise, process available data and stop.
    """
    trigger = {"availableNow": True}
    if poll_seconds:
        trigger = {"processingTime": f"{poll_seconds} seconds"}
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{base_dir}/_progress/{name}"
            )
            active_queries.append(checkpointed_writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_STATUS_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to the Parquet table at ``path``."""
    return stream.writeStream.format("parquet").option("path", path)


def read_appended_rows(stream: DataFrame, path: str) -> DataFrame:
    """Read the rows appended so far by a writer from :func:`build_append_writer`."""
    spark = stream.sparkSession
    if not files.exists(spark, path):
        return spark.createDataFrame([], stream.schema).limit(0)
    return spark.read.schema(stream.schema).parquet(path)


def build_load_writer(
    stream: DataFrame,
    tables: TableStore,
    compute_changes: Callable[[DataFrame], Mapping[TableSpec, DataFrame]],
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch as one load, skipping replays of applied ones."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if f"batch-{batch_id}" in tables.applied:
            # A replayed batch must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()
        tables.apply(f"batch-{batch_id}", lambda: compute_changes(batch))

    return stream.writeStream.foreachBatch(apply_batch)


def apply_batches(
    stream: DataFrame,
    tables: TableStore,
    compute_changes: Callable[[DataFrame], Mapping[TableSpec, DataFrame]],
    poll_seconds: int | None,
) -> None:
    """Run a streaming query that applies its micro-batches using :func:`build_load_writer`."""
    run_streams(
        {"batches": build_load_writer(stream, tables, compute_changes)},
        tables.folder,
        poll_seconds,
    )
