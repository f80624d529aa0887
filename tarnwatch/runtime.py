"""Spark session utilities: shared scratch space, checkpointing and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import SimpleNamespace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tarnwatch import files
from tarnwatch.errors import JobError

MAX_CONCURRENT_ACTIONS = 12

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _is_single_machine(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for work that should use every core.

    A cluster may still be adding executors, so the shuffle partition count is also considered. In
    local mode, more than a few tasks per core would only add overhead.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        cores,
        (
            min(shuffle_partitions, 2 * cores)
            if _is_single_machine(spark)
            else shuffle_partitions
        ),
    )


def _generate_unique_name() -> str:
    return f"tarnwatch-{uuid.uuid4().hex}"


def _create_temp_dir(spark: SparkSession, parent: str) -> str:
    return files.create_temp_directory(spark, parent, _generate_unique_name())


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a folder under
    ``spark.local.dir``, which is removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not _is_single_machine(spark):
            raise JobError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        local_dirs = spark.conf.get("spark.local.dir", None) or tempfile.gettempdir()
        shared_dir = _create_temp_dir(spark, local_dirs.split(",")[0])
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory on shared storage that lasts until the application ends."""
    return _create_temp_dir(spark, get_shared_dir(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, SimpleNamespace]:
    """Like :func:`materialize`, but also return ``n_rows`` and the requested aggregates."""
    materialized_df = materialize(frame)
    # An Observation would wait for a listener event, and a busy cluster may drop those.
    exprs = (
        f"{sql} AS {name}" for name, sql in {"n_rows": "count(*)", **aggregates}.items()
    )
    [metrics] = materialized_df.selectExpr(*exprs).collect()
    return materialized_df, SimpleNamespace(**metrics.asDict())


@contextmanager
def passing_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a large intermediate result as temporary Parquet files in the shared directory.

    The files are deleted when the block exits, so materialize any derived results before then.
    """
    spark = frame.sparkSession
    with files.passing_folder(
        spark, get_shared_dir(spark), _generate_unique_name()
    ) as temp_dir:
        frame.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action for DataFrames built in the block.

    Otherwise the files remain until garbage collection and accumulate on disk across loop
    iterations. The session's previous setting is restored on exit.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, where fitted models are assembled."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total storage memory for caching across the driver and running executors."""
    sizes = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().iterator()
    total = 0
    while sizes.hasNext():
        total += sizes.next()._1()
    return total


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    limit: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
