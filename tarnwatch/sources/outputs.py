"""Versioned storage for the tables and reports that jobs write.

Every run writes each output as a new version, ``<folder>/<name>/<UTC time>``. Readers always use
the latest complete version, so a failed run never corrupts an existing table, partial writes are
never visible, and jobs do not need to delete anything.
"""

import logging
import math
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tarnwatch import files
from tarnwatch.errors import InputError
from tarnwatch.runtime import run_concurrently, create_scratch_dir

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is kept.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Outputs:
    """Writer for one run's outputs. Uses a scratch directory if no ``folder`` is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_dir(spark)
        self.started_at = datetime.now(UTC)

    @property
    def models_dir(self) -> str:
        """The directory where this run saves trained models."""
        return f"{self.folder}/models"

    def path(self, name: str) -> str:
        """Return the path of this run's version of an output."""
        return f"{self.folder}/{name}/{self.started_at:%Y%m%d_%H%M%S_%f}"

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        max_records_per_file: int | None = None,
    ) -> DataFrame:
        """Write ``df`` as Parquet, partitioned by ``partition_by``, and return the stored table.

        If set, ``max_records_per_file`` limits the number of rows in each file.
        """
        writer = (
            df.write.option("maxRecordsPerFile", max_records_per_file)
            if max_records_per_file
            else df.write
        )
        writer.parquet(self.path(name), partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def tables(self, **dfs: DataFrame) -> list[DataFrame]:
        """Write several DataFrames concurrently and return the stored tables."""
        writes = (partial(self.table, name, df) for name, df in dfs.items())
        return run_concurrently(self.spark, *writes)

    def csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str = "none",
    ) -> str:
        """Write CSV files with a header and return their directory."""
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.options(**CSV_OPTIONS).csv(self.path(name), compression=compression)
        return self.path(name)

    def text(self, name: str, df: DataFrame) -> None:
        """Write a single string column as text files."""
        df.write.text(self.path(name))

    def report(self, name: str, **sections: Any) -> dict[str, Any]:
        """Write and log a timestamped JSON report, and return its content.

        DataFrame sections are collected to the driver as lists, so they must be known to be small.
        """
        dfs = {
            key: value
            for key, value in sections.items()
            if isinstance(value, DataFrame)
        }
        rows = run_concurrently(self.spark, *(df.collect for df in dfs.values()))
        content = _to_json_compatible(
            {
                "generated_at": self.started_at.isoformat(),
                **sections,
                **dict(zip(dfs, rows)),
            }
        )
        files.write_json(self.spark, f"{self.path(name)}/report.json", content)
        files.write_text(self.spark, f"{self.path(name)}/_SUCCESS", "")
        log.info("%s: %s", name, content)
        return content


def _to_json_compatible(value: Any) -> Any:
    """Recursively convert Rows to dicts, tuples to lists and non-finite floats to ``None``."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {key: _to_json_compatible(entry) for key, entry in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_compatible(entry) for entry in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def _find_latest_complete_version(
    spark: SparkSession, folder: str, name: str
) -> str | None:
    versions = (
        f"{folder}/{name}/{v}"
        for v in reversed(files.list_directory(spark, f"{folder}/{name}"))
    )
    return next(
        (path for path in versions if files.exists(spark, f"{path}/_SUCCESS")), None
    )


def has_output(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether an output has a complete version."""
    return _find_latest_complete_version(spark, folder, name) is not None


def get_latest_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the latest complete version of an output."""
    if path := _find_latest_complete_version(spark, folder, name):
        return path
    raise InputError(f"There is no complete output {name} in {folder}.")


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest complete version of an output table."""
    return spark.read.parquet(get_latest_output_path(spark, folder, name))


def read_report(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read the latest complete version of a report."""
    return files.read_json(
        spark, f"{get_latest_output_path(spark, folder, name)}/report.json"
    )
