"""Partitioned Parquet tables maintained by incremental, copy-on-write loads.

Each load writes the affected partitions to its own directory, then commits with a single marker
file that maps each partition to the load holding its current version. An interrupted load has no
marker, so it is invisible to readers and can safely be retried. Tables that share the markers are
committed together atomically. Only one writer may run at a time.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tarnwatch import files
from tarnwatch.operators import skew
from tarnwatch.operators.columns import with_columns
from tarnwatch.runtime import run_concurrently, materialize, materialize_with_metrics
from tarnwatch.sources.schemas import to_ddl

# To avoid small files, rebalance new rows by partition if files would average fewer rows than this.
MIN_FILE_ROWS = 10_000

_NULL_DATE_PARTITION = -(2**31) + 1


def date_partition_expr(n_days: int) -> str:
    """Return a ``part`` expression that partitions ``sample_date`` into ranges of ``n_days``."""
    return f"coalesce(int(floor(unix_date(sample_date) / {n_days})), {_NULL_DATE_PARTITION})"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and key. A table without a key is append-only.

    ``part`` is the partition expression and must yield a non-null, low-cardinality integer.
    If ``takes_differences`` is set, loads must be materialized and delete every row they replace.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    part: str
    takes_differences: bool = False


class TableStore:
    """The incrementally loaded tables in one directory and their shared commit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Commit markers are named <sequence number>-<attempt>.<load name>.
        markers = files.list_directory(spark, f"{folder}/_loads")
        self._attempts = dict(marker.split(".", 1)[::-1] for marker in markers)
        self._sources = (
            files.read_json(spark, f"{folder}/_loads/{markers[-1]}") if markers else {}
        )

    @property
    def applied(self) -> list[str]:
        """The names of the committed loads, oldest first."""
        return list(self._attempts)

    def read(self, table: TableSpec, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered by a semi join with ``matching``.

        For partition pruning, ``matching`` must contain ``part`` or the columns it is derived from.
        """
        df = self._partitioned(table)
        if matching is not None and self._attempts:
            partition_expr = "part" if "part" in matching.columns else table.part
            matching, metrics = materialize_with_metrics(
                matching, parts=f"collect_set({partition_expr})"
            )
            df = df.filter(col("part").isin(metrics.parts))
            df = df.join(
                _prepare_join_keys(matching, metrics.n_rows, df),
                matching.columns,
                "semi",
            )
        return df.select(*table.columns)

    def apply(
        self, name: str, build_changes: Callable[[], Mapping[TableSpec, DataFrame]]
    ) -> None:
        """Apply a load idempotently, skipping it if ``name`` is already committed.

        ``build_changes`` returns the new rows for every table in the store. Rows are upserted by
        key within their partition; a row with ``is_removed`` set only deletes the existing row.
        """
        if name in self._attempts:
            return
        attempt = f"{len(self._attempts) + 1:09d}-{uuid.uuid4().hex[:12]}"
        changes = build_changes()
        writes = (partial(self._write, *change, attempt) for change in changes.items())
        manifest = dict(
            zip(
                (table.name for table in changes), run_concurrently(self.spark, *writes)
            )
        )

        staging_path = f"{self.folder}/_drafts/{attempt}"
        files.write_json(self.spark, staging_path, manifest)
        files.ensure_directory(self.spark, f"{self.folder}/_loads")
        files.move(self.spark, staging_path, f"{self.folder}/_loads/{attempt}.{name}")
        self._attempts[name], self._sources = attempt, manifest

    def _partitioned(self, table: TableSpec) -> DataFrame:
        """Read the current rows, including the partition columns ``load`` and ``part``."""
        root = f"{self.folder}/{table.name}"
        manifest = self._sources.get(table.name, {})
        schema = to_ddl({**table.columns, "load": "string", "part": "int"})
        attempts = sorted(set((manifest if table.key else self._attempts).values()))
        if not attempts:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (f"{root}/load={attempt}" for attempt in attempts)
        df = self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
        if not table.key:
            return df
        active_partitions = ", ".join(
            f"'{attempt}/{part}'" for part, attempt in manifest.items()
        )
        return df.filter(f"concat_ws('/', load, part) IN ({active_partitions})")

    def _write(self, table: TableSpec, df: DataFrame, attempt: str) -> dict[str, str]:
        """Write a load's partitions and return the partition-to-load mapping for a keyed table."""

        def with_partition_column(input_df: DataFrame) -> DataFrame:
            return with_columns(input_df.select(*table.columns), part=table.part)

        affected_partitions, output_df = [], with_partition_column(df).hint(
            "rebalance", "part"
        )
        if table.key:
            df = (
                df
                if "is_removed" in df.columns
                else with_columns(df, is_removed="false")
            )
            changes_df = df if table.takes_differences else materialize(df)
            delete_condition = "is_removed" if table.takes_differences else "true"
            affected_partitions, n_rows, n_keys = changes_df.selectExpr(
                f"collect_set({table.part})",
                "count(*)",
                f"count_if({delete_condition})",
            ).first()
            existing_df = self._partitioned(table).filter(
                col("part").isin(affected_partitions)
            )
            keys_df = _prepare_join_keys(
                changes_df.filter(delete_condition).select(*table.key),
                n_keys,
                existing_df,
            )
            upserts_df = with_partition_column(changes_df.filter("NOT is_removed"))
            if (
                n_rows
                < MIN_FILE_ROWS
                * len(affected_partitions)
                * changes_df.rdd.getNumPartitions()
            ):
                upserts_df = upserts_df.hint("rebalance", "part")
            # Unchanged rows are already partitioned, so they are rewritten without a rebalance.
            output_df = with_partition_column(
                existing_df.join(keys_df, list(table.key), "anti")
            ).union(upserts_df)
        output_df.write.parquet(
            f"{self.folder}/{table.name}/load={attempt}", partitionBy="part"
        )
        return self._sources.get(table.name, {}) | {
            str(part): attempt for part in affected_partitions
        }


def _prepare_join_keys(
    keys_df: DataFrame, n_keys: int, existing_df: DataFrame
) -> DataFrame:
    """Prepare keys for a join that avoids shuffling ``existing_df`` where possible.

    Most keys in a large load are new, so a semi join on just the key columns leaves only a few.
    """
    if n_keys <= skew.BROADCAST_ROWS:
        return broadcast(keys_df)
    existing_keys_df = existing_df.select(*keys_df.columns).distinct()
    return skew.materialize_with_join_hint(
        existing_keys_df.join(keys_df.distinct(), keys_df.columns, "semi")
    )
