"""Find rows whose key is shared by multiple owners, using a single range-partitioned sort.

Rows are range-partitioned by key, owner and position together, so a hot key is spread across many
tasks. Each task streams its sorted rows batch by batch and resolves every run of equal keys that is
contained in one batch. The first and last runs of a batch may continue in other batches, so the
rows of their first few owners are flagged ``is_open`` and resolved by a small aggregation.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.skew import fan_out_join
from tarnwatch.runtime import materialize

_FLAG_COLUMNS = ("first_owner", "first_place", "is_open")


def find_repeated_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    owner_cols: Sequence[str],
    position_cols: Sequence[str] = (),
    min_owners: int = 2,
) -> DataFrame:
    """Return the rows whose key has at least ``min_owners`` distinct owners.

    All key, owner and position columns must be integers. ``first_owner`` flags the rows of each
    key's lowest owner, and ``first_place`` flags that owner's rows at the lowest position. Nulls
    compare equal to each other and sort first.
    """
    order_cols = [*key_cols, *owner_cols, *position_cols]
    # Spark radix-sorts a single integer column much faster. Arrow then sorts the few repeated runs.
    spark_sort_cols = key_cols if len(key_cols) == 1 and min_owners > 1 else order_cols

    def flag_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = (
                batch
                if spark_sort_cols is order_cols
                else _sort_and_drop_singletons(batch, key_cols, order_cols)
            )
            is_new_key = _mark_run_starts(batch, key_cols)
            is_new_owner = is_new_key | _mark_run_starts(batch, owner_cols)
            run_ids = np.cumsum(is_new_key) - 1
            owner_rank = _cumulative_count_by_run(is_new_owner, is_new_key, run_ids)
            position_rank = _cumulative_count_by_run(
                is_new_owner | _mark_run_starts(batch, position_cols),
                is_new_key,
                run_ids,
            )
            is_open = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
                owner_rank < min_owners
            )
            flagged_batch = pa.record_batch(
                [*batch.columns, owner_rank == 0, position_rank == 0, is_open],
                names=[*batch.schema.names, *_FLAG_COLUMNS],
            )
            yield flagged_batch.filter(
                is_open | (np.bincount(run_ids, is_new_owner)[run_ids] >= min_owners)
            )

    # Salt with the input partition id so that even identical rows can be split across partitions.
    partitioned_df = with_columns(df, origin="spark_partition_id()").repartitionByRange(
        *order_cols, "origin"
    )
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*spark_sort_cols)
    schema = with_columns(df, **dict.fromkeys(_FLAG_COLUMNS, "boolean(NULL)")).schema
    flagged_df = materialize(sorted_df.mapInArrow(flag_repeats, schema))

    struct_fields = ", ".join(
        [f"struct({', '.join(owner_cols)}) AS owner", *position_cols]
    )
    boundary_df = with_columns(
        flagged_df.filter("is_open"), place=f"struct({struct_fields})"
    )
    key_stats_df = aggregate_by(
        boundary_df,
        key_cols,
        n_owners="count(DISTINCT place.owner)",
        least="min(place)",
    )
    resolved_df = select_columns(
        fan_out_join(
            boundary_df, key_stats_df.filter(f"n_owners >= {min_owners}"), key_cols
        ),
        *df.columns,
        first_owner="place.owner = least.owner",
        first_place="place = least",
    )
    return flagged_df.filter("NOT is_open").drop("is_open").unionByName(resolved_df)


def _sort_and_drop_singletons(
    batch: pa.RecordBatch, key_cols: Sequence[str], order_cols: list[str]
) -> pa.RecordBatch:
    """Sort a batch by ``order_cols``, dropping single-row keys except at the batch boundaries."""
    is_new_key = _mark_run_starts(batch, key_cols)
    is_singleton = is_new_key & np.append(is_new_key[1:], False)
    is_singleton[0] = False
    filtered = batch.filter(~is_singleton)
    sort_keys = (
        array
        for name in order_cols
        for array in (filtered[name].is_valid(), filtered[name].fill_null(0))
    )
    return filtered.take(
        np.lexsort([array.to_numpy(zero_copy_only=False) for array in sort_keys][::-1])
    )


def _mark_run_starts(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any of ``columns``."""
    changed = np.zeros(len(batch), bool)
    changed[0] = True
    for name in columns:
        for array in (batch[name].fill_null(0), batch[name].is_null()):
            values = array.to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
    return changed


def _cumulative_count_by_run(
    flags: np.ndarray, is_run_start: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """Return the running count of flagged rows within each run, excluding the run's first row."""
    counts = np.cumsum(flags)
    return counts - counts[is_run_start][run_ids]
