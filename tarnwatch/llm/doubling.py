"""Rank the suffixes of symbol sequences by prefix doubling, using Spark's distributed sort.

Suffixes are initially ranked by their first symbol. Each step pairs a suffix's rank with the rank
one offset ahead, sorts the pairs and reranks them, doubling the compared prefix length and the
offset (Manber and Myers, 1993). A suffix is discarded once its rank is unique (Dementiev,
Kärkkäinen, Mehnert and Sanders, 2008) or its compared prefix reaches the requested length.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarnwatch.llm.arrays import to_list_array
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.skew import fan_out_join
from tarnwatch.sources.outputs import Outputs

# Target number of rows per sort partition.
SORT_ROWS = 250_000


def doubled_ranks(symbols: DataFrame, n_symbols: int, min_bytes: int) -> DataFrame:
    """Return the non-unique suffix ranks from every doubling step.

    ``symbols`` has about ``n_symbols`` rows of ``sequence``, ``place`` (the position in it) and
    ``symbol`` (a byte string). Each output row means that the ``2 ** level`` symbols starting at a
    position, ``n_bytes`` in total, also occur elsewhere. Within a level, equal prefixes share a
    ``rank`` and ranks follow sort order. No repeated prefix shorter than ``min_bytes`` is omitted.
    """
    sized_df = with_columns(symbols, n_bytes="length(symbol)")
    levels = [rank_duplicate_keys(sized_df, ["symbol"], n_symbols)]
    while n_rows := levels[-1].filter(f"n_bytes < {min_bytes}").count():
        pairs = _pair_prefix_ranks(levels[-1], 2 ** (len(levels) - 1), min_bytes)
        levels.append(rank_duplicate_keys(pairs, ["first_half", "second_half"], n_rows))
    level_dfs = (
        with_columns(ranks, level=str(level)) for level, ranks in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, level_dfs)


def _pair_prefix_ranks(ranks: DataFrame, offset: int, min_bytes: int) -> DataFrame:
    """Pair each prefix under ``min_bytes`` with its successor, or drop it if that was discarded."""
    window_spec = f"OVER (PARTITION BY sequence, place % {offset} ORDER BY place)"
    with_next_df = with_columns(
        ranks.repartition("sequence"), next=f"lead(struct(*)) {window_spec}"
    )
    return select_columns(
        with_next_df.filter(f"n_bytes < {min_bytes} AND next.place = place + {offset}"),
        "sequence",
        "place",
        n_bytes="n_bytes + next.n_bytes",
        first_half="rank",
        second_half="next.rank",
    )


def rank_duplicate_keys(df: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Keep rows whose non-null ``key`` is duplicated, replacing the key with an ascending ``rank``.

    The input, about ``n_rows`` rows, is range-partitioned on all columns to spread a hot key over
    many tasks. Each run of equal keys is packed into one row and ranked by the position of its
    first member. The first and last runs of a batch may continue in other batches, so their ranks
    are resolved by an aggregation.
    """
    value_cols = [name for name in df.columns if name not in key]

    def rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in key
            )
            is_new_run = reduce(pc.or_, key_changes).to_numpy(zero_copy_only=False)
            offsets = np.flatnonzero(np.concatenate([[True], is_new_run, [True]]))
            first_rows = batch.take(offsets[:-1])
            is_boundary_run = (offsets[:-1] == 0) | (offsets[1:] == len(batch))
            boundary_keys = (
                pc.if_else(is_boundary_run, first_rows[name], None) for name in key
            )
            members = to_list_array(offsets, batch.select(value_cols).to_struct_array())
            runs = pa.record_batch(
                [*boundary_keys, first_rows["rank"], members], names=schema.names
            )
            yield runs.filter(is_boundary_run | (np.diff(offsets) > 1))

    partitioned_df = df.repartitionByRange(
        max(math.ceil(n_rows / SORT_ROWS), 1), *key, *value_cols
    )
    sorted_df = with_columns(
        partitioned_df.sortWithinPartitions(*key), rank="monotonically_increasing_id()"
    )
    packed_df = select_columns(
        sorted_df, *key, "rank", members=f"array(struct({', '.join(value_cols)}))"
    )
    schema = packed_df.schema.toNullable()
    runs_df = Outputs(df.sparkSession).table(
        "ranks", sorted_df.mapInArrow(rank_runs, schema)
    )

    boundary_df = runs_df.filter(f"{key[0]} IS NOT NULL")
    boundary_ranks = aggregate_by(
        boundary_df, key, rank="IF(sum(size(members)) > 1, min(rank), NULL)"
    ).dropna()
    resolved_df = fan_out_join(boundary_df.drop("rank"), boundary_ranks, key)
    duplicates_df = runs_df.filter(f"{key[0]} IS NULL").unionByName(resolved_df)
    return duplicates_df.selectExpr("inline(members)", "rank")
