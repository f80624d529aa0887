"""All-pairs comparison within buckets of any size, using tiles of bounded size.

Each bucket is split into blocks, and each pair of blocks forms a tile that one task compares as a
matrix. Candidate pairs stay local to the task, and no member or pair is dropped.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.skew import lookup_join, spread

BLOCK_ROWS = 768

_TILE_KEY = ("bucket", "low_block", "high_block")


def find_largest_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Return the ``largest`` group per ``bucket`` and the member count outside it (``n_open``)."""
    group_sizes = aggregate_by(members, ["bucket", group_col], n="count(*)")
    largest_expr = f"max(struct(n, {group_col})).{group_col}"
    return aggregate_by(
        group_sizes, ["bucket"], largest=largest_expr, n_open="sum(n) - max(n)"
    )


def compare_in_tiles(
    members: DataFrame,
    compare_func: Callable[[pa.Table], pa.Table],
    result_ddl: str,
    settled: str = "false",
) -> DataFrame:
    """Split each bucket of ``members`` into tiles and apply ``compare_func`` to each tile.

    ``members`` must have ``bucket`` and ``node`` columns. Tile rows contain all input columns, plus
    their own ``block`` and the tile's ``low_block`` and ``high_block``. Members matching the SQL
    predicate ``settled`` need not be compared with each other, so their blocks are paired only
    with blocks of non-matching members.
    """
    bucket_sizes = aggregate_by(
        members,
        ["bucket"],
        n_open=f"int(ceil(count_if(NOT ({settled})) / {BLOCK_ROWS}))",
        n_settled=f"int(ceil(count_if({settled}) / {BLOCK_ROWS}))",
        n_members="count(*)",
    )
    with_sizes = lookup_join(
        members, bucket_sizes.filter(f"n_members > {BLOCK_ROWS}"), ["bucket"]
    )
    hash_expr = "xxhash64(bucket, node)"
    block_expr = f"IF({settled}, n_open + pmod({hash_expr}, n_settled), pmod({hash_expr}, n_open))"
    with_blocks = with_columns(
        with_sizes,
        block=f"IF(n_members IS NULL, 0, int({block_expr}))",
        n_partners=f"coalesce(IF({settled}, n_open, n_open + n_settled), 1)",
    )
    exploded_df = with_columns(
        with_blocks.filter("n_partners > 0"),
        partner="explode(sequence(0, n_partners - 1))",
    )
    tiled_df = select_columns(
        exploded_df,
        *members.columns,
        "block",
        low_block="least(block, partner)",
        high_block="greatest(block, partner)",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare_func(tile.combine_chunks())

    return (
        spread(tiled_df, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(compare_tile, result_ddl)
    )
