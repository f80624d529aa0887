"""Skew-tolerant joins and size checks for data with hot keys.

Size estimates only affect how work is distributed. Results are always exact and complete.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tarnwatch.operators.columns import select_columns, aggregate_by
from tarnwatch.runtime import materialize, materialize_with_metrics, get_parallelism

# Maximum row count and size in bytes of a broadcast table.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 * 2**20

# Hot keys are salted into buckets of about this many rows on each side of the join.
TILE_ROWS = 5_000
MAX_SALTED_KEYS = 100_000

# Expected number of sampled rows for a group exactly at the size threshold.
_SAMPLES_PER_GROUP = 100


def ensure_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *keys)
        if frame.rdd.getNumPartitions() < cores
        else frame
    )


def spread(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all cores, by ``keys`` if given, ahead of expensive work or a fan-out.

    Otherwise, adaptive query execution coalesces partitions based on their input size.
    """
    return frame.repartition(get_parallelism(frame.sparkSession), *keys)


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row bound ``n_rows`` is within the limit."""
    return broadcast(frame) if n_rows <= BROADCAST_ROWS else frame


def materialize_with_join_hint(frame: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast or sort-merge hint based on its size."""
    materialized, is_small = materialize_and_check_size(frame)
    return broadcast(materialized) if is_small else materialized.hint("merge")


def materialize_and_check_size(frame: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized frame and whether it is within the broadcast row and byte limits."""
    row_bytes = " + ".join(
        _estimate_bytes(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    materialized, size = materialize_with_metrics(
        frame, n_bytes=f"coalesce(sum({row_bytes}), 0)"
    )
    return (
        materialized,
        size.n_rows <= BROADCAST_ROWS and size.n_bytes <= BROADCAST_BYTES,
    )


def _estimate_bytes(value: str, kind: DataType) -> str:
    """Build a SQL expression for the approximate size in bytes of a value in a Spark row."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            ["16L", *(_estimate_bytes(f"{value}.`{f.name}`", f.dataType) for f in kind)]
        )
    if isinstance(kind, ArrayType):
        element_bytes = f"aggregate({value}, 0L, (n, item) -> n + {_estimate_bytes('item', kind.elementType)})"
        return f"24L + coalesce({element_bytes}, 0)"
    return "8L"


def estimate_group_sizes(
    frame: DataFrame, keys: Sequence[str], around: int
) -> DataFrame:
    """Estimate ``n_rows`` per group from a sample sized to detect groups of ``around`` rows."""
    fraction = min(1.0, _SAMPLES_PER_GROUP / around)
    return aggregate_by(
        frame.select(*keys).sample(fraction, seed=0),
        keys,
        n_rows=f"count(*) / {fraction}D",
    )


def fan_out_join(
    facts: DataFrame,
    links: DataFrame,
    keys: Sequence[str],
    repartition_by: str | None = None,
) -> DataFrame:
    """Inner join on keys that may be heavily skewed on either or both sides.

    ``links`` is materialized to check its size. If it is large, both sides are shuffled and hot
    keys are salted to balance input and output rows across tasks. Detecting hot keys takes an
    extra sampling pass over ``facts``.

    If ``links`` is small, it is broadcast and ``facts`` is not shuffled. If the facts with the
    highest fan-out are concentrated in a few files, pass a ``repartition_by`` column: each file's
    matching facts are then redistributed across all tasks by that column before the join.
    """
    keys = list(keys)
    links, is_small = materialize_and_check_size(links)
    if is_small:
        if repartition_by:
            matched_facts = facts.join(broadcast(links), keys, "left_semi")
            facts = spread(matched_facts, repartition_by, spark_partition_id())
        return facts.join(broadcast(links), keys)
    return _salted_join(facts, links, keys, "inner")


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join possibly skewed ``facts`` to a ``lookup`` table with one row per key.

    The table is materialized, then broadcast if small or else passed to :func:`shuffle_lookup_join`.
    """
    lookup, is_small = materialize_and_check_size(lookup)
    if is_small:
        return facts.join(broadcast(lookup), list(keys), "left")
    return shuffle_lookup_join(facts, lookup, keys)


def shuffle_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_part: str | None = None,
) -> DataFrame:
    """Left join to a materialized ``lookup`` (one row per key) that is too large to broadcast.

    Hot keys are salted across several tasks. Detecting them takes an extra sampling pass over
    ``facts``. If the join keys are expensive to read, pass a cheap ``key_part`` column: the full
    keys are then sampled only if that column is skewed.
    """
    if key_part and not _has_hot_key(facts, key_part):
        return facts.join(lookup.hint("merge"), list(keys), "left")
    return _salted_join(facts, lookup, keys, "left")


def _has_hot_key(frame: DataFrame, column: str) -> bool:
    return (
        not estimate_group_sizes(frame, [column], TILE_ROWS)
        .filter(f"n_rows > {TILE_ROWS}")
        .isEmpty()
    )


def _salted_join(
    facts: DataFrame, links: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    hot_keys = broadcast(materialize(_find_hot_keys(facts, links, keys)))
    salted_keys = [*keys, "_fact_piece", "_link_piece"]
    left = spread(
        _salt_and_replicate(facts, hot_keys, keys, "_fact", "_link"), *salted_keys
    )
    right = spread(
        _salt_and_replicate(links, hot_keys, keys, "_link", "_fact"), *salted_keys
    )
    return left.join(right.hint("merge"), salted_keys, how).drop(
        "_fact_piece", "_link_piece"
    )


def _find_hot_keys(
    facts: DataFrame, links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the hottest keys with each side's salt bucket count; other keys are not salted."""
    fact_sizes = select_columns(
        estimate_group_sizes(facts, keys, TILE_ROWS), *keys, facts="n_rows", links="0D"
    )
    link_sizes = select_columns(
        estimate_group_sizes(links, keys, TILE_ROWS), *keys, facts="0D", links="n_rows"
    )
    bucket_counts = aggregate_by(
        fact_sizes.unionByName(link_sizes),
        keys,
        _fact_pieces=f"greatest(ceil(sum(facts) / {TILE_ROWS}), 1)",
        _link_pieces=f"greatest(ceil(sum(links) / {TILE_ROWS}), 1)",
    )
    n_bucket_pairs = expr("double(_fact_pieces) * _link_pieces")
    return (
        bucket_counts.filter(n_bucket_pairs > 1)
        .orderBy(n_bucket_pairs.desc())
        .limit(MAX_SALTED_KEYS)
    )


def _salt_and_replicate(
    side: DataFrame, hot_keys: DataFrame, keys: Sequence[str], prefix: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it for every bucket of the other side."""
    hashable_columns = (
        name
        for name, dtype in side.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    # The partition ID separates duplicate rows and, unlike a random salt, is stable on retries.
    salt = f"xxhash64({', '.join(['spark_partition_id()', *hashable_columns])})"
    return select_columns(
        side.join(hot_keys, list(keys), "left"),
        *side.columns,
        **{
            f"{prefix}_piece": f"IF({prefix}_pieces > 1, pmod({salt}, {prefix}_pieces), 0)",
            f"{other}_piece": f"explode(sequence(0, coalesce({other}_pieces, 1) - 1))",
        },
    )
