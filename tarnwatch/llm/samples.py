"""Deterministic, bounded-size samples for model fitting."""

from pyspark.sql import DataFrame

from tarnwatch.functions.values import literal


def bottom_k_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` distinct rows with the lowest ``draw``, a 64-bit hash.

    Rows that are almost certainly outside the sample are filtered out first. Otherwise every
    partition would send its own lowest rows to a single task.
    """
    [n_distinct] = df.selectExpr("approx_count_distinct(draw)").first()
    fraction = (2 * limit + 100) / max(n_distinct, 1)
    candidates_df = df.filter(f"draw / pow(2, 64) + 0.5D <= {literal(fraction)}")
    return candidates_df.distinct().orderBy("draw").limit(limit)
