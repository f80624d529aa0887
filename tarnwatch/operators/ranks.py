"""Exact ranks and quantiles for groups that are too large for a single task.

An ordered window sends each whole group to one task. Instead, values are range-partitioned into
buckets of roughly equal size. Each bucket is ranked independently, then offset by the totals of
the preceding buckets. Boundaries are approximate but only affect partitioning: results are exact.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from tarnwatch.functions.values import finite_or_default, literal
from tarnwatch.operators.columns import with_columns, aggregate_by, explode_rows
from tarnwatch.runtime import materialize_with_metrics, get_parallelism

# Target bucket size. The number of buckets is capped at a few per task.
ROWS_PER_BUCKET = 50_000
_BUCKETS_PER_TASK = 8
_MAX_BUCKETS = 16_384

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def materialize_with_boundaries(
    df: DataFrame, value: str, n_buckets: int | None = None
) -> tuple[DataFrame, list[float]]:
    """Materialize ``df`` and compute sorted boundaries for range buckets of roughly equal size.

    By default the bucket count scales with the row count; a single bucket has no boundaries.
    """
    max_buckets = n_buckets or min(
        _BUCKETS_PER_TASK * get_parallelism(df.sparkSession), _MAX_BUCKETS
    )
    probabilities = ", ".join(literal(i / max_buckets) for i in range(1, max_buckets))
    sketch = f"percentile_approx({finite_or_default(f'double({value})')}, array({probabilities}), {4 * max_buckets})"
    materialized_df, metrics = materialize_with_metrics(df, marks=sketch)
    target_buckets = n_buckets or min(
        max_buckets, math.ceil(metrics.n_rows / ROWS_PER_BUCKET)
    )
    indices = range(1, target_buckets) if metrics.marks else ()
    return materialized_df, sorted(
        {metrics.marks[i * max_buckets // target_buckets - 1] + 0.0 for i in indices}
    )


def with_range_bucket(
    df: DataFrame, value: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add the bucket index ``slice``: the number of boundaries at or below a non-null ``value``."""
    if not boundaries:
        return with_columns(df, slice="0")
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_axis", outputCol="slice"
    )
    # Adding zero normalises -0.0 to 0.0, so that equal values share a bucket.
    bucketed = bucketizer.transform(with_columns(df, _axis=f"double({value}) + 0D"))
    return with_columns(bucketed, slice="int(slice)").drop("_axis")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    weights: Sequence[str] = ("n",),
) -> DataFrame:
    """Add the exclusive running sum and the group total of each weight column ``w``.

    The new columns are ``w_before`` and ``w_total``. ``df`` must be unique on ``keys`` plus
    ``order_cols``. These columns must be non-null, and the first order column must be numeric.
    """
    partition_by = ", ".join(keys)
    window_frame = "ROWS UNBOUNDED PRECEDING"

    def with_totals(small_df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        running_window = f"OVER (PARTITION BY {partition_by} ORDER BY {', '.join(sort_cols)} {window_frame})"
        return with_columns(
            small_df,
            **{f"{w}_before": f"sum({w}) {running_window} - {w}" for w in weights},
            **{
                f"{w}_total": f"sum({w}) OVER (PARTITION BY {partition_by})"
                for w in weights
            },
        )

    df, boundaries = materialize_with_boundaries(df, order_cols[0])
    if not boundaries:
        return with_totals(df, order_cols)
    bucketed = with_range_bucket(df, order_cols[0], boundaries)
    bucket_keys = [*keys, "slice"]
    offsets = with_totals(
        aggregate_by(bucketed, bucket_keys, **{w: f"sum({w})" for w in weights}),
        ["slice"],
    )
    bucket_window = f"OVER (PARTITION BY {partition_by}, slice ORDER BY {', '.join(order_cols)} {window_frame})"
    return with_columns(
        bucketed.join(offsets.drop(*weights), bucket_keys),
        **{
            f"{w}_before": f"{w}_before + sum({w}) {bucket_window} - {w}"
            for w in weights
        },
    ).drop("slice")


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value: str, weight: str = "1", **aggregates: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its weighted count ``n``.

    ``n_before`` counts the group's smaller values, ``n_total`` counts all of its values,
    and ``mean_rank`` is the 1-based average rank of the tied rows.
    """
    non_null = df.filter(f"{value} IS NOT NULL")
    value_counts = aggregate_by(
        non_null, [*keys, value], n=f"sum({weight})", **aggregates
    )
    return with_columns(
        running_totals(value_counts, keys, [value]), mean_rank="n_before + (n + 1) / 2"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Return ``n_values`` and the named quantiles for each group, using linear interpolation.

    ``weight`` is a frequency weight: each row counts as that many observations.
    """

    def quantile(probability: float) -> str:
        position = f"{literal(probability)} * (n_total - 1)"
        lower = f"max(IF(n_before <= floor({position}), {value}, NULL))"
        upper = f"max(IF(n_before <= ceil({position}), {value}, NULL))"
        fraction = f"max({position} - floor({position}))"
        return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    quantiles = {
        name: quantile(probability) for name, probability in probabilities.items()
    }
    return aggregate_by(
        cumulative_value_counts(df, keys, value, weight),
        keys,
        n_values="sum(n)",
        **quantiles,
    )


def stack_columns(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: one ``name``/``value`` row per input row and column."""
    return explode_rows(
        df, id_cols, ({"name": literal(c), "value": f"double({c})"} for c in value_cols)
    )
