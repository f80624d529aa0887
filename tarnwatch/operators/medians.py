"""Exact per-group medians of the six parameters, with handling for skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnwatch.functions.values import sorted_array_median
from tarnwatch.operators.columns import with_columns, aggregate_by
from tarnwatch.operators.ranks import exact_quantiles
from tarnwatch.operators.skew import estimate_group_sizes, broadcast_if_small
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.runtime import materialize_with_metrics

# Groups with more measurements than this are treated as skewed and split across tasks.
CROWDED_ROWS = 200_000

_SITE_WITH_VALUE = "IF(measured_value IS NULL, NULL, site_id)"
_COUNT_AGGREGATES = {
    "n_measurements": "count(measured_value)",
    "first_site_id": "min(site_id)",
}


def filter_oversized_keys(group_sizes: DataFrame) -> DataFrame | None:
    """Return keys with ``n_rows`` over the limit, broadcast if small, or ``None`` if there are none."""
    skewed_keys, stats = materialize_with_metrics(
        group_sizes.filter(f"n_rows > {CROWDED_ROWS}").drop("n_rows")
    )
    return broadcast_if_small(skewed_keys, stats.n_rows) if stats.n_rows else None


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find skewed groups with :func:`filter_oversized_keys`, scanning only the key columns."""
    return filter_oversized_keys(estimate_group_sizes(df, keys, CROWDED_ROWS))


def parameter_medians(
    measurements: DataFrame, keys: Sequence[str], skewed_keys: DataFrame | None
) -> DataFrame:
    """Return one row per group with a median column for each parameter.

    ``n_measurements`` counts non-null values and ``n_sites`` their distinct sites.
    ``first_site_id`` is the minimum site id, including sites with only null values.

    ``skewed_keys`` has some or all of the ``keys`` columns, which must be non-null. Matching groups
    are range-partitioned and ranked across multiple tasks. All other groups are known to be small,
    so their values are collected into arrays before a single shuffle.
    """
    if skewed_keys is None:
        return _array_based_medians(measurements, keys)
    non_skewed_df = measurements.join(skewed_keys, skewed_keys.columns, "left_anti")
    skewed_df = measurements.join(skewed_keys, skewed_keys.columns, "left_semi")
    return _array_based_medians(non_skewed_df, keys).unionByName(
        _range_partitioned_medians(skewed_df, keys)
    )


def _array_based_medians(measurements: DataFrame, keys: Sequence[str]) -> DataFrame:
    array_exprs = {
        name: f"sort_array(collect_list(IF(parameter = '{name}', measured_value, NULL)))"
        for name in PARAMETER_NAMES
    }
    median_exprs = {name: sorted_array_median(name) for name in PARAMETER_NAMES}
    n_sites = f"bigint(size(collect_set({_SITE_WITH_VALUE})))"
    return with_columns(
        aggregate_by(
            measurements, keys, **_COUNT_AGGREGATES, n_sites=n_sites, **array_exprs
        ),
        **median_exprs,
    )


def _range_partitioned_medians(
    measurements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    long_df = exact_quantiles(
        measurements, [*keys, "parameter"], "measured_value", {"median": 0.5}
    )
    counts = aggregate_by(
        measurements,
        keys,
        **_COUNT_AGGREGATES,
        n_sites=f"count(DISTINCT {_SITE_WITH_VALUE})",
    )
    return counts.join(pivot_medians(long_df, keys), list(keys), "left")


def pivot_medians(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot long-format ``parameter`` and ``median`` rows into one column per parameter."""
    pivot_exprs = {
        name: f"max(IF(parameter = '{name}', median, NULL))" for name in PARAMETER_NAMES
    }
    return aggregate_by(long_df, keys, **pivot_exprs)
