"""Compute the water quality index for wide-format samples and daily measurement medians."""

from pyspark.sql import DataFrame

from tarnwatch.functions import index
from tarnwatch.functions.values import count_non_null, literal, round_half_up
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
)
from tarnwatch.operators.medians import find_skewed_groups, parameter_medians
from tarnwatch.parameters import PARAMETER_NAMES, PARAMETERS

SITE_DAY_KEYS = ("site_id", "sample_date")
DAILY_INDEX_COLUMNS = {
    "site_id": "string",
    "sample_date": "date",
    "n_measurements": "bigint",
    **dict.fromkeys(PARAMETER_NAMES, "double"),
    "n_params": "int",
    "wqi": "double",
    "wqi_class": "string",
}


def with_index(samples: DataFrame) -> DataFrame:
    """Add ``n_params``, ``wqi``, ``wqi_class`` and ``is_safe`` to rows with finite parameters.

    ``wqi_class`` uses the unrounded mean and ``is_safe`` the rounded one, so 69.996 is classified
    as Fair but still counts as safe.
    """
    wqi = round_half_up("_mean_score", 2)
    return with_columns_no_inline(
        with_columns(samples, _mean_score=index.weighted_mean_score(PARAMETERS)),
        n_params=count_non_null(PARAMETER_NAMES),
        wqi=wqi,
        wqi_class=index.classify_index("_mean_score"),
        is_safe=index.is_safe(wqi),
    ).drop("_mean_score")


def with_score_map(samples: DataFrame) -> DataFrame:
    """Add ``parameter_scores``, a map from each scored parameter to its score."""
    entries = ", ".join(
        f"{literal(name)}, {index.score(name)}" for name in PARAMETER_NAMES
    )
    score_map = f"map_filter(map({entries}), (name, score) -> score IS NOT NULL)"
    return with_columns(samples, parameter_scores=score_map)


def find_skewed_site_days(df: DataFrame) -> DataFrame | None:
    """Find site-days too large for one task. Pass the cheapest table that has all their rows."""
    return find_skewed_groups(df, SITE_DAY_KEYS)


def daily_site_index(
    measurements: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    """Compute the index for every site and day with at least one non-null value.

    ``skewed_keys`` is the result of :func:`find_skewed_site_days`.
    """
    medians = parameter_medians(measurements, SITE_DAY_KEYS, skewed_keys)
    return select_columns(
        with_index(medians.filter("n_measurements > 0")), *DAILY_INDEX_COLUMNS
    )
