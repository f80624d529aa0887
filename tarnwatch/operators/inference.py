"""Prepare samples for model inference."""

from pyspark.sql import DataFrame

from tarnwatch.functions import ranges
from tarnwatch.functions.features import scoring_feature_exprs
from tarnwatch.functions.values import all_matching_labels
from tarnwatch.operators.columns import with_columns, with_columns_no_inline


def is_scorable() -> str:
    """Build a SQL predicate: ``sample_year`` is set and parameters are in the inference ranges."""
    return f"(sample_year IS NOT NULL AND {ranges.INFERENCE_RANGES.passes()})"


def with_features(samples: DataFrame, year_expr: str) -> DataFrame:
    """Add the core features, using ``year_expr`` as the sample year."""
    return with_columns_no_inline(
        with_columns(samples, sample_year=year_expr), **scoring_feature_exprs()
    )


def filter_scorable_samples(
    samples: DataFrame, year_expr: str = "year(sample_date)"
) -> DataFrame:
    """Return the samples that can be scored, with their core features."""
    return with_features(samples, year_expr).filter(is_scorable())


def rejected_samples(
    samples: DataFrame, year_expr: str = "year(sample_date)"
) -> DataFrame:
    """Return the samples that cannot be scored, with all their rejection ``reasons``."""
    rejection_rules = {
        "no_date": "sample_year IS NULL",
        **{
            f"{n}_out_of_range": ranges.INFERENCE_RANGES.is_outside(n)
            for n in ranges.INFERENCE_RANGES.limits
        },
    }
    rejected_df = with_columns(samples, sample_year=year_expr).filter(
        f"NOT {is_scorable()}"
    )
    return with_columns(rejected_df, reasons=all_matching_labels(rejection_rules))
