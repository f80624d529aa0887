"""Build labelled daily samples from the measurements near each ZIP code."""

from pyspark.sql import DataFrame

from tarnwatch.functions.values import case_when, literal, recode
from tarnwatch.operators import medians
from tarnwatch.operators.columns import select_columns, aggregate_by
from tarnwatch.operators.indexing import with_index
from tarnwatch.operators.network import DAY_BOUNDS, SITE, Network
from tarnwatch.operators.search import SOURCES
from tarnwatch.operators.skew import materialize_with_join_hint
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.runtime import materialize_with_metrics

# Calendar aggregate: a bitmask of the parameters that have a non-null value on a given day.
_PARAMETER_BIT = recode(
    "parameter", {name: 1 << bit for bit, name in enumerate(PARAMETER_NAMES)}
)
PARAMETER_BITMASK = f"bit_or(IF(measured_value IS NULL, 0, {_PARAMETER_BIT}))"

_ATTEMPT_KEYS = ["zip_code", "step"]
_ATTEMPT_SOURCE_KEYS = [*_ATTEMPT_KEYS, "data_source"]


def select_daily_samples(
    network: Network, attempts: DataFrame, min_parameters: int
) -> DataFrame:
    """Return the daily samples from each ``zip_code``'s first search attempt that yields any.

    A sample is a day with at least ``min_parameters`` parameters across the matched sites.
    ``attempts`` holds the materialized sequence of fallback searches. The calendars must include
    :data:`PARAMETER_BITMASK` as ``valued``, so attempts can be selected before reading measurements.
    """
    matches = network.finds(attempts, *_ATTEMPT_KEYS)
    selected_attempts, stats = materialize_with_metrics(
        attempts.join(
            _first_successful_attempt(matches, min_parameters), _ATTEMPT_KEYS
        ),
        busiest_day="coalesce(max(busiest_day), 0)",
        **DAY_BOUNDS,
    )
    skewed_keys = None
    if stats.busiest_day > medians.CROWDED_ROWS:
        skewed_keys = medians.filter_oversized_keys(
            select_columns(selected_attempts, "zip_code", n_rows="busiest_day")
        )
    hinted_attempts = materialize_with_join_hint(selected_attempts)
    selected_matches = matches.join(hinted_attempts, _ATTEMPT_SOURCE_KEYS, "left_semi")
    site_links = select_columns(
        selected_matches, "zip_code", *SITE, "first_date", "last_date"
    ).distinct()
    measurements = network.gather(
        site_links, "zip_code", stats.first_day, stats.last_day
    )
    daily_index = with_index(
        medians.parameter_medians(
            measurements, ["zip_code", "sample_date"], skewed_keys
        )
    )
    samples = daily_index.filter(f"n_params >= {min_parameters}")
    return samples.withColumnRenamed("first_site_id", "site_id").join(
        hinted_attempts, "zip_code"
    )


def _first_successful_attempt(matches: DataFrame, min_parameters: int) -> DataFrame:
    daily_counts = aggregate_by(
        matches.selectExpr(*_ATTEMPT_SOURCE_KEYS, "inline(days)"),
        [*_ATTEMPT_SOURCE_KEYS, "sample_date"],
        n="sum(n)",
        is_sample=f"bit_count(bit_or(valued)) >= {min_parameters}",
    )

    def build_source_branch(source: str) -> tuple[str, str]:
        """Build a CASE branch. A source with measurements blocks fallback, even without samples."""
        has_sample = f"bool_or(IF(data_source = {literal(source)}, is_sample, NULL))"
        return f"{has_sample} IS NOT NULL", f"IF({has_sample}, {literal(source)}, NULL)"

    attempts = aggregate_by(
        daily_counts,
        _ATTEMPT_KEYS,
        data_source=case_when(map(build_source_branch, SOURCES)),
        n="max(n)",
    )
    return aggregate_by(
        attempts.filter("data_source IS NOT NULL"),
        ["zip_code"],
        step="min(step)",
        data_source="min_by(data_source, step)",
        busiest_day="min_by(n, step)",
    )
