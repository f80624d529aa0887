"""Distinct station counts for arbitrary date ranges, from mergeable daily HyperLogLog sketches.

Distinct counts are not additive across days, but sketches can be merged. They are rolled up into
aligned spans of 1, 2, 4, ... days (dyadic intervals), so any period needs at most two spans of each
length. A sketch is exact at low cardinality; at any cardinality it takes at most 16 KB and has a
standard error of at most 0.8%.
"""

from pyspark.sql import DataFrame

from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.skew import fan_out_join, lookup_join
from tarnwatch.runtime import materialize, materialize_with_metrics

# Base-2 logarithm of the number of registers per sketch.
HLL_PRECISION = 14

_PERIOD_KEYS = ["scope", "start_date", "end_date"]
_SPAN_KEYS = ["scope", "level", "span"]
_MERGE_AGGREGATES = {
    "n_measurements": "sum(n_measurements)",
    "stations": "hll_union_agg(stations)",
}

_GLOBAL_SCOPE = "'everywhere'"
_STATE_SCOPE = "'state ' || state_code"


def daily_summaries(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute ``n_measurements`` and a ``stations`` sketch per ``state_code`` and ``sample_date``.

    Unknown stations and stations without a state are grouped under a null state.
    """
    by_station = aggregate_by(
        measurements, ["site_id", "sample_date"], n="count(measured_value)"
    )
    station_states = stations.select("site_id", "state_code")
    return aggregate_by(
        lookup_join(by_station.filter("n > 0"), station_states, ["site_id"]),
        ["state_code", "sample_date"],
        n_measurements="sum(n)",
        stations=f"hll_sketch_agg(xxhash64(site_id), {HLL_PRECISION})",
    )


def with_period_counts(periods: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_state_measurements``, ``n_state_stations`` and ``n_stations`` from daily summaries.

    Each period has a ``state_code`` (null matches no state) and runs from ``start_date`` to
    ``end_date`` inclusive. Duplicate periods are computed once. ``summaries`` may contain several
    rows per state and day, such as one per delivery.
    """
    periods = materialize(periods)
    scoped = with_columns(
        periods, scope=f"explode(array({_GLOBAL_SCOPE}, {_STATE_SCOPE}))"
    )
    counts = materialize(
        _estimate_period_counts(
            scoped.select(*_PERIOD_KEYS).dropna().distinct(), summaries
        )
    )
    state_counts = select_columns(
        lookup_join(with_columns(periods, scope=_STATE_SCOPE), counts, _PERIOD_KEYS),
        *periods.columns,
        n_state_measurements="coalesce(n_measurements, 0)",
        n_state_stations="coalesce(estimate, 0)",
    )
    global_counts = lookup_join(
        with_columns(state_counts, scope=_GLOBAL_SCOPE), counts, _PERIOD_KEYS
    )
    return select_columns(
        global_counts, *state_counts.columns, n_stations="coalesce(estimate, 0)"
    )


def _estimate_period_counts(periods: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return ``n_measurements`` and the distinct station ``estimate`` for each period with data."""
    global_daily = with_columns(
        aggregate_by(summaries, ["sample_date"], **_MERGE_AGGREGATES),
        scope=_GLOBAL_SCOPE,
    )
    state_daily = select_columns(
        summaries.dropna(subset="state_code"),
        *global_daily.columns[:-1],
        scope=_STATE_SCOPE,
    )
    bound_exprs = {
        name: f"coalesce({name}(unix_date(sample_date)), 0)" for name in ("min", "max")
    }
    daily, date_bounds = materialize_with_metrics(
        global_daily.unionByName(state_daily), **bound_exprs
    )
    n_days = date_bounds.max - date_bounds.min + 1
    levels = f"explode(sequence(0, {n_days.bit_length()}))"

    def day_offset(date_column: str) -> str:
        return f"(unix_date({date_column}) - ({date_bounds.min}))"

    # At each level, keep the first and last fully covered spans unless the next level covers them.
    span_ranges = with_columns(
        with_columns(periods, level=levels),
        first=f"-shiftright(-greatest({day_offset('start_date')}, 0), level)",
        stop=f"shiftright(least({day_offset('end_date')} + 1, {n_days}), level)",
    )
    boundary_spans = "array_compact(array(IF(first % 2 = 1, first, NULL), IF(stop % 2 = 1, stop - 1, NULL)))"
    period_spans = select_columns(
        span_ranges.filter("first < stop"),
        *_PERIOD_KEYS,
        "level",
        span=f"explode({boundary_spans})",
    )

    daily_spans = with_columns(
        with_columns(daily, level=levels),
        span=f"shiftright({day_offset('sample_date')}, level)",
    )
    matched_days = fan_out_join(
        daily_spans, period_spans.select(*_SPAN_KEYS).distinct(), _SPAN_KEYS
    )
    span_summaries = aggregate_by(matched_days, _SPAN_KEYS, **_MERGE_AGGREGATES)
    merged = aggregate_by(
        fan_out_join(period_spans, span_summaries, _SPAN_KEYS),
        _PERIOD_KEYS,
        **_MERGE_AGGREGATES,
    )
    return with_columns(merged, estimate="hll_sketch_estimate(stations)").drop(
        "stations"
    )
