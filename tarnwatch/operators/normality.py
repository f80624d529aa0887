"""Shapiro-Wilk test for groups of any size, using Royston's approximation (AS R94, 1995).

W is the squared correlation between the sorted values and weights derived from the normal quantiles
of their ranks. Ranks come from :mod:`tarnwatch.operators.ranks`, so no task has to hold a whole group.
Only the two outermost weights at each end need a correction, so a single aggregation is
enough. W is valid for any sample size; the p-value approximation was fitted for 3 to 5,000 values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnwatch.functions import statistics
from tarnwatch.functions.values import case_when, is_finite, literal
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    aggregate_by,
)
from tarnwatch.operators.ranks import cumulative_value_counts
from tarnwatch.operators.skew import lookup_join, spread
from tarnwatch.runtime import materialize

MIN_VALUES = 3
MAX_FITTED_SAMPLE_SIZE = 5_000

# Rank positions of a tied value are distributed across tasks in batches of at most this size.
POSITIONS_PER_BATCH = 50_000

# Royston's polynomial coefficients, lowest degree first. The two outermost weight corrections are
# polynomials in 1 / sqrt(n). Those for the distribution of W are in n for n <= 11, otherwise ln(n).
_FIRST_WEIGHT_COEFFS = (0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_SHIFT_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def shapiro_wilk(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``n_values``, ``w_statistic``, ``p_value`` and ``p_extrapolated`` for each group.

    Uses all finite values; a group needs at least three. W and p are null for constant groups.
    """
    value_counts = materialize(
        cumulative_value_counts(
            select_columns(df, *keys, x=value).filter(is_finite("x")), keys, "x"
        )
    )
    # Scaling by a power of two is lossless and prevents overflow and underflow when squaring.
    scales = aggregate_by(
        value_counts, keys, unit="coalesce(pow(2, floor(log2(max(abs(x)) / 2))), 1)"
    )
    scaled = with_columns(lookup_join(value_counts, scales, keys), x="x / unit").filter(
        f"n_total >= {MIN_VALUES}"
    )
    batches = with_columns(
        scaled,
        low=f"explode(sequence(n_before + 1, n_before + n, {POSITIONS_PER_BATCH}))",
    )
    ranked = select_columns(
        spread(batches, *keys, "low"),
        *keys,
        "x",
        "n_total",
        i=f"explode(sequence(low, least(low + {POSITIONS_PER_BATCH - 1}, n_before + n)))",
    )
    sums = aggregate_by(
        with_columns_no_inline(ranked, m=_blom_score("i", "n_total")),
        keys,
        n="count(*)",
        squares="IF(min(x) < max(x), count(*) * var_pop(x), NULL)",
        m_squares="sum(m * m)",
        products="count(*) * covar_pop(m, x)",
        range_1="max(x) - min(x)",
        range_2="max(IF(i < n_total, x, NULL)) - min(IF(i > 1, x, NULL))",
    )
    return select_columns(
        _with_w_statistic(sums),
        *keys,
        n_values="n",
        w_statistic="w",
        p_value=_p_value(),
        p_extrapolated=f"n > {MAX_FITTED_SAMPLE_SIZE}",
    )


def _blom_score(rank: str, n: str) -> str:
    return statistics.normal_quantile(f"({rank} - 0.375D) / ({n} + 0.25D)")


def _polynomial(coefficients: Sequence[float], x: str) -> str:
    terms = (
        f"{literal(float(c))} * pow({x}, {power})"
        for power, c in enumerate(coefficients)
    )
    return f"({' + '.join(terms)})"


def _with_w_statistic(sums: DataFrame) -> DataFrame:
    """Add the W statistic as ``w``. For n <= 5, the second weight is treated as an inner weight."""
    outer_scores = with_columns_no_inline(
        sums,
        m_1=_blom_score("n", "n"),
        m_2=f"IF(n > 5, {_blom_score('n - 1', 'n')}, 0)",
    )
    weighted = with_columns_no_inline(
        outer_scores,
        a_1=f"m_1 / sqrt(m_squares) + {_polynomial(_FIRST_WEIGHT_COEFFS, '1 / sqrt(n)')}",
        a_2=f"IF(n > 5, m_2 / sqrt(m_squares) + {_polynomial(_SECOND_WEIGHT_COEFFS, '1 / sqrt(n)')}, 0)",
    )
    inner_scale = "sqrt((1 - 2 * (a_1 * a_1 + a_2 * a_2)) / (m_squares - 2 * (m_1 * m_1 + m_2 * m_2)))"
    inner_sum = f"{inner_scale} * (products - m_1 * range_1 - m_2 * range_2)"
    weighted_sum = (
        f"IF(n = 3, range_1 / sqrt(2), a_1 * range_1 + a_2 * range_2 + {inner_sum})"
    )
    return with_columns_no_inline(
        weighted, w=f"IF(squares > 0, least(pow({weighted_sum}, 2) / squares, 1), NULL)"
    )


def _p_value() -> str:
    def tail_probability(
        y: str, mean_coeffs: Sequence[float], log_std_coeffs: Sequence[float], x: str
    ) -> str:
        z_score = f"({y} - {_polynomial(mean_coeffs, x)}) / exp({_polynomial(log_std_coeffs, x)})"
        return statistics.normal_one_sided_p_value(z_score)

    exact_p = f"{literal(6 / math.pi)} * (asin(sqrt(w)) - {literal(math.pi / 3)})"
    log_argument = f"{_polynomial(_SMALL_N_SHIFT_COEFFS, 'n')} - log1p(-w)"
    return case_when(
        [
            ("w = 1", "1D"),
            ("n = 3", statistics.reported_p_value(exact_p)),
            (
                "n > 11",
                tail_probability(
                    "log1p(-w)", _LARGE_N_MEAN_COEFFS, _LARGE_N_LOG_STD_COEFFS, "ln(n)"
                ),
            ),
            (
                f"{log_argument} > 0",
                tail_probability(
                    f"-ln({log_argument})",
                    _SMALL_N_MEAN_COEFFS,
                    _SMALL_N_LOG_STD_COEFFS,
                    "n",
                ),
            ),
            ("w IS NOT NULL", "0D"),
        ]
    )
