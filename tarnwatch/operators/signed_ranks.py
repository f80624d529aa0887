"""Wilcoxon signed-rank test per group, with exact p-values for small samples.

The normal approximation is poor for a few dozen observations. For such groups, dynamic programming
adds one rank at a time, with either sign, to build the exact rank-sum distribution, including ties.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tarnwatch.functions import statistics
from tarnwatch.functions.values import is_finite, literal
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.ranks import running_totals, cumulative_value_counts
from tarnwatch.runtime import materialize

MAX_EXACT_SAMPLE_SIZE = 50


def signed_rank_tests(
    gains: DataFrame,
    keys: Sequence[str],
    max_exact: int = MAX_EXACT_SAMPLE_SIZE,
    tolerance: float = 0.0,
) -> DataFrame:
    """Test whether each group's finite ``gain`` values are symmetric about zero.

    Returns ``n_nonzero``, both rank sums, their minimum as ``w_statistic``, and the two-sided
    ``p_value``, flagged ``is_exact`` for up to ``max_exact`` nonzero gains. Magnitudes below
    ``tolerance`` count as zero, and consecutive magnitudes within ``tolerance`` count as ties.
    """
    magnitudes = select_columns(gains, *keys, "gain", size="abs(gain)")
    nonzero = magnitudes.filter(
        f"{is_finite('size')} AND size > 0 AND size >= {literal(tolerance)}"
    )
    if tolerance:
        ties = _group_near_ties(nonzero, keys, tolerance)
    else:
        ties = cumulative_value_counts(
            nonzero, keys, "size", n_positive="count_if(gain > 0)"
        )
    # Doubling a mean rank always gives an integer.
    doubled_ranks = (
        f"IF(n_total <= {max_exact}, array_repeat(int(2 * mean_rank), int(n)), NULL)"
    )
    rank_sums = aggregate_by(
        ties,
        keys,
        n_nonzero="sum(n)",
        positive_rank_sum="sum(n_positive * mean_rank)",
        negative_rank_sum="sum((n - n_positive) * mean_rank)",
        squared_ranks="sum(n * pow(mean_rank, 2))",
        doubled_ranks=f"sort_array(flatten(collect_list({doubled_ranks})))",
    )

    @arrow_udf("double")
    def exact_p_udf(ranks: pa.Array, smaller_sums: pa.Array) -> pa.Array:
        return pa.array(
            map(exact_p, ranks.to_pylist(), smaller_sums.to_pylist()), pa.float64()
        )

    test_stats = with_columns(
        rank_sums, w_statistic="least(positive_rank_sum, negative_rank_sum)"
    )
    z_score = (
        "(w_statistic - n_nonzero / 4 * (n_nonzero + 1)) / sqrt(squared_ranks / 4)"
    )
    return select_columns(
        test_stats.withColumn("exact_p", exact_p_udf("doubled_ranks", "w_statistic")),
        *(*keys, "n_nonzero", "positive_rank_sum", "negative_rank_sum", "w_statistic"),
        is_exact=f"n_nonzero <= {max_exact}",
        p_value=f"IF(n_nonzero <= {max_exact}, {statistics.reported_p_value('exact_p')},"
        f" {statistics.normal_two_sided_p_value(z_score)})",
    )


def exact_p(doubled_ranks: Sequence[int], smaller_sum: float) -> float:
    """Return the exact two-sided p-value: the fraction of sign assignments with W <= ``smaller_sum``."""
    pmf = np.zeros(min(round(2 * smaller_sum), sum(doubled_ranks)) + 1)
    pmf[0] = 1
    for rank in doubled_ranks:
        pmf[rank:] = pmf[rank:] + pmf[:-rank]
        pmf /= 2
    return min(2 * pmf.sum(), 1.0)


def _group_near_ties(
    magnitudes: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Like :func:`cumulative_value_counts`, but consecutive magnitudes within ``tolerance`` are tied.

    Magnitudes are binned with width ``tolerance``, so a tie can only extend into the adjacent bin.
    """
    binned = with_columns(magnitudes, step=f"rint(size / {literal(tolerance)})")
    # Beyond 2**53 bins, distinct doubles always differ by more than the tolerance.
    keyed = with_columns(binned, apart=f"IF(step < {2**53}, 0D, size)")
    count_aggs = {"n": "count(*)", "n_positive": "count_if(gain > 0)"}
    bins = aggregate_by(
        keyed, [*keys, "step", "apart"], low="min(size)", high="max(size)", **count_aggs
    )
    bins = materialize(bins)
    previous_bins = select_columns(
        bins.filter("apart = 0"), *keys, step="step + 1", reached="high"
    )
    is_group_start = f"bigint((low - reached <= {literal(tolerance)}) IS NOT TRUE)"
    flagged = with_columns(
        bins.join(previous_bins, [*keys, "step"], "left"), begins=is_group_start
    )
    cumulative = running_totals(flagged, keys, ["low"], ["n", "begins"])
    return aggregate_by(
        with_columns(cumulative, tie="begins_before + begins"),
        [*keys, "tie", "n_total"],
        mean_rank="min(n_before) + (sum(n) + 1) / 2",
        **{name: f"sum({name})" for name in count_aggs},
    )
