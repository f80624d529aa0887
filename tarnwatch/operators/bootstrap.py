"""Percentile bootstrap intervals for any metric, using full-size resamples of groups of any size.

Identical cases are aggregated into one cell (a distinct row and its count), and each group's cells
are sorted and split into blocks. The number of a resample's draws that fall before a position is
found by repeatedly bisecting the group's range with seeded binomial draws. Each block can therefore
compute its draw count and allocate it to its cells independently, while the counts still sum to
exactly the group size. No resample is ever collected, and the result depends only on the cases and
the seed.

There are three metric types. :class:`WeightedMetric` can express any metric.
:class:`SumBasedMetric` and :class:`QuantileMetric` cover the common ones without exploding each
case into one row per resample.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarnwatch.errors import InputError
from tarnwatch.functions.values import finite_or_default, is_finite, literal
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.ranks import running_totals
from tarnwatch.operators.resampling import N_RESAMPLES, replicate_blocks
from tarnwatch.operators.skew import spread
from tarnwatch.operators.splits import SEED

CONFIDENCE_PCT = 95

# Maximum number of cells per block. Each block is resampled within a single task.
BLOCK_CELLS = 2_048

_HALVING, _DEALING = range(2)


@dataclass(frozen=True)
class ResampleBlock:
    """A block of consecutive ``cells`` from one group, with their bootstrap draw counts.

    Replicate 0 is the original data, and the others are the resamples.
    """

    cells: pa.Table
    n_resamples: int
    seed: int

    def __getitem__(self, column: str) -> np.ndarray:
        return self.cells[column].to_numpy()

    @cached_property
    def draws(self) -> tuple[np.ndarray, np.ndarray]:
        """Cumulative draw counts per replicate at the start and end of this block."""
        start = int(self["n_before"][0])
        size = int(self["n"].sum())
        return self._draws_before(start), self._draws_before(start + size)

    def _draws_before(self, position: int) -> np.ndarray:
        low, high = 0, int(self["n_total"][0])
        n_before = np.zeros(self.n_resamples, np.int64)
        n_within = np.full(self.n_resamples, high)
        while low < position < high:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, _HALVING, middle])
            n_lower = rng.binomial(n_within, (middle - low) / (high - low))
            if position < middle:
                high, n_within = middle, n_lower
            else:
                low = middle
                n_before = n_before + n_lower
                n_within = n_within - n_lower
        return np.append(position, n_before + n_within * (position == high))

    def weights(self, replicates: Sequence[int]) -> np.ndarray:
        """Return the number of times each cell is drawn in each of the given replicates."""
        (draw_start, draw_end), counts, offset = (
            self.draws,
            self["n"],
            int(self["n_before"][0]),
        )
        weights = np.tile(counts, (len(replicates), 1))
        probs = counts / counts.sum()
        for i, replicate in enumerate(replicates):
            if replicate:
                rng = np.random.default_rng([self.seed, _DEALING, replicate, offset])
                weights[i] = rng.multinomial(
                    draw_end[replicate] - draw_start[replicate], probs
                )
        return weights

    def in_turns(self) -> Iterator[range]:
        """Iterate over all replicates in batches whose weights fit in memory."""
        return iter(replicate_blocks(self.n_resamples + 1, len(self.cells)))


@dataclass(frozen=True)
class Resamples:
    """Resampling configuration for ``cases`` grouped by ``keys``, which must be non-null."""

    cases: DataFrame
    keys: Sequence[str]
    n_resamples: int
    seed: int

    def by_block(
        self,
        columns: Mapping[str, str],
        func: Callable[[ResampleBlock], dict],
        result_ddl: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and return its output with the keys and ``n_cases``.

        Cases are grouped into cells and sorted by the numeric expressions in ``columns``.
        Cases with a non-finite value in any of them are dropped.
        """
        keys = list(self.keys)
        n_resamples = self.n_resamples
        seed = self.seed
        numeric_df = select_columns(
            self.cases,
            *keys,
            **{name: f"double({sql})" for name, sql in columns.items()},
        )
        finite_df = numeric_df.filter(" AND ".join(map(is_finite, columns)))
        cells_df = aggregate_by(finite_df, [*keys, *columns], n="count(*)", cell="1L")
        offsets_df = running_totals(cells_df, keys, list(columns), ["n", "cell"])
        blocks_df = with_columns(
            offsets_df, block=f"cell_before DIV {BLOCK_CELLS}", n_cases="n_total"
        )
        schema = StructType(
            [
                *blocks_df.select(*keys, "n_cases").schema,
                *StructType.fromDDL(result_ddl),
            ]
        )

        def process_block(block: pa.Table) -> pa.Table:
            result = pa.table(
                func(ResampleBlock(block.sort_by("n_before"), n_resamples, seed))
            )
            key_table = block.select([*keys, "n_cases"]).take(
                np.zeros(len(result), np.int64)
            )
            return pa.table([*key_table.columns, *result.columns], names=schema.names)

        return (
            spread(blocks_df, *keys, "block")
            .groupBy(*keys, "block")
            .applyInArrow(process_block, schema)
        )


class Metric(Protocol):
    """A statistic that can be computed for every replicate of every group."""

    def replicates(self, resamples: Resamples, keys: Sequence[str]) -> DataFrame:
        """Compute one ``value`` per ``keys``: the group keys, ``n_cases`` and ``replicate``."""


@dataclass(frozen=True)
class WeightedMetric:
    """An arbitrary metric over numeric ``columns``, where each row has a frequency ``weight``.

    ``measure`` is a SQL aggregate, or a function that takes the weighted rows and the grouping
    columns and returns one ``value`` per group. Each cell is exploded into one row per replicate.
    """

    columns: Mapping[str, str]
    measure: str | Callable[[DataFrame, Sequence[str]], DataFrame]

    def replicates(self, resamples: Resamples, keys: Sequence[str]) -> DataFrame:
        """See :class:`Metric`."""
        names = list(self.columns)

        def compute_weights(block: ResampleBlock) -> dict:
            weights = np.vstack([block.weights(batch) for batch in block.in_turns()]).T
            return {**{name: block[name] for name in names}, "weights": list(weights)}

        result_ddl = ", ".join(
            [*(f"{name} double" for name in names), "weights array<bigint>"]
        )
        weighted_df = resamples.by_block(self.columns, compute_weights, result_ddl)
        exploded_df = weighted_df.selectExpr(
            "*", "posexplode(weights) AS (replicate, weight)"
        )
        sampled_df = exploded_df.drop("weights").filter("weight > 0")
        if callable(self.measure):
            return self.measure(sampled_df, keys)
        return aggregate_by(sampled_df, keys, value=self.measure)


@dataclass(frozen=True)
class SumBasedMetric:
    """A metric defined by a SQL ``formula`` over ``n_cases`` and the sums of per-case ``terms``."""

    terms: Mapping[str, str]
    formula: str

    def replicates(self, resamples: Resamples, keys: Sequence[str]) -> DataFrame:
        """See :class:`Metric`."""
        names = list(self.terms)

        def compute_partial_sums(block: ResampleBlock) -> dict:
            terms = np.column_stack([block[name] for name in names])
            sums = np.vstack(
                [block.weights(batch) @ terms for batch in block.in_turns()]
            )
            return {
                "replicate": np.arange(len(sums), dtype=np.int32),
                **dict(zip(names, sums.T)),
            }

        # A term may be zero for most cases, so order by a hash of all terms to avoid skew.
        columns = {
            "_order": f"xxhash64(array({', '.join(self.terms.values())}))",
            **self.terms,
        }
        result_ddl = ", ".join(["replicate int", *(f"{name} double" for name in names)])
        partials_df = resamples.by_block(columns, compute_partial_sums, result_ddl)
        totals_df = aggregate_by(
            partials_df, keys, **{name: f"sum({name})" for name in names}
        )
        return select_columns(totals_df, *keys, value=self.formula)


@dataclass(frozen=True)
class QuantileMetric:
    """The exact, linearly interpolated quantile of a numeric expression; the median by default."""

    number: str
    share: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise InputError("The share of a quantile must lie between 0 and 1.")

    def replicates(self, resamples: Resamples, keys: Sequence[str]) -> DataFrame:
        """See :class:`Metric`. Only blocks containing a replicate's quantile sample its weights."""

        def interpolate(block: ResampleBlock) -> dict:
            position = self.share * (block["n_total"][0] - 1)
            rank, (start, end) = math.floor(position), block.draws
            replicates = np.flatnonzero((start <= rank + 1) & (rank < end)).astype(
                np.int32
            )
            partials = np.zeros(len(replicates))
            values = np.pad(block["number"], 1)
            for i, replicate in enumerate(replicates):
                cum_draws = np.cumsum(
                    np.append(start[replicate], block.weights([replicate]))
                )
                low, high = values[
                    np.searchsorted(cum_draws, [rank, rank + 1], "right")
                ]
                partials[i] = (rank + 1 - position) * low + (position - rank) * high
            return {"replicate": replicates, "part": partials}

        partials_df = resamples.by_block(
            {"number": self.number}, interpolate, "replicate int, part double"
        )
        return aggregate_by(partials_df, keys, value="sum(part)")


def bootstrap_intervals(
    df: DataFrame,
    keys: Sequence[str],
    metric: Metric,
    confidence_pcts: Sequence[float] = (CONFIDENCE_PCT,),
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each group and ``confidence_pct``.

    Returns ``n_cases``, ``estimate``, ``ci_lower`` and ``ci_upper``. The bounds are percentiles of
    the metric over the resamples in which it is finite. Without ``keys``, all cases form one group.
    """
    if (
        n_resamples < 1
        or seed < 0
        or not all(0 < level < 100 for level in confidence_pcts or [0])
    ):
        raise InputError(
            "Need a resample, a seed of 0 or more, and levels between 0 and 100."
        )
    group_keys = list(keys) or ["_everything"]
    resamples = Resamples(
        with_columns(df, _everything="0"), group_keys, n_resamples, seed
    )
    replicates_df = metric.replicates(resamples, [*group_keys, "n_cases", "replicate"])
    probs = [
        literal((100 + sign * level) / 200)
        for level in confidence_pcts
        for sign in (-1, 1)
    ]
    # Round for reproducibility: the last digits depend on the order of distributed sums.
    rounded_value = f"round({finite_or_default('double(value)')}, 12)"
    summary_df = aggregate_by(
        replicates_df,
        [*group_keys, "n_cases"],
        estimate=f"max(IF(replicate = 0, {rounded_value}, NULL))",
        ends=f"percentile(IF(replicate > 0, {rounded_value}, NULL), array({', '.join(probs)}))",
    )
    interval_exprs = (
        {
            "confidence_pct": literal(level),
            "n_cases": "n_cases",
            "estimate": "estimate",
            "ci_lower": f"ends[{2 * i}]",
            "ci_upper": f"ends[{2 * i + 1}]",
        }
        for i, level in enumerate(confidence_pcts)
    )
    return explode_rows(summary_df, keys, interval_exprs)
