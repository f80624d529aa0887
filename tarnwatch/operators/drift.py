"""Feature drift between a model's inputs and its training data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from tarnwatch.functions.values import literal
from tarnwatch.operators.ranks import stack_columns, cumulative_value_counts


@dataclass(frozen=True)
class Bins:
    """Right-inclusive bins whose edges are the distinct deciles of a column's training values.

    A final bin covers values above the last edge. ``counts`` holds each bin's training count.
    """

    edges: Sequence[float]
    counts: Sequence[int]

    @classmethod
    def learn(cls, train_df: DataFrame, columns: Sequence[str]) -> dict[str, "Bins"]:
        """Compute exact decile bins for each column. Values must be finite or null."""
        contains_decile = (
            "(k * n_total + 9) DIV 10 BETWEEN n_before + 1 AND n_before + n"
        )
        value_counts = cumulative_value_counts(
            stack_columns(train_df, columns), ["name"], "value"
        )
        deciles = value_counts.filter(
            f"exists(sequence(1, 9), k -> {contains_decile})"
        ).collect()

        def build_bins(name: str) -> "Bins":
            rows = sorted(
                (row for row in deciles if row.name == name), key=lambda row: row.value
            )
            cumulative_counts = [
                0,
                *(row.n_before + row.n for row in rows),
                rows[0].n_total if rows else 0,
            ]
            return cls(
                [row.value for row in rows],
                [high - low for low, high in pairwise(cumulative_counts)],
            )

        return {name: build_bins(name) for name in columns}

    def drift(self, column: str) -> str:
        """Build a SQL aggregate for a group's Kullback-Leibler divergence from the training data.

        Both distributions use add-one smoothing so that no bin is empty. The result is null if
        either has no values.
        """
        if not self.edges:
            return "double(NULL)"
        terms = []
        for train_count, (low, high) in zip(
            self.counts, pairwise([-math.inf, *self.edges, math.inf])
        ):
            observed_count = (
                f"count_if({column} > {literal(low)} AND {column} <= {literal(high)})"
            )
            observed_prob = (
                f"({observed_count} + 1) / (count({column}) + {len(self.counts)})"
            )
            train_prob = (train_count + 1) / (sum(self.counts) + len(self.counts))
            terms.append(
                f"{observed_prob} * ln({observed_prob} / {literal(train_prob)})"
            )
        return f"IF(count({column}) > 0, {' + '.join(terms)}, NULL)"
