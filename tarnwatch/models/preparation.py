"""Feature imputation and scaling, using statistics fitted on the training data only."""

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import compress

from pyspark.sql import DataFrame

from tarnwatch.functions.values import (
    TOLERANCE,
    finite_or_default,
    is_finite,
    literal,
    is_in,
)
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    require_columns,
    aggregate_by,
)
from tarnwatch.operators.ranks import exact_quantiles, stack_columns


@dataclass(frozen=True)
class Preparation:
    """A model's ordered features, each with its imputation value, mean and standard deviation."""

    features: Sequence[str]
    medians: Sequence[float]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def learn(
        cls, materialized_df: DataFrame, features: Sequence[str], scale: bool = True
    ) -> "Preparation":
        """Fit exact medians and, if ``scale``, the post-imputation mean and standard deviation."""
        values_df = with_columns(
            _stack_finite_values(materialized_df, features), fit="0", n="1"
        )
        [imputer] = cls._from_medians(values_df, features, n_fits=1)
        if not scale:
            return imputer
        moment_exprs = (
            f"array(avg({expr}), stddev_pop({expr}))"
            for expr in imputer.filled().values()
        )
        means, stddevs = zip(*materialized_df.selectExpr(*moment_exprs).collect()[0])
        return replace(
            imputer,
            means=[_round_float_noise(mean or 0.0) for mean in means],
            deviations=[
                _round_float_noise(sd) if sd and sd >= TOLERANCE else 1.0
                for sd in stddevs
            ],
        )

    @classmethod
    def learn_without(
        cls,
        df: DataFrame,
        features: Sequence[str],
        held_out_folds: Sequence[Collection[int]],
    ) -> list["Preparation"]:
        """Compute imputation values for several fits in one pass, excluding their held-out folds."""
        values_df = _stack_finite_values(df, features, ["fold"])
        counts_df = aggregate_by(values_df, ["fold", "name", "value"], n="count(*)")
        fit_ids = ", ".join(
            f"IF({is_in('fold', folds)}, NULL, {fit_id})" if folds else str(fit_id)
            for fit_id, folds in enumerate(held_out_folds)
        )
        train_df = with_columns(counts_df, fit=f"explode(array({fit_ids}))").filter(
            "fit IS NOT NULL"
        )
        return cls._from_medians(train_df, features, len(held_out_folds))

    @classmethod
    def _from_medians(
        cls, counts_df: DataFrame, features: Sequence[str], n_fits: int
    ) -> list["Preparation"]:
        """Build one unscaled preparation per fit. A feature with no values is imputed with 0."""
        medians_df = exact_quantiles(
            counts_df, ["fit", "name"], "value", {"median": 0.5}, weight="n"
        )
        medians = {(row.fit, row.name): row.median for row in medians_df.collect()}
        unscaled = ([0.0] * len(features), [1.0] * len(features))
        return [
            cls(
                list(features),
                [medians.get((fit_id, name), 0.0) for name in features],
                *unscaled,
            )
            for fit_id in range(n_fits)
        ]

    def only(self, features: Collection[str]) -> "Preparation":
        """Return a copy restricted to ``features``, preserving the original feature order."""
        mask = [name in features for name in self.features]
        return Preparation(*(list(compress(values, mask)) for values in astuple(self)))

    def filled(self) -> dict[str, str]:
        """Return a SQL expression per feature that imputes null and non-finite values."""
        return {
            name: finite_or_default(f"double({name})", otherwise=literal(median))
            for name, median in zip(self.features, self.medians)
        }

    def scaled(self) -> dict[str, str]:
        """Return a SQL expression per feature that imputes and standardizes it."""
        feature_stats = zip(self.filled().items(), self.means, self.deviations)
        return {
            name: f"({expr} - ({literal(mean)})) / {literal(stddev)}"
            for (name, expr), mean, stddev in feature_stats
        }

    def apply(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select only ``keep_cols`` and the scaled features, in training order."""
        require_columns(df, self.features, "The table to score")
        return select_columns(df, *keep_cols, **self.scaled())


def _stack_finite_values(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    require_columns(df, features, "The training table")
    return stack_columns(df, features, keep_cols).filter(is_finite("value"))


def _round_float_noise(value: float) -> float:
    """Round off the last digits of a distributed sum, which depend on summation order."""
    return float(f"{value:.13g}")
