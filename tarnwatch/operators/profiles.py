"""Profiling of a training table: outlier fences, data quality and class balance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tarnwatch.functions.values import TOLERANCE, literal
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.ranks import QUARTILES, exact_quantiles, stack_columns
from tarnwatch.parameters import PARAMETER_NAMES

FENCE_FACTOR = 3.0
MIN_VALUES_FOR_FENCES = 10
IMBALANCE_THRESHOLD_PCT = 90


def with_fences(quartiles_df: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Add outlier fences ``factor`` interquartile ranges below ``q1`` and above ``q3``."""
    scaled_iqr = f"{literal(float(factor))} * (q3 - q1)"
    return with_columns(
        quartiles_df, lower_fence=f"q1 - {scaled_iqr}", upper_fence=f"q3 + {scaled_iqr}"
    )


class OutlierFences:
    """IQR outlier fences for the given columns, computed once from exact quartiles of all rows.

    Columns with fewer than ``MIN_VALUES_FOR_FENCES`` values have no fences, so none of their
    values are flagged as outliers.
    """

    _FIGURES = ("q1", "q3", "lower_fence", "upper_fence")

    def __init__(
        self, df: DataFrame, names: Sequence[str], factor: float = FENCE_FACTOR
    ):
        quartiles_df = exact_quantiles(
            stack_columns(df, names), ["name"], "value", QUARTILES
        )
        fences_df = with_fences(
            quartiles_df.filter(f"n_values >= {MIN_VALUES_FOR_FENCES}"), factor
        )
        self.names = names
        self.limits: dict[str, Row] = {row.name: row for row in fences_df.collect()}

    def _figure(self, col_name: str, stat: str) -> str:
        return f"double({literal(self.limits[col_name][stat] if col_name in self.limits else None)})"

    def is_outlier(self, col_name: str) -> str:
        """Return a SQL predicate for whether ``col_name`` is outside its fences; never null."""
        return (
            f"({col_name} < {self._figure(col_name, 'lower_fence')} - {TOLERANCE}"
            f" OR {col_name} > {self._figure(col_name, 'upper_fence')} + {TOLERANCE}) IS TRUE"
        )

    def has_outlier(self) -> str:
        """Return a SQL predicate for whether any column in a row is outside its fences."""
        return (
            "("
            + " OR ".join(self.is_outlier(col_name) for col_name in self.names)
            + ")"
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per column with its quartiles, fences, and non-null and outlier counts."""
        counts_df = df.selectExpr(
            *(
                f"array(count({c}), count_if({self.is_outlier(c)})) AS {c}"
                for c in self.names
            )
        )
        row_exprs = (
            {
                "parameter": literal(col_name),
                "n_values": f"{col_name}[0]",
                **{stat: self._figure(col_name, stat) for stat in self._FIGURES},
                "n_outliers": f"{col_name}[1]",
            }
            for col_name in self.names
        )
        return explode_rows(counts_df, [], row_exprs)


def data_quality(labelled_df: DataFrame) -> DataFrame:
    """Return one row per parameter with its null rate, summary statistics and the class counts."""
    stat_templates = {
        "missing_pct": "100 * avg(int({} IS NULL))",
        "min_value": "min({})",
        "max_value": "max({})",
        "mean_value": "avg({})",
        "std_value": "stddev_samp({})",
    }
    stats_df = aggregate_by(
        labelled_df,
        [],
        n_rows="count(*)",
        n_safe="count_if(is_safe)",
        **{
            f"{p}_{stat}": sql.format(p)
            for p in PARAMETER_NAMES
            for stat, sql in stat_templates.items()
        },
    )
    row_exprs = (
        {
            "parameter": literal(parameter),
            "n_rows": "n_rows",
            **{stat: f"{parameter}_{stat}" for stat in stat_templates},
            "n_safe": "n_safe",
            "n_unsafe": "n_rows - n_safe",
        }
        for parameter in PARAMETER_NAMES
    )
    return explode_rows(stats_df, [], row_exprs)


def label_balance(labelled_df: DataFrame) -> DataFrame:
    """Return row counts, class weights and WQI statistics for safe, unsafe and all rows."""
    exploded_df = select_columns(
        labelled_df,
        "wqi",
        label_group="explode(array('all', IF(is_safe, 'safe', 'unsafe')))",
    )
    stats_df = aggregate_by(
        exploded_df,
        ["label_group"],
        n_rows="count(*)",
        mean_wqi="avg(wqi)",
        std_wqi="stddev_pop(wqi)",
        min_wqi="min(wqi)",
        max_wqi="max(wqi)",
    )
    class_sizes_df = labelled_df.selectExpr(
        "array_remove(array(count_if(is_safe), count_if(NOT is_safe)), 0L)"
    )
    summary_df = stats_df.join(
        exact_quantiles(exploded_df, ["label_group"], "wqi", QUARTILES), "label_group"
    )
    total_expr = "aggregate(class_sizes, 0L, (total, size) -> total + size)"
    return select_columns(
        summary_df.withColumn("class_sizes", class_sizes_df.scalar()),
        "label_group",
        "n_rows",
        share_pct=f"100 * n_rows / {total_expr}",
        class_weight=f"IF(label_group = 'all', NULL, {total_expr} / (size(class_sizes) * n_rows))",
        imbalanced=f"100 * array_max(class_sizes) > {IMBALANCE_THRESHOLD_PCT} * {total_expr}",
        mean_wqi="mean_wqi",
        std_wqi="std_wqi",
        min_wqi="min_wqi",
        q1_wqi="q1",
        median_wqi="median",
        q3_wqi="q3",
        max_wqi="max_wqi",
    )
