"""Helpers for applying the SQL expressions from :mod:`tarnwatch.functions` to a DataFrame."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnwatch.errors import InputError


def with_columns(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using named SQL expressions."""
    return frame.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def select_columns(frame: DataFrame, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns unchanged, followed by named SQL expressions."""
    return frame.selectExpr(
        *kept, *(f"{expr} AS {name}" for name, expr in expressions.items())
    )


def aggregate_by(frame: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute named aggregates."""
    columns = (F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    return frame.groupBy(*keys).agg(*columns)


def records(row_exprs: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL array with one struct per mapping of field names to expressions."""
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in row.items())
        for row in row_exprs
    )
    return "array(" + ", ".join(f"named_struct({fields})" for fields in structs) + ")"


def explode_rows(
    frame: DataFrame, kept: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per mapping in ``row_exprs``, with the ``kept`` columns."""
    return frame.selectExpr(*kept, f"inline({records(row_exprs)})")


def with_columns_no_inline(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add new columns from large expressions without letting the optimizer inline them.

    Spark inlines a projected expression into the filters and lambdas that use it, and compiles a
    chain of projections into one method, which the JVM will not JIT-compile once it is too large.
    A column produced by a generator is not inlined and starts a separate codegen method.
    """
    return explode_rows(frame, ["*"], [expressions])


def require_columns(
    frame: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise an ``InputError`` listing all missing columns if any required column is absent."""
    existing_cols = set(frame.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise InputError(
            f"{dataset_name} lacks the required columns: {', '.join(missing_cols)}"
        )
