"""Apply named SQL expressions to a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_aliased_columns(**exprs: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def with_derived_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined before it."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*to_aliased_columns(**aggregates))


def struct_expr(*columns: str) -> str:
    """Return a struct expression. Structs compare field by field, like a multi-column sort."""
    return f"struct({', '.join(columns)})"
