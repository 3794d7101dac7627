"""DataFrame helpers that accept columns as Spark SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown inlines a derived column's expression into every filter on it. Spark cannot
    do that with a generator's output, so these columns pass through a single-row generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate(rows: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by the keys and aggregate. Each key is a column or ``expression AS name``."""
    return rows.groupBy(*map(expr, keys)).agg(*to_aliased_columns(**expressions))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def window_clause(keys: Sequence[str], order_by: str | None = None) -> str:
    """Build an ``OVER`` clause. Use only for bounded partitions, such as one row per day."""
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"


def cast_to_double(rows: DataFrame, *columns: str) -> DataFrame:
    """Cast decimal money columns to double for output."""
    return with_columns(rows, **{name: f"double({name})" for name in columns})
