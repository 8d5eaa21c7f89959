"""Helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def as_double(column: ColumnOrName) -> Column:
    """Cast to double. Prices and mileages are 32-bit floats, which are too imprecise for arithmetic."""
    return as_column(column).cast("double")


def clamp(column: Column, lower: float, upper: float) -> Column:
    """Clamp values to the range ``[lower, upper]``."""
    return greatest(least(column, lit(upper)), lit(lower))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Sum a column over the rows that match a condition. Non-matching rows contribute 0."""
    return F.sum(when(condition, as_column(column)).otherwise(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def first_matching_key(cases: Mapping[object, Column]) -> Column:
    """Return the key of the first true condition, or null if none is true."""
    (key, condition), *remaining = cases.items()
    case_expr = when(condition, key)
    for key, condition in remaining:
        case_expr = case_expr.when(condition, key)
    return case_expr


def concat_matching_keys(cases: Mapping[str, Column]) -> Column:
    """Return the comma-separated keys of all true conditions, or an empty string if none is true."""
    return concat_ws(",", *(when(condition, key) for key, condition in cases.items()))


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced inside a lambda is otherwise re-evaluated for every element, and a binary column is copied.
    """
    return element_at(transform(array(value), body), 1)


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Add a predicate pushdown barrier so downstream filters do not re-evaluate the given columns.

    Spark pushes a filter below a projection by inlining the column's expression at every reference, which
    evaluates each regex several times per row. A filter cannot be pushed below the generator that produces its
    columns, so a single-row generator blocks the pushdown. Filters on other columns still reach the scan.
    """
    exploded_df = df.withColumn("_once", explode(array(struct(*columns))))
    return exploded_df.withColumns(
        {name: col(f"_once.{name}") for name in columns}
    ).drop("_once")
