"""Helpers for SQL quoting, resolving data types and building column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for clauses that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def type_of(df: DataFrame, column: ColumnOrName) -> DataType:
    """Return the data type of ``column`` when resolved against ``df``."""
    return df.select(column).schema[0].dataType


def literal(value: Any) -> Column:
    """Convert a Python value to a literal column. Naive datetimes become ``timestamp_ntz``."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    if isinstance(value, Mapping):
        return F.create_map(
            *[literal(part) for entry in value.items() for part in entry]
        )
    if isinstance(value, (set, frozenset)):
        return literal(sorted(value))
    if isinstance(value, (list, tuple)):
        return F.array(*[literal(element) for element in value])
    return F.lit(value)


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(column), as_column(column))


def is_finite(column: ColumnOrName) -> Column:
    """Return whether ``column`` is neither NaN nor infinite, or null for null input."""
    return F.abs(column) < float("inf")


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def total(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return null_to_zero(F.sum(column))


def first_non_null(column: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the first non-null value of ``column`` in a group, ordered by ``order``."""
    return F.min_by(column, F.when(F.isnotnull(column), as_column(order)))


def last_non_null(column: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the last non-null value of ``column`` in a group, ordered by ``order``."""
    return F.max_by(column, F.when(F.isnotnull(column), as_column(order)))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a bigint, truncated toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))
