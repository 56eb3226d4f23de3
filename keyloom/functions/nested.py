"""Helpers for array, set and map columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from keyloom.functions.columns import ColumnOrName, as_column, quoted


def as_set(array_col: ColumnOrName, data_type: ArrayType) -> Column:
    """Normalize an array for storage as a set: distinct, non-null, ascending with NaN last."""
    non_null = F.array_compact(array_col)
    if isinstance(data_type.elementType, (FloatType, DoubleType)):
        # Add zero to normalize -0.0 to 0.0; array functions would otherwise treat them as distinct.
        non_null = F.transform(
            non_null, lambda x: x + F.lit(0).cast(data_type.elementType)
        )
    return F.sort_array(F.array_distinct(non_null))


def sorted_entries(map_col: ColumnOrName) -> Column:
    """Return a map's ``(key, value)`` entries as an array sorted by key."""
    return F.sort_array(F.map_entries(map_col))


def null_to_empty(collection: ColumnOrName, data_type: DataType) -> Column:
    """Replace null with an empty array or map of type ``data_type``."""
    empty = F.create_map() if isinstance(data_type, MapType) else F.array()
    return F.coalesce(as_column(collection), empty.cast(data_type))


def contains_map(data_type: DataType) -> bool:
    """Return whether a type contains a map at any depth. Spark cannot compare such values."""
    if isinstance(data_type, ArrayType):
        return contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)


def comparable_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that makes ``expr`` comparable by replacing each map with its sorted entries."""
    if not contains_map(data_type):
        return expr
    if isinstance(data_type, MapType):
        if contains_map(data_type.valueType):
            expr = f"transform_values({expr}, (k, v) -> {comparable_sql('v', data_type.valueType)})"
        return f"sort_array(map_entries({expr}))"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, e -> {comparable_sql('e', data_type.elementType)})"
    fields = [
        comparable_sql(f"{expr}.{quoted(field.name)}", field.dataType)
        for field in data_type
    ]
    return f"if({expr} IS NULL, NULL, struct({', '.join(fields)}))"
