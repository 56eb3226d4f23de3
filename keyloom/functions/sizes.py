"""Logical value sizes in bytes, independent of file format and compression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from keyloom.functions.columns import null_to_zero

# Bytes per value of the fixed-width types.
_TYPE_BYTE_WIDTHS = {
    NullType: 0,
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    YearMonthIntervalType: 4,
    LongType: 8,
    DoubleType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
    DayTimeIntervalType: 8,
    DecimalType: 16,
}


def row_bytes(schema: StructType) -> Column:
    """Return the logical row size in bytes, summed over all columns."""
    return sum(
        (value_bytes(F.col(field.name), field.dataType) for field in schema),
        _zero_bytes(),
    )


def value_bytes(column: Column, data_type: DataType) -> Column:
    """Return a value's logical size in bytes.

    Strings use their UTF-8 length, collections sum their element sizes, and nulls count as 0.
    """
    if type(data_type) in _TYPE_BYTE_WIDTHS:
        return F.when(column.isNotNull(), _TYPE_BYTE_WIDTHS[type(data_type)]).otherwise(
            0
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return null_to_zero(F.octet_length(column))
    if isinstance(data_type, ArrayType):
        return _element_bytes(column, data_type.elementType)
    if isinstance(data_type, MapType):
        key_bytes = _element_bytes(F.map_keys(column), data_type.keyType)
        return key_bytes + _element_bytes(F.map_values(column), data_type.valueType)
    if isinstance(data_type, StructType):
        return sum(
            (value_bytes(column[field.name], field.dataType) for field in data_type),
            _zero_bytes(),
        )
    raise TypeError(f"No size is defined for {data_type.simpleString()}")


def _element_bytes(array_col: Column, element_type: DataType) -> Column:
    if isinstance(element_type, StringType):
        return null_to_zero(F.octet_length(F.array_join(array_col, "")))
    return null_to_zero(
        F.aggregate(
            array_col, _zero_bytes(), lambda acc, x: acc + value_bytes(x, element_type)
        )
    )


def _zero_bytes() -> Column:
    return F.lit(0).cast("long")
