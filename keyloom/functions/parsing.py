"""Strict parsing of strings into Spark data types. Invalid input yields null instead of an error.

Spark's built-in casts are lenient: they trim spaces, accept dates as timestamps and round decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"

# Accepted format for each type. Example timestamp: 2024-03-09 07:05:01.250.
_TYPE_PATTERNS = (
    (IntegralType, _INTEGER_PATTERN),
    ((FloatType, DoubleType), _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][-+]?[0-9]+)?"),
    (BooleanType, "true|false"),
    (DateType, _DATE_PATTERN),
    (TimestampNTZType, _TIMESTAMP_PATTERN),
)


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. ``TimestampType`` values are interpreted as UTC."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampType):
        return _cast_if_matches(
            F.concat(text, F.lit("Z")), _TIMESTAMP_PATTERN + "Z", data_type
        )
    if isinstance(data_type, DecimalType):
        fraction_pattern = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return _cast_if_matches(text, _INTEGER_PATTERN + fraction_pattern, data_type)
    for type_classes, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_classes):
            return _cast_if_matches(text, pattern, data_type)
    raise ValueError(
        f"A value of type {data_type.simpleString()} cannot be read from plain text"
    )


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse ASCII digits with an optional minus sign. Return null if invalid or out of range."""
    return _cast_if_matches(text, _INTEGER_PATTERN, data_type)


def _cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    return F.when(text.rlike(rf"\A({pattern})\z"), text.try_cast(data_type))
