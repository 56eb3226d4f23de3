"""Parse raw text lines into table columns, recording a reject reason for each invalid line.

Both parsers pass the other input columns through. The raw text is retained only for rejected
lines, which keeps the output narrow while preserving the original input in quarantine.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from keyloom.functions.parsing import parse_text
from keyloom.operators.screening import (
    REJECT_REASON,
    ValidatedRows,
    check_not_null,
    screen,
)
from keyloom.table import KeyedTable

# Array column added by `parse_named` that lists the columns present in each JSON object.
MEMBERS = "_members"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_positional(
    lines: DataFrame,
    table: KeyedTable,
    columns: Sequence[str],
    text_column: str = "body",
    delimiter: str = ",",
) -> ValidatedRows:
    """Split each line on ``delimiter`` and map the fields to ``columns`` by position.

    Quoting is not supported and whitespace is not trimmed. Empty fields become null.
    """
    table.key.require_in(columns)
    fields = {
        name: F.nullif(F.get("_fields", i), F.lit("")) for i, name in enumerate(columns)
    }
    values = {
        name: parse_text(field, table.column_type(name))
        for name, field in fields.items()
    }
    df = _rename_raw_line(lines, text_column).withColumn(
        "_fields", F.split("_line", re.escape(delimiter))
    )
    return _validate_parsed(
        df.withColumns(values),
        table,
        F.when(F.size("_fields") != len(columns), f"not {len(columns)} fields"),
        *[_check_parsed(name, field.isNotNull()) for name, field in fields.items()],
    )


def parse_named(
    lines: DataFrame,
    table: KeyedTable,
    columns: Sequence[str],
    text_column: str = "body",
) -> ValidatedRows:
    """Parse each line as a single JSON object and map its members to ``columns`` by exact name.

    Other members are ignored. Missing members are distinguished from nulls; see ``MEMBERS``.
    """
    table.key.require_in(columns)
    record_schema = StructType([StructField(name, VariantType()) for name in columns])
    parts_type = ArrayType(record_schema.add("_seal", "string"))
    # Spark ignores anything after the first JSON value. Wrapping the line in two sentinels that
    # the input cannot predict forces the parser to consume the whole line.
    sentinel = F.xxhash64("_line").cast("string")
    prefix = F.lit('{"parts":[{"_seal":"'), sentinel, F.lit('"},')
    wrapped = F.concat(*prefix, "_line", F.lit(',{"_seal":"'), sentinel, F.lit('"}]}'))
    wrapper_schema = StructType().add("parts", parts_type).add("damage", "string")
    parsed = F.from_json(wrapped, wrapper_schema, _STRICT_JSON)
    start, record, end = (F.get("_fields.parts", i) for i in range(3))
    sentinels_match = start["_seal"].eqNullSafe(sentinel) & end["_seal"].eqNullSafe(
        sentinel
    )
    is_object = sentinels_match & record.isNotNull() & F.isnull("_fields.damage")

    values = {
        name: _cast_json_member(record[name], table.column_type(name))
        for name in columns
    }
    values[MEMBERS] = F.array(
        *[F.when(record[name].isNotNull(), name) for name in columns]
    )
    df = (
        _rename_raw_line(lines, text_column)
        .withColumn("_fields", parsed)
        .withColumns(values)
    )
    return _validate_parsed(
        df,
        table,
        F.when(~is_object, "not one JSON object"),
        *[
            _check_parsed(c, record[c].isNotNull() & ~F.is_variant_null(record[c]))
            for c in columns
        ],
    )


def _cast_json_member(member: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``, returning null on a type mismatch or failed cast."""
    if not isinstance(data_type, AtomicType):
        return member.try_cast(data_type)
    json_type = F.schema_of_variant(member)
    if isinstance(data_type, IntegralType):
        return F.when(json_type == "BIGINT", member.try_cast(data_type))
    expects_string = not isinstance(data_type, (NumericType, BooleanType))
    return F.when(
        (json_type == "STRING") == expects_string,
        parse_text(member.try_cast("string"), data_type),
    )


def _rename_raw_line(lines: DataFrame, text_column: str) -> DataFrame:
    return lines.withColumnRenamed(text_column, "_line")


def _check_parsed(name: str, has_raw_value: Column) -> Column:
    return F.when(has_raw_value & F.isnull(name), f"invalid {name}")


def _validate_parsed(
    df: DataFrame, table: KeyedTable, *checks: Column
) -> ValidatedRows:
    string_keys = [
        c for c in table.key.partition if isinstance(table.column_type(c), StringType)
    ]
    validated = screen(
        df,
        F.when(F.isnull("_line"), "no text"),
        *checks,
        check_not_null(*table.key.columns),
        *[F.when(F.col(name) == "", f"empty {name}") for name in string_keys],
    )
    result_df = validated.rows.withColumn(
        "rejected_line", F.when(F.isnotnull(REJECT_REASON), F.col("_line"))
    )
    return ValidatedRows(result_df.drop("_line", "_fields"))
