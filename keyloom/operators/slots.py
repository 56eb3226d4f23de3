"""Aggregate a table to one value per key prefix. Used by spans, lookups and co-scans.

That value, called a *slot*, is one of:

* a struct, if the prefix is the full key;
* an array of structs in clustering order, if the prefix is shorter;
* a struct of aggregates, if the table is wrapped in a :class:`Summary`.

An array is a single value and must fit in memory. For tables with hot keys, use a summary or
limit the scan; both reduce each key's rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keyloom.functions.columns import ColumnOrName, type_of
from keyloom.functions.nested import contains_map, null_to_empty
from keyloom.table import KeyedTable


class Summary:
    """Wraps ``table`` so that a lookup or co-scan returns aggregates instead of a list of rows."""

    def __init__(self, table: KeyedTable, /, **aggregates: Column) -> None:
        if not aggregates:
            raise ValueError("A summary needs at least one aggregate")
        self.table = table
        self.aggregates = aggregates


Side = KeyedTable | Summary


def table_of(side: Side) -> KeyedTable:
    """Return the underlying table for one side of a lookup or co-scan."""
    return side.table if isinstance(side, Summary) else side


def to_slots(side: Side, prefix: tuple[str, ...]) -> DataFrame:
    """Return one row per ``prefix`` value, with the prefix columns followed by the slot."""
    table = table_of(side)
    order = table.key.after(prefix)
    df = apply_limit(table, prefix)
    if isinstance(side, Summary):
        agg_exprs = [expr.alias(name) for name, expr in side.aggregates.items()]
        return df.groupBy(*prefix).agg(F.struct(*agg_exprs))
    row_struct = F.struct(*table.selection)
    if not order:
        return df.select(*prefix, row_struct)
    return df.groupBy(*prefix).agg(collect_in_order(df, row_struct, order))


def apply_limit(table: KeyedTable, prefix: tuple[str, ...]) -> DataFrame:
    """Apply the table's row limit, if any, within each ``prefix`` group."""
    order = table.limit_order(prefix)
    if table.row_limit == 0:
        return table.rows.limit(0)
    if table.row_limit is None or not order:
        return table.rows
    return top_per_group(table.rows, prefix, order, table.row_limit, "_rank").drop(
        "_rank"
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n_rows: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n_rows`` per group, ranked from 1. Each task prunes before the shuffle."""

    def filter_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).where(
            F.col(rank_col) <= n_rows
        )

    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n_rows > int(pushdown_threshold):
        # Spark only pushes down small window group limits, so use a salted pass for larger ones.
        salted = df.withColumn("_salt", F.spark_partition_id())
        df = filter_top_n(salted, *by, "_salt").drop("_salt", rank_col)
    return filter_top_n(df, *by)


def collect_in_order(df: DataFrame, value: Column, order: Sequence[str]) -> Column:
    """Collect ``value`` into an array sorted by the ``order`` columns, preserving nulls."""
    entries = F.collect_list(
        F.struct(F.struct(*order).alias("place"), value.alias("value"))
    )
    if not contains_map(type_of(df, value)):
        return F.sort_array(entries)["value"]

    def compare_sort_keys(left: Column, right: Column) -> Column:
        left_key = left["place"]
        right_key = right["place"]
        return (
            F.when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)
        )

    return F.array_sort(entries, compare_sort_keys)["value"]


def coalesce_slot(df: DataFrame, name: str) -> Column:
    """Replace a null array slot with an empty array after an outer join. Other slots stay null."""
    dtype = df.schema[name].dataType
    return (
        null_to_empty(name, dtype) if isinstance(dtype, ArrayType) else F.col(name)
    ).alias(name)
