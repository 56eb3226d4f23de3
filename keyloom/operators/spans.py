"""Operations on spans: groups of rows that share a primary key prefix, in clustering order.

The prefix is passed as ``by`` and defaults to all key columns except the last.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from keyloom.functions.columns import (
    first_non_null,
    last_non_null,
    integer_divide,
    nan_to_null,
)
from keyloom.keys import ColumnNames
from keyloom.operators.joins import splittable_join
from keyloom.operators.series import Series
from keyloom.operators.slots import collect_in_order, apply_limit, to_slots
from keyloom.session import materialize
from keyloom.table import KeyedTable


def spans(
    table: KeyedTable, by: ColumnNames | None = None, into: str = "rows"
) -> DataFrame:
    """Return one row per span, with the selected columns collected into an array of structs.

    If a span may be too large for a single array, use :func:`span_pages`.
    """
    prefix = table.key.span_prefix(by)
    return to_slots(table, prefix).toDF(*prefix, into)


def span_pages(
    table: KeyedTable, page_rows: int, by: ColumnNames | None = None, into: str = "rows"
) -> DataFrame:
    """Split each span into consecutive pages of ``page_rows`` rows. ``page_no`` is zero-based."""
    if page_rows < 1:
        raise ValueError(f"A page holds at least one row, not {page_rows}")
    prefix = table.key.span_prefix(by)
    series = Series.of(apply_limit(table, prefix), prefix, table.key.after(prefix))
    df = series.numbered("_pos").to_df()
    page = collect_in_order(df, F.struct(*table.selection), ["_pos"])
    return df.groupBy(*prefix, integer_divide("_pos", page_rows).alias("page_no")).agg(
        page.alias(into)
    )


def describe_spans(table: KeyedTable, by: ColumnNames | None = None) -> DataFrame:
    """Compute summary statistics for each span without collecting its rows.

    Returns ``n_rows``, plus ``first_C`` and ``last_C`` for each key column C that orders the span.
    For each value column C, ``C_filled`` counts the values that are neither null nor NaN, and
    ``first_C`` and ``last_C`` are the first and last of them. Unused statistics are not computed.
    """
    prefix = table.key.span_prefix(by)
    order = table.key.after(prefix)
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    agg_exprs = [F.count("*").alias("n_rows")]
    for name in (*order, *table.value_columns):
        is_float = isinstance(table.column_type(name), (FloatType, DoubleType))
        value = nan_to_null(name) if is_float else F.col(name)
        if name not in order:
            agg_exprs.append(F.count(value).alias(f"{name}_filled"))
        agg_exprs.append(first_non_null(value, sort_key).alias(f"first_{name}"))
        agg_exprs.append(last_non_null(value, sort_key).alias(f"last_{name}"))
    return apply_limit(table, prefix).groupBy(*prefix).agg(*agg_exprs)


def apply_to_spans(
    table: KeyedTable,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    by: ColumnNames | None = None,
    frame_rows: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each span as a pandas DataFrame, sorted and indexed by the key.

    Each span must fit in a single worker's memory. For larger spans, use
    :func:`keyloom.operators.aggregates.aggregate_spans` or
    :func:`keyloom.operators.folds.fold_spans`. Alternatively, if ``func`` can process chunks of a
    span independently, set ``frame_rows`` to split spans into consecutive chunks of that many rows,
    which may run in different tasks.
    """
    prefix = table.key.span_prefix(by)
    index_cols = list(table.key.columns)
    df = with_key_columns(table, apply_limit(table, prefix))
    columns, grouped = df.columns, df.groupBy(*prefix)
    if frame_rows is not None:
        if frame_rows < 1:
            raise ValueError(f"A frame holds at least one row, not {frame_rows}")
        df = Series.of(df, prefix, table.key.after(prefix)).numbered("_frame").to_df()
        df = df.withColumn("_frame", integer_divide("_frame", frame_rows))
        grouped = df.groupBy(*prefix, "_frame")

    def apply_to_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return func(pdf[columns].set_index(index_cols).sort_index())

    return grouped.applyInPandas(apply_to_group, schema)


def span_medians(
    table: KeyedTable, value_col: str, by: ColumnNames | None = None
) -> DataFrame:
    """Compute each span's exact ``median`` of the non-null values in ``value_col``.

    For an even count, returns the lower of the two middle values. The median is derived from a
    histogram, so no span is collected or sorted in a single task.
    """
    prefix = table.key.span_prefix(by)
    counts = (
        apply_limit(table, prefix)
        .dropna(subset=value_col)
        .groupBy(*prefix, value_col)
        .count()
    )
    counts = materialize(counts, "histogram")
    running_counts = (
        Series.of(counts, prefix, value_col).running_sum("_n_up_to", "count").to_df()
    )
    totals = counts.groupBy(*prefix).agg(F.sum("count").alias("_n_values"))
    upper_half = splittable_join(running_counts, totals, prefix).where(
        "2 * _n_up_to >= _n_values"
    )
    return upper_half.groupBy(*prefix).agg(F.min(value_col).alias("median"))


def with_key_columns(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Select the table's key columns from ``df``, followed by its other selected columns."""
    named_exprs = zip(df.select(*table.selection).columns, table.selection)
    key_cols = table.key.columns
    return df.select(
        *key_cols, *[expr for name, expr in named_exprs if name not in key_cols]
    )
