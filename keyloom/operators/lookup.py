"""Lookup joins that enrich each input row with the matching data from a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import ColumnOrName, as_column, literal
from keyloom.functions.nested import contains_map
from keyloom.functions.tokens import token
from keyloom.keys import ColumnNames
from keyloom.operators import estimates
from keyloom.operators.estimates import dwarfs
from keyloom.operators.joins import splittable_join
from keyloom.operators.series import Series
from keyloom.operators.slots import Side, Summary, coalesce_slot, table_of, to_slots
from keyloom.table import KeyedTable

JOIN_TYPES = ("inner", "left")
MAX_PUSHED_KEYS = 1000
# Size, in 64-bit words, of the bitmap filter used when there are too many keys to broadcast.
_BITMAP_WORDS = 2**20

KeyValues = ColumnOrName | Sequence[ColumnOrName]


def lookup(
    rows: DataFrame,
    table: Side,
    *,
    on: ColumnNames | None = None,
    key: KeyValues | None = None,
    how: str = "inner",
    into: str = "found",
) -> DataFrame:
    """Look up each input row in ``table`` and add the result as the column ``into``.

    Each input row, including duplicates, produces at most one output row.

    A full-key lookup returns the stored row's selected columns as a struct, or null if unmatched.
    A prefix lookup returns an array of such structs in clustering order, capped by the table's
    limit and empty if unmatched. A :class:`Summary` returns its aggregates, or null if unmatched.

    The cost scales with the input: a much larger table is filtered by the input's keys at scan
    time, and arrays are collected only for the requested keys.

    Args:
        on: The table's join columns, a key prefix that includes the partition key. Defaults to
            the full key.
        key: Columns or expressions of ``rows`` with the values to look up. Defaults to the columns
            named in ``on``. A key containing a null never matches.
        how: ``'inner'`` drops unmatched rows and ``'left'`` keeps them.
    """
    base_table = table_of(table)
    prefix = base_table.key.join_prefix(on)
    join_keys = _key_values(key, prefix)
    _validate_lookup_args(rows, how, into)
    probe_df = rows.withColumns(join_keys)
    null_key_df = None
    # Spark cannot split a hot key across buckets, so use them only if the input is also bucketed.
    is_colocated = base_table.bucketed and estimates.is_bucketed(rows)
    if not (
        is_colocated or estimates.fits_broadcast(base_table.rows)
    ) and estimates.is_deterministic(probe_df):
        table = _prune_side(table, probe_df.select(*join_keys).toDF(*prefix))
        if how == "left" and not estimates.needs_shuffle(probe_df):
            # Null keys bypass the join: they never match and would all be shuffled to one task.
            has_null = F.array_contains(F.array(*map(F.isnull, join_keys)), True)
            probe_df, null_key_df = probe_df.where(~has_null), probe_df.where(has_null)
    join = probe_df.join if is_colocated else partial(splittable_join, probe_df)
    joined_df = join(
        to_slots(table, prefix).toDF(*join_keys, into), list(join_keys), how
    )
    if null_key_df is not None:
        joined_df = joined_df.unionByName(null_key_df, allowMissingColumns=True)
    return joined_df.select(*rows.columns, coalesce_slot(joined_df, into))


def lookup_by_code(
    rows: DataFrame,
    table: Side,
    make_key: Callable[[pd.DataFrame], pd.DataFrame],
    input_cols: Sequence[str],
    *,
    on: ColumnNames | None = None,
    how: str = "inner",
    into: str = "found",
    key_into: str = "lookup_key",
) -> DataFrame:
    """Run a :func:`lookup` on a key computed by a Python function and stored in ``key_into``.

    ``make_key`` receives batches of rows with the columns ``input_cols``. It must return a pandas
    DataFrame of the same length with one column per key column, in key order.
    """
    base_table = table_of(table)
    prefix = list(base_table.key.join_prefix(on))

    @F.pandas_udf(base_table.rows.select(*prefix).schema.toNullable())
    def compute_key(batch: pd.DataFrame) -> pd.DataFrame:
        return make_key(batch).set_axis(prefix, axis="columns")

    keyed_df = rows.withColumn(key_into, compute_key(F.struct(*input_cols)))
    key = [F.col(key_into)[name] for name in prefix]
    return lookup(keyed_df, table, on=prefix, key=key, how=how, into=into)


def lookup_as_of(
    rows: DataFrame,
    table: KeyedTable,
    at: ColumnOrName,
    *,
    key: KeyValues | None = None,
    how: str = "left",
    into: str = "found",
    once_by: str | None = None,
) -> DataFrame:
    """Attach the span's latest stored row at or before ``at``, ordered by the last key column.

    Input and stored rows are sorted together and the latest stored row is forward-filled, so the
    cost scales with the sum of the row counts rather than their product, even within a hot key.

    Args:
        key: The values that identify the span. Defaults to the columns named in the span prefix.
        once_by: An id column to deduplicate on. Input rows with the same id produce one row.
    """
    prefix = table.key.span_prefix()
    join_keys = _key_values(key, prefix)
    _validate_lookup_args(rows, how, into)
    hashable_cols = [
        field.name for field in rows.schema if not contains_map(field.dataType)
    ]
    probe_df = rows.select(
        *[value.alias(name) for name, value in join_keys.items()],
        as_column(at).alias("_at"),
        F.lit(True).alias("_is_probe"),
        (F.col(once_by) if once_by else F.xxhash64(*hashable_cols)).alias("_tie"),
        F.struct(*rows.columns).alias("_input"),
    )
    stored_df = table.rows.select(
        *table.key.columns, F.lit(False), F.struct(*table.selection)
    )
    stored_df = stored_df.toDF(*join_keys, "_at", "_is_probe", "_stored")

    deduped_df = probe_df.dropDuplicates(["_tie"]) if once_by else probe_df
    timeline, raw_timeline = (
        stored_df.unionByName(df, True) for df in (deduped_df, probe_df)
    )
    series = Series.of(
        timeline, list(join_keys), ["_at", "_is_probe", "_tie"], like=raw_timeline
    )
    result_df = series.filled_forward(into, "_stored").to_df().where("_is_probe")
    return (result_df if how == "left" else result_df.where(F.isnotnull(into))).select(
        "_input.*", into
    )


def narrowed_to(
    table: KeyedTable, rows: DataFrame, key: KeyValues | None = None
) -> KeyedTable:
    """Prune a large table to the partition keys referenced by ``rows`` before a lookup.

    The table is filtered at scan time instead of being shuffled in full. Up to ``MAX_PUSHED_KEYS``
    keys are pushed down to the file scan, so a table stored in key order skips nearly all its
    files. If there are too many keys to broadcast, a fixed-size bitmap filter is used, which allows
    a few false positives. A table that is not much larger than the key set is returned unchanged.
    """
    partition_cols = table.key.partition
    keys_df = (
        rows.select(*_key_values(key, partition_cols).values())
        .toDF(*partition_cols)
        .distinct()
    )
    if not dwarfs(table.rows, keys_df):
        return (
            _filter_by_bitmap(table, keys_df)
            if estimates.is_much_larger(table.rows, keys_df)
            else table
        )
    collected_keys = keys_df.limit(MAX_PUSHED_KEYS + 1).toArrow()
    if collected_keys.num_rows <= MAX_PUSHED_KEYS:
        for name in partition_cols:
            values = collected_keys[name].drop_null().unique().to_pylist()
            table = table.where(F.col(name).isin([literal(value) for value in values]))
    pruned_df = table.rows.join(keys_df, list(partition_cols), "left_semi")
    return replace(table, rows=pruned_df.select(*table.rows.columns))


def filter_by_keys(
    table: KeyedTable, keys: DataFrame, on: ColumnNames | None = None
) -> KeyedTable:
    """Keep exactly the rows whose key prefix ``on`` (by default the full key) is in ``keys``."""
    prefix = table.key.join_prefix(on)
    distinct_keys = keys.select(*prefix).distinct()
    rows = splittable_join(
        narrowed_to(table, keys).rows, distinct_keys, prefix, "left_semi"
    )
    return replace(table, rows=rows.select(*table.rows.columns))


def _prune_side(side: Side, keys: DataFrame) -> Side:
    """Prune a table or summary to the data needed to look up ``keys``.

    Summaries and limits reduce each key's rows before any shuffle, so an exact semi-join, which
    may shuffle those rows, is only worthwhile when collecting arrays without a limit.
    """
    if isinstance(side, Summary):
        return Summary(narrowed_to(side.table, keys), **side.aggregates)
    is_unbounded = side.key.after(tuple(keys.columns)) and side.row_limit is None
    return (
        filter_by_keys(side, keys, keys.columns)
        if is_unbounded
        else narrowed_to(side, keys)
    )


def _filter_by_bitmap(table: KeyedTable, keys_df: DataFrame) -> KeyedTable:
    """Keep the partitions whose token's bit is set in a bitmap built from ``keys_df``."""
    key_token = token(
        *[F.col(name).try_cast(table.column_type(name)) for name in table.key.partition]
    )
    word_index = F.pmod(F.shiftright(key_token, 6), F.lit(_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_token.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return replace(
        table, rows=table.rows.join(F.broadcast(bitmap), is_set, "left_semi")
    )


def _key_values(key: KeyValues | None, prefix: tuple[str, ...]) -> dict[str, Column]:
    """Return the lookup key expressions under temporary names that avoid input name collisions."""
    values = prefix if key is None else [key] if isinstance(key, (str, Column)) else key
    if len(values) != len(prefix):
        raise ValueError(
            f"Columns {list(prefix)} need {len(prefix)} values, not {len(values)}"
        )
    return {f"_key_{index}": as_column(value) for index, value in enumerate(values)}


def _validate_lookup_args(rows: DataFrame, how: str, into: str) -> None:
    if how not in JOIN_TYPES:
        raise ValueError(f"A lookup is one of {JOIN_TYPES}, not {how!r}")
    if into in rows.columns:
        raise ValueError(f"The input already has a column {into!r}")
