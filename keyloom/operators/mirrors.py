"""Compare and merge two replicas of a table that has one write timestamp per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import quoted
from keyloom.functions.nested import comparable_sql
from keyloom.operators.coscan import coscan
from keyloom.table import KeyedTable


def reconcile(
    main: KeyedTable, mirror: KeyedTable, write_ts: str = "write_ts"
) -> DataFrame:
    """Return one row per key where the replicas differ, ignoring the write timestamp.

    ``verdict`` is ``'only_main'``, ``'only_mirror'`` or ``'changed'``. For changed rows,
    ``changed_cols`` lists the differing columns and ``newer`` is ``'main'``, ``'mirror'`` or
    ``'tie'``. Comparisons are null-safe and ignore the order of map entries.
    """
    in_both = F.isnotnull("main") & F.isnotnull("mirror")
    diff_exprs = []
    for name in _compared_columns(main, write_ts):
        main_value, mirror_value = _comparable_pair(main, name)
        diff_exprs.append(F.when(in_both & ~main_value.eqNullSafe(mirror_value), name))
    main_ts = F.col("main")[write_ts]
    mirror_ts = F.col("mirror")[write_ts]
    verdict = F.when(in_both, "changed").when(F.isnull("mirror"), "only_main")
    newer = F.when(main_ts > mirror_ts, "main").when(main_ts < mirror_ts, "mirror")
    return (
        _align_replicas(main, mirror)
        .select(
            *main.key.columns,
            verdict.otherwise("only_mirror").alias("verdict"),
            F.array_compact(F.array(*diff_exprs).cast("array<string>")).alias(
                "changed_cols"
            ),
            newer.when(in_both, "tie").alias("newer"),
        )
        .where((F.col("verdict") != "changed") | (F.size("changed_cols") > 0))
    )


def repair(
    main: KeyedTable, mirror: KeyedTable, write_ts: str = "write_ts"
) -> DataFrame:
    """Merge the replicas using last-write-wins and return the columns of ``main``.

    The newer row is kept in full. Timestamp ties are resolved per column: null takes precedence,
    then the greater value. This makes the merge commutative and idempotent.
    """
    main_ts = F.col("main")[write_ts]
    mirror_ts = F.col("mirror")[write_ts]
    merged_cols = {write_ts: F.greatest(main_ts, mirror_ts)}
    for name in _compared_columns(main, write_ts):
        main_value = F.col("main")[name]
        mirror_value = F.col("mirror")[name]
        main_sort_key, mirror_sort_key = _comparable_pair(main, name)
        merged_cols[name] = (
            F.when(F.isnull("mirror") | (main_ts > mirror_ts), main_value)
            .when(F.isnull("main") | (main_ts < mirror_ts), mirror_value)
            .when(main_sort_key >= mirror_sort_key, main_value)
            .when(main_value.isNotNull(), mirror_value)
        )
    return (
        _align_replicas(main, mirror)
        .withColumns(merged_cols)
        .select(*main.rows.columns)
    )


def _align_replicas(main: KeyedTable, mirror: KeyedTable) -> DataFrame:
    value_cols = main.value_columns
    if sorted(value_cols) != sorted(mirror.value_columns):
        raise ValueError(
            f"The copies hold different columns: {value_cols}, {mirror.value_columns}"
        )
    sides = main.named("main").select(*value_cols), mirror.named("mirror").select(
        *value_cols
    )
    return coscan(*sides).to_df()


def _compared_columns(table: KeyedTable, write_ts: str) -> list[str]:
    return [name for name in table.value_columns if name != write_ts]


def _comparable_pair(table: KeyedTable, name: str) -> list[Column]:
    dtype = table.column_type(name)
    return [
        F.expr(comparable_sql(f"{side}.{quoted(name)}", dtype))
        for side in ("main", "mirror")
    ]
