"""Skew-tolerant window functions over each key's ordered rows.

A standard window sends all rows of a key to one task. Here, hot keys are split into blocks that
are windowed independently, and state is propagated across blocks through a carry table with one
row per block. Results match the standard window, and without hot keys so does the query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyloom.functions.columns import ColumnOrName, as_column, null_to_zero
from keyloom.keys import ColumnNames, as_column_names
from keyloom.operators.blocks import BLOCK, SPLIT_KEY, find_split_points
from keyloom.operators.slots import collect_in_order, top_per_group
from keyloom.session import materialize, small_frame
from keyloom.table import KeyedTable

_CARRY = "_carry"
_RANK = "_edge_rank"


@dataclass(frozen=True, eq=False)
class Series:
    """Rows partitioned on ``by`` and sorted ascending on ``order``. Construct with ``of``.

    The input is evaluated more than once, so it must be deterministic.
    """

    rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: ColumnNames,
        order: ColumnNames,
        block_rows: int | None = None,
        like: DataFrame | None = None,
    ) -> Series:
        """Create a series from ``df``, detecting hot keys and splitting them into blocks.

        Args:
            block_rows: Target rows per block. The default depends on the input and the cluster.
            like: A DataFrame with a similar distribution that is cheaper to sample, such as the
                input before deduplication.
        """
        by = as_column_names(by)
        order = as_column_names(order)
        if not by or not order:
            raise ValueError(
                "A series needs columns to group by and columns to order by"
            )
        splits = find_split_points(df if like is None else like, by, order, block_rows)
        return cls(
            splits.assign(df) if splits else df, by, order, is_cut=splits is not None
        )

    @classmethod
    def of_spans(cls, table: KeyedTable, by: ColumnNames | None = None) -> Series:
        """Create a series from the spans of a keyed table, in clustering order."""
        prefix = table.key.span_prefix(by)
        return cls.of(table.rows, prefix, table.key.after(prefix))

    @property
    def block_columns(self) -> tuple[str, ...]:
        """The columns that uniquely identify a block."""
        return (*self.by, SPLIT_KEY, BLOCK) if self.is_cut else self.by

    def in_block(self) -> WindowSpec:
        """Return an ordered window spec partitioned by block."""
        return Window.partitionBy(*self.block_columns).orderBy(*self.order)

    def to_df(self) -> DataFrame:
        """Return the rows with all added columns, dropping the internal block columns."""
        return self.rows.drop(SPLIT_KEY, BLOCK)

    def where(self, condition: Column) -> Series:
        """Filter rows by ``condition``, preserving their block assignments."""
        return replace(self, rows=self.rows.where(condition))

    def numbered(self, output_col: str) -> Series:
        """Add a zero-based row number within each key."""
        counted = self.running_sum(output_col, F.lit(1))
        return replace(
            self, rows=counted.rows.withColumn(output_col, F.col(output_col) - 1)
        )

    def running_sum(self, output_col: str, value: ColumnOrName) -> Series:
        """Add the running sum of ``value``, including the current row. Nulls count as 0."""
        return self.running_sums({output_col: value})

    def running_sums(self, values: Mapping[str, ColumnOrName]) -> Series:
        """Add multiple running sums that share one window and one carry table."""
        window = _up_to(self.in_block(), 0)
        local = self._with(
            {c: null_to_zero(F.sum(value).over(window)) for c, value in values.items()}
        )
        if not self.is_cut:
            return local
        carry_df = self._of_earlier_blocks(F.sum, values)
        return local._with(
            {c: F.col(c) + null_to_zero(F.col(_CARRY)[c]) for c in values}, carry_df
        )

    def highest_before(self, output_col: str, value: ColumnOrName) -> Series:
        """Add the running maximum of ``value``, excluding the current row."""
        local = self._with({output_col: F.max(value).over(_up_to(self.in_block(), -1))})
        if not self.is_cut:
            return local
        carry_df = self._of_earlier_blocks(F.max, {output_col: value})
        return local._with(
            {output_col: F.greatest(output_col, F.col(_CARRY)[output_col])}, carry_df
        )

    def mean(self, output_col: str, value: ColumnOrName) -> Series:
        """Add the mean of ``value`` over all rows with the same key."""
        local = self._with(
            {output_col: F.avg(value).over(Window.partitionBy(*self.block_columns))}
        )
        if not self.is_cut:
            return local
        key_means = self._cut_rows().groupBy(SPLIT_KEY).agg(F.avg(value).alias(_CARRY))
        return local._with({output_col: F.coalesce(_CARRY, output_col)}, key_means)

    def filled_forward(self, output_col: str, value: ColumnOrName) -> Series:
        """Forward-fill ``value`` using the last non-null value at or before each row."""
        local = self._with(
            {
                output_col: F.last(value, ignorenulls=True).over(
                    _up_to(self.in_block(), 0)
                )
            }
        )
        if not self.is_cut:
            return local
        tails = self._block_ends(value, 1, reverse=False, prefer=F.isnotnull(value))
        carry = F.last(F.get(_CARRY, 0), ignorenulls=True).over(
            _up_to(_cross_block_window(), -1)
        )
        return local._with(
            {output_col: F.coalesce(output_col, _CARRY)},
            tails.withColumn(_CARRY, carry),
        )

    def shifted(self, value: ColumnOrName, offsets: Mapping[str, int]) -> Series:
        """Add lag and lead columns for ``value``. Offset -1 is the previous row and 1 the next."""
        window = self.in_block()
        columns = {
            name: F.lag(value, -offset).over(window) for name, offset in offsets.items()
        }
        if not self.is_cut:
            return self._with(columns)

        # Only rows near a block boundary need values from other blocks.
        row_number = F.row_number().over(window)
        block_size = (
            F.count("*").over(_up_to(window, Window.unboundedFollowing)).cast("int")
        )
        series = self._with(
            {
                **columns,
                "_n_before": row_number - 1,
                "_n_after": block_size - row_number,
            }
        )
        for sign, n_in_block in ((-1, F.col("_n_before")), (1, F.col("_n_after"))):
            steps = {
                name: offset * sign
                for name, offset in offsets.items()
                if offset * sign > 0
            }
            if steps:
                carry_df = self._beyond_block(
                    value, max(steps.values()), reverse=sign > 0
                )
                fallbacks = {
                    name: F.get(_CARRY, n - n_in_block - 1) for name, n in steps.items()
                }
                series = series._with(
                    {c: F.coalesce(c, fallbacks[c]) for c in steps}, carry_df
                )
        return replace(self, rows=series.rows.drop("_n_before", "_n_after"))

    def _with(
        self, columns: dict[str, Column], carry_df: DataFrame | None = None
    ) -> Series:
        df = self.rows
        if carry_df is not None:
            # Materializing gives the carry table a known size, so it is broadcast only if small.
            # In a shuffle join, unsplit keys would skew on their null split key, so hash them.
            join_key = F.coalesce(SPLIT_KEY, F.hash(*self.by).bitwiseOR(-(2**31)))
            carry_df = materialize(
                carry_df.withColumnRenamed(SPLIT_KEY, "_owner"), "carries"
            )
            join_cols = [name for name in carry_df.columns if name != _CARRY]
            joined = df.withColumn("_owner", join_key).join(carry_df, join_cols, "left")
            df = joined.select(*df.columns, _CARRY)
        return replace(self, rows=df.withColumns(columns).drop(_CARRY))

    def _cut_rows(self) -> DataFrame:
        return self.rows.where(F.col(SPLIT_KEY).isNotNull())

    def _of_earlier_blocks(
        self,
        agg_func: Callable[[ColumnOrName], Column],
        values: Mapping[str, ColumnOrName],
    ) -> DataFrame:
        """Return one struct per block, with each value aggregated over all preceding blocks."""
        blocks = self._cut_rows().groupBy(SPLIT_KEY, BLOCK)
        blocks = blocks.agg(
            *[agg_func(value).alias(name) for name, value in values.items()]
        )
        preceding_aggs = [
            agg_func(c).over(_up_to(_cross_block_window(), -1)).alias(c) for c in values
        ]
        return blocks.select(SPLIT_KEY, BLOCK, F.struct(*preceding_aggs).alias(_CARRY))

    def _block_ends(
        self,
        value: ColumnOrName,
        n_rows: int,
        reverse: bool,
        prefer: Column | None = None,
    ) -> DataFrame:
        """Collect each block's last ``n_rows`` values (first if ``reverse``), outermost first."""
        sort_order = [F.asc(name) if reverse else F.desc(name) for name in self.order]
        if prefer is not None:
            sort_order.insert(0, prefer.desc())
        boundary_df = top_per_group(
            self._cut_rows(), [SPLIT_KEY, BLOCK], sort_order, n_rows, _RANK
        )
        values = collect_in_order(boundary_df, as_column(value), [_RANK])
        return boundary_df.groupBy(SPLIT_KEY, BLOCK).agg(values.alias(_CARRY))

    def _beyond_block(
        self, value: ColumnOrName, n_rows: int, reverse: bool
    ) -> DataFrame:
        """Collect the ``n_rows`` values before each block (after if ``reverse``), nearest first."""
        window = _cross_block_window(reverse).rowsBetween(-n_rows, -1)
        nearest = F.slice(
            F.flatten(F.reverse(F.collect_list(_CARRY).over(window))), 1, n_rows
        )
        return self._block_ends(value, n_rows, reverse).withColumn(_CARRY, nearest)


def add_global_position(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str = "pos"
) -> DataFrame:
    """Add a zero-based row number in global sort order.

    Each task numbers its own range partition of a distributed sort. The result is materialized
    because a second sort would sample different boundaries. Each partition is then offset by the
    row count of the preceding partitions.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(id_cols), "sorted")
    # One row per sort partition, which bounds the size of both the collect and the broadcast.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, n_preceding = [], 0
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets.append({"_range": partition_id, "_offset": n_preceding - first_row_id})
        n_preceding += n_rows
    offsets_df = F.broadcast(
        small_frame(df.sparkSession, offsets, "_range int, _offset bigint")
    )
    position = (F.col("_serial") + F.col("_offset")).alias(output_col)
    return sorted_df.join(offsets_df, "_range").select(*df.columns, position)


def add_partition_position(table: KeyedTable, output_col: str = "pos") -> DataFrame:
    """Add each row's place under its partition key in clustering order, from 0."""
    numbered = Series.of_spans(table, table.key.partition).numbered(output_col)
    return numbered.to_df().select(*table.selection, output_col)


def _cross_block_window(reverse: bool = False) -> WindowSpec:
    return Window.partitionBy(SPLIT_KEY).orderBy(F.desc(BLOCK) if reverse else BLOCK)


def _up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
