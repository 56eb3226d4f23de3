"""For each row, count the preceding rows in its span with a greater value (inversion counting).

This is equivalent to a count over a self-join on two inequalities, but uses merge sort to avoid
generating the pairs: when two sorted runs are merged, a row from the later run moves forward by
exactly the number of greater rows in the earlier run.

An oversized span is split along two axes: into blocks by sort order and into bands by value. A
preceding greater row is then in the same band, in a higher band of the same block, or in a higher
band of an earlier block. Bounded-size merge sorts count the first two cases, and the row counts of
the grid cells give the third.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.columns import null_to_zero
from keyloom.keys import ColumnNames
from keyloom.operators.batches import rebatch_by_group
from keyloom.operators.blocks import BLOCK, SPLIT_KEY, find_split_points
from keyloom.operators.slots import apply_limit
from keyloom.table import KeyedTable

_BAND = "_band"
_CELL = [SPLIT_KEY, BLOCK, _BAND]


def count_greater_before(
    table: KeyedTable, value: str, by: ColumnNames | None = None
) -> DataFrame:
    """Return the selected columns with the counts ``n_earlier`` and ``n_greater``.

    ``n_earlier`` counts the preceding rows in the span, and ``n_greater`` those among them with a
    greater ``value``, which can be of any orderable type. Ties are not counted, and a null is
    neither greater nor less than any value.
    """
    prefix = table.key.span_prefix(by)
    order = table.key.after(prefix)
    rows = apply_limit(table, prefix)
    n_earlier = F.col("_place")
    n_greater = F.col("_n_greater")
    groups = prefix

    block_splits = find_split_points(rows, prefix, order)
    band_splits = block_splits and find_split_points(rows, prefix, [value, *order])
    if band_splits:
        rows = block_splits.assign(
            band_splits.assign(rows).drop(SPLIT_KEY).withColumnRenamed(BLOCK, _BAND)
        )
        unsplit_df = rows.where(F.isnull(SPLIT_KEY)).withColumn(_BAND, F.lit(0))
        split_df = _add_cross_band_counts(rows.where(F.isnotnull(SPLIT_KEY)), order)
        rows = unsplit_df.unionByName(split_df, allowMissingColumns=True)
        groups = (*prefix, _BAND)
        n_earlier = F.coalesce("_n_before", n_earlier)
        n_greater = n_greater + null_to_zero("_n_above")
    return _count_preceding_greater(rows, groups, order, value).select(
        *table.selection,
        n_earlier.cast("long").alias("n_earlier"),
        F.when(F.isnull(value), 0).otherwise(n_greater).alias("n_greater"),
    )


def greater_before(ranks: np.ndarray) -> np.ndarray:
    """Count the greater elements that precede each element of a permutation."""
    positions = np.arange(len(ranks))
    sorted_indices = positions
    counts = np.zeros(len(ranks), np.int64)
    run_length = 1
    while run_length < len(ranks):
        run_length *= 2
        # The stable sort detects the sorted runs and merges each pair in linear time.
        merge_order = np.argsort(
            positions // run_length * len(ranks) + ranks[sorted_indices], kind="stable"
        )
        sorted_indices = sorted_indices[merge_order]
        counts[sorted_indices] += np.maximum(merge_order - positions, 0)
    return counts


def _count_preceding_greater(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``_place`` (index in the group) and ``_n_greater`` (count of preceding greater rows)."""
    window = Window.partitionBy(*groups)

    def count_inversions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_group(batches, "_opens"):
            # Offset each group's ranks above the previous group's so one sort handles all groups.
            group_offsets = np.arange(len(chunk)) - chunk["_place"].to_numpy()
            counts = greater_before(group_offsets + chunk["_rank"].to_numpy())
            yield from chunk.append_column("_n_greater", [counts]).to_batches()

    ranked_df = (
        rows.withColumn("_rank", F.row_number().over(window.orderBy(value, *order)) - 1)
        .withColumn("_place", F.row_number().over(window.orderBy(*order)) - 1)
        .withColumn("_opens", F.col("_place") == 0)
        .sortWithinPartitions(*groups, *order)
    )
    schema = ranked_df.schema.toNullable().add("_n_greater", "long")
    return ranked_df.mapInArrow(count_inversions, schema).drop("_rank", "_opens")


def _add_cross_band_counts(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_n_before`` (preceding rows in the span) and ``_n_above`` (those in higher bands)."""
    joined_df = _count_preceding_greater(rows, [SPLIT_KEY, BLOCK], order, _BAND).join(
        _compute_cell_prefix_counts(rows), _CELL
    )
    n_before = (F.col("_n_before") + F.col("_place")).alias("_n_before")
    n_above = (F.col("_n_above") + F.col("_n_greater")).alias("_n_above")
    return joined_df.select(*rows.columns, n_before, n_above)


def _compute_cell_prefix_counts(rows: DataFrame) -> DataFrame:
    """Per cell, count rows in earlier blocks (``_n_before``) and their higher bands (``_n_above``).

    Each window runs along one axis of the grid, so its size depends only on the number of blocks
    or bands.
    """
    cells_df = rows.groupBy(*_CELL).agg(F.count("*").alias("n"))
    band_window = Window.partitionBy(SPLIT_KEY, BLOCK).orderBy(F.desc(_BAND))
    lower_bands = F.sequence(
        F.lead(_BAND, default=-1).over(band_window), F.col(_BAND) - 1
    )
    higher_counts_df = cells_df.withColumns(
        {"n": F.sum("n").over(band_window), "bands": lower_bands}
    )
    higher_counts_df = higher_counts_df.select(
        SPLIT_KEY, BLOCK, F.explode("bands").alias(_BAND), "n"
    )

    def sum_preceding_blocks(*by: str) -> Column:
        window = Window.partitionBy(SPLIT_KEY, *by).orderBy(BLOCK)
        return null_to_zero(
            F.sum("n").over(window.rangeBetween(Window.unboundedPreceding, -1))
        )

    prefix_counts_df = higher_counts_df.unionByName(
        cells_df.drop("n"), allowMissingColumns=True
    )
    prefix_counts_df = prefix_counts_df.withColumn(
        "_n_above", sum_preceding_blocks(_BAND)
    ).where("n IS NULL")
    blocks_df = cells_df.groupBy(SPLIT_KEY, BLOCK).agg(F.sum("n").alias("n"))
    blocks_df = blocks_df.select(
        SPLIT_KEY, BLOCK, sum_preceding_blocks().alias("_n_before")
    )
    return prefix_counts_df.drop("n").join(blocks_df, [SPLIT_KEY, BLOCK])
