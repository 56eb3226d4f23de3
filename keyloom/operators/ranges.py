"""Point-in-range join that finds the maximum value per point using only equi-joins.

For a key with few ranges, each point is compared with every range. For a hot key, that would be a
Cartesian product, so the axis is indexed as a tree of aligned buckets with a fan-out of 16. The
tree height is bounded by the widest range and by the extent of the key's points. Each range emits
at most two segments per level, under the parent buckets at its two ends, and each point joins only
to its own ancestors. The cost is linear in the number of points and ranges, regardless of width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from keyloom.functions.clock import instant_micros
from keyloom.functions.columns import null_to_zero
from keyloom.operators.joins import splittable_join
from keyloom.operators.series import Series

_LEVEL_BITS = 4
_LAST_CHILD = 2**_LEVEL_BITS - 1
_TOP_SHIFT = 64 - _LEVEL_BITS
_TREE_RANGE_THRESHOLD = 16


def max_over_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    axis_col: str,
    value_col: str,
) -> DataFrame:
    """Return each covered point once, with the maximum value of the ranges that contain it.

    Args:
        points: Has the join keys ``on`` and ``axis_col``. All columns together identify a point.
        ranges: Has the join keys ``on``, ``value_col``, and the inclusive bounds ``_low`` and
            ``_high``, which have the same type as ``axis_col``.
    """
    point_cols = points.columns
    ranges = ranges.where(F.col("_low") <= F.col("_high"))
    points, ranges = _encode_axis_as_bigint(points, ranges, on, axis_col)
    tree_bounds = _compute_tree_bounds(points, ranges, on)
    clipped_bounds = {
        "_low": F.greatest("_low", "_least"),
        "_high": F.least("_high", "_most"),
    }
    ranges = splittable_join(ranges, tree_bounds, on).withColumns(clipped_bounds)
    ancestors = (
        _explode_levels(splittable_join(points, tree_bounds.select(*on, "_top"), on))
        .withColumn("_unit", _shift_right(F.col("_at")))
        .withColumn("_parent", _parent_of(F.col("_unit")))
    )
    return (
        splittable_join(
            ancestors,
            _decompose_ranges(ranges, on, value_col),
            [*on, "_shift", "_parent"],
        )
        .where(F.col("_unit").between(F.col("_first"), F.col("_last")))
        .groupBy(*point_cols)
        .agg(F.max(value_col).alias(value_col))
    )


def _compute_tree_bounds(
    points: DataFrame, ranges: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Compute each key's point bounds (``_least``, ``_most``) and top tree level (``_top``).

    Only keys with both points and ranges are returned. ``_top`` is null for a key with too few
    ranges to need a tree.
    """

    def width_bits(high: Column, low: Column) -> Column:
        return F.least(F.length(F.bin(F.try_subtract(high, low))), F.lit(_TOP_SHIFT))

    widths = ranges.select(
        *on, width_bits(F.col("_high"), F.col("_low")).alias("_bits")
    )
    min_pos = F.min("_at")
    max_pos = F.max("_at")
    n_ranges = F.count("_bits")
    # A bucket wider than a range cannot fit inside it, so higher levels are not needed.
    top = F.when(
        n_ranges > _TREE_RANGE_THRESHOLD,
        F.least(F.max("_bits"), width_bits(max_pos, min_pos)),
    )
    return (
        points.select(*on, "_at")
        .unionByName(widths, allowMissingColumns=True)
        .groupBy(*on)
        .agg(
            min_pos.alias("_least"),
            max_pos.alias("_most"),
            top.alias("_top"),
            n_ranges.alias("_n"),
        )
        .where("_n > 0 AND _least IS NOT NULL")
    )


def _decompose_ranges(
    ranges: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """Split each range into leading and trailing segments of fully covered buckets per level.

    Identical segments are merged, so a parent has at most one segment per pair of its 16 children.
    """
    low, high, first, last = (
        F.col(name) for name in ("_low", "_high", "_first", "_last")
    )
    offset_mask = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_shift")) - 1
    )
    start_unaligned = (low.bitwiseAND(offset_mask) != 0).cast("long")
    end_unaligned = (high.bitwiseAND(offset_mask) != offset_mask).cast("long")
    child_mask = F.when(F.isnotnull("_top"), _LAST_CHILD)
    leading_segment = F.struct(
        first, F.least(last, first.bitwiseOR(child_mask)).alias("_last")
    )
    last_parent_start = last.bitwiseAND(F.bitwise_not(child_mask))
    trailing_segment = F.struct(
        F.greatest(first, last_parent_start).alias("_first"), last
    )
    return (
        _explode_levels(ranges)
        .withColumn("_first", _shift_right(low) + start_unaligned)
        .withColumn("_last", _shift_right(high) - end_unaligned)
        .where(first <= last)
        .select(
            *on,
            value_col,
            "_top",
            "_shift",
            F.inline(F.array(leading_segment, trailing_segment)),
        )
        .groupBy(*on, "_shift", _parent_of(first).alias("_parent"), "_first", "_last")
        .agg(F.max(value_col).alias(value_col))
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    """Repeat each row per level up to ``_top``. A level's buckets span 2 ** ``_shift`` values."""
    shifts = F.sequence(F.lit(0), null_to_zero("_top"), F.lit(_LEVEL_BITS))
    return df.withColumn("_shift", F.explode(shifts))


def _parent_of(bucket: Column) -> Column:
    """Return the parent bucket. For a key without a tree, all buckets share parent 0."""
    return F.when(F.isnull("_top"), 0).otherwise(F.shiftright(bucket, _LEVEL_BITS))


def _shift_right(value: Column) -> Column:
    return F.call_function("shiftright", value, F.col("_shift"))


def _encode_axis_as_bigint(
    points: DataFrame, ranges: DataFrame, on: Sequence[str], axis_col: str
) -> tuple[DataFrame, DataFrame]:
    """Encode point positions (``_at``) and range bounds as bigints, preserving sort order."""
    axis_type = points.schema[axis_col].dataType
    if isinstance(axis_type, (IntegralType, DateType, TimestampType, TimestampNTZType)):
        bounds = {name: instant_micros(ranges, name) for name in ("_low", "_high")}
        return points.withColumn(
            "_at", instant_micros(points, axis_col)
        ), ranges.withColumns(bounds)

    # Strings and other types have no direct bigint encoding, so rank the values within each key.
    endpoints = ranges.select(*on, F.explode(F.array("_low", "_high")).alias("_value"))
    distinct_values = endpoints.union(points.select(*on, axis_col)).distinct()
    ranks = Series.of(distinct_values, on, ["_value"]).numbered("_rank").to_df()

    def add_rank(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        joined = splittable_join(
            df.withColumn("_value", F.col(input_col)), ranks, [*on, "_value"]
        )
        return joined.withColumn(output_col, F.col("_rank")).drop("_value", "_rank")

    return add_rank(points, axis_col, "_at"), add_rank(
        add_rank(ranges, "_low", "_low"), "_high", "_high"
    )
