"""Merge per-sample summary statistics into pooled statistics, independent of merge order."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import ColumnOrName, as_column, is_finite
from keyloom.operators.joins import splittable_join
from keyloom.session import materialize

# Grouping columns are packed into one struct, which makes joins on them null-safe.
_GROUP = "_group"
_RANK_TOLERANCE = 0.0015
_GRID_STEPS = 40
# Columns of a bracket: the search interval for a target quantile, with the fractions of all values
# that are at or below its lower bound and strictly below its upper bound.
_BRACKET = (_GROUP, "level", "n", "_low", "_up_to_low", "_high", "_below_high")


def roll_up(
    summaries: DataFrame,
    by: Sequence[str],
    n: ColumnOrName,
    mean: ColumnOrName,
    stddev: ColumnOrName,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs`` and the pooled ``mean`` and ``stddev`` for each group.

    Each row summarizes a sample of ``n`` values. It contributes to the pooled statistics only if
    ``n`` is positive and both ``mean`` and ``stddev`` are finite.
    """
    mean, stddev = as_column(mean), as_column(stddev)
    is_valid = (as_column(n) > 0) & is_finite(mean) & is_finite(stddev)
    size = F.when(is_valid, as_column(n).cast("double"))
    n_samples = F.count(size)
    n_values = F.sum(size)
    center = F.avg(F.when(is_valid, mean))

    # Subtracting raw sums of squares causes catastrophic cancellation when the variance is small.
    # Covariances are centered on the unweighted mean of means and give both weighted moments about it.
    first_moment = n_samples * F.covar_pop(size, mean)
    second_moment = n_samples * F.covar_pop(size * mean, mean) - center * first_moment
    ss_between = F.greatest(second_moment - first_moment**2 / n_values, F.lit(0.0))
    ss_within = F.sum((size - 1) * stddev**2)
    return summaries.groupBy(*by).agg(
        *extra_aggs,
        (F.sum(size * mean) / n_values).alias("mean"),
        F.when(n_values > 1, F.sqrt((ss_within + ss_between) / (n_values - 1))).alias(
            "stddev"
        ),
    )


def pooled_quantiles(
    summaries: DataFrame,
    by: Sequence[str],
    n: ColumnOrName,
    quantiles: Mapping[float, ColumnOrName],
    target_levels: Sequence[float],
) -> DataFrame:
    """Estimate quantiles of each group's pooled samples, as ``level``, ``n`` and ``value``.

    Each row holds a sample's size ``n`` and its ``quantiles``, keyed by level from 0 to 1. These are
    the knots of a piecewise linear CDF. Rows with non-finite or decreasing knots are dropped. The
    rank error of each result is at most 0.002, even when many values are tied.

    The pooled CDF is evaluated exactly on a grid drawn from the samples' knots. The interval that
    contains a target level is then refined until it is within the rank tolerance or has no knots.
    Every sample keeps its full weight, and each iteration shrinks the intervals by about 40x.
    """
    levels = sorted(quantiles)
    if (levels[0], levels[-1]) != (0, 1):
        raise ValueError("Summaries need quantiles at the levels 0 and 1")
    knots = {level: f"_knot_{i}" for i, level in enumerate(levels)}
    is_valid = F.col("_size") > 0
    for lower, upper in pairwise(knots.values()):
        is_valid &= is_finite(lower) & is_finite(upper) & (F.col(lower) <= F.col(upper))
    samples = summaries.select(
        F.struct(*by).alias(_GROUP),
        as_column(n).alias("_size"),
        *[
            as_column(quantiles[level]).cast("double").alias(name)
            for level, name in knots.items()
        ],
    ).where(is_valid)
    samples = materialize(samples, "samples")

    initial_cols = (
        F.explode(F.lit(list(target_levels))),
        "n",
        *map(F.lit, (-math.inf, 0.0, math.inf, 1.0)),
    )
    brackets = (
        samples.groupBy(_GROUP)
        .agg(F.sum("_size").alias("n"))
        .select(_GROUP, *initial_cols)
    )
    pending, converged = brackets.toDF(*_BRACKET), []
    level, up_to_low, below_high = map(F.col, ("level", "_up_to_low", "_below_high"))
    exceeds_tolerance = below_high - up_to_low > _RANK_TOLERANCE
    needs_refinement = F.col("_had_knots") & (below_high > level) & exceeds_tolerance
    while not converged or not pending.isEmpty():
        brackets = materialize(_narrow_brackets(pending, samples, knots), "brackets")
        pending = brackets.where(needs_refinement).select(*_BRACKET)
        converged.append(brackets.where(~needs_refinement))

    fraction = (level - up_to_low) / (below_high - up_to_low)
    interpolated = F.col("_low") * (1 - fraction) + F.col("_high") * fraction
    value = F.when(below_high <= level, F.col("_high")).otherwise(interpolated)
    final_brackets = reduce(DataFrame.union, converged)
    return final_brackets.select(f"{_GROUP}.*", "level", "n", value.alias("value"))


def _narrow_brackets(
    brackets: DataFrame, samples: DataFrame, knots: Mapping[float, str]
) -> DataFrame:
    """Narrow each bracket to one step of a grid over its knots, if any (see ``_had_knots``)."""
    point, level = F.col("_point"), F.col("level")
    grid_levels = [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]
    grids = (
        splittable_join(samples, brackets, [_GROUP])
        .withColumn("_point", F.explode(F.array(*knots.values())))
        .where((point > F.col("_low")) & (point < F.col("_high")))
        .groupBy(_GROUP, "level")
        .agg(
            F.array_distinct(
                F.percentile_approx(point, grid_levels, 10 * _GRID_STEPS)
            ).alias("_grid")
        )
    )

    def pooled_cdf(compare: Callable[[Column, Column], Column]) -> Column:
        size = F.col("_size").cast("double")
        return F.sum(size * _share(point, knots, compare)) / F.sum(size)

    is_below_level = F.col("_up_to") < level
    bounds = (
        splittable_join(samples, grids, [_GROUP])
        .withColumn("_point", F.explode("_grid"))
        .groupBy(_GROUP, "level", "_point")
        .agg(
            pooled_cdf(operator.ge).alias("_up_to"),
            pooled_cdf(operator.gt).alias("_below"),
        )
        .groupBy(_GROUP, "level")
        .agg(
            F.max(F.when(is_below_level, F.struct("_point", "_up_to"))).alias("_lower"),
            F.min(F.when(~is_below_level, F.struct("_point", "_below"))).alias(
                "_upper"
            ),
        )
    )
    return brackets.join(bounds, [_GROUP, "level"], "left").select(
        *_BRACKET[:3],
        F.coalesce("_lower._point", "_low").alias("_low"),
        F.coalesce("_lower._up_to", "_up_to_low").alias("_up_to_low"),
        F.coalesce("_upper._point", "_high").alias("_high"),
        F.coalesce("_upper._below", "_below_high").alias("_below_high"),
        (F.isnotnull("_lower") | F.isnotnull("_upper")).alias("_had_knots"),
    )


def _share(
    point: Column,
    knots: Mapping[float, str],
    compare: Callable[[Column, Column], Column],
) -> Column:
    """Evaluate a sample's CDF at ``point`` by linear interpolation between its knots."""
    cdf = F.when(compare(point, F.col(knots[1])), 1.0)
    for (start, lower), (end, upper) in reversed(list(pairwise(knots.items()))):
        fraction = (point - F.col(lower)) / (F.col(upper) - F.col(lower))
        cdf = cdf.when(compare(point, F.col(lower)), start + (end - start) * fraction)
    return cdf.otherwise(0.0)
