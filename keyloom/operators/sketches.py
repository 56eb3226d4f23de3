"""Approximate key statistics from fixed-size sketches, in one pass and without shuffling keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from keyloom.functions.columns import ColumnOrName, null_to_zero, total
from keyloom.functions.tokens import token
from keyloom.operators.screening import check_not_null, screen
from keyloom.session import small_frame

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# 2^18 hashes, or 2 MB, give a standard error of 0.2%.
THETA_BITS = 18
_MERGE_GROUPS = 256
# This many counters per potential hot key keeps the count error below a tenth of the threshold.
_COUNTERS_PER_HOT_KEY = 40


def candidate_key_counts(
    df: DataFrame, candidates: Mapping[str, Sequence[ColumnOrName]]
) -> DataFrame:
    """Per candidate partition key: ``n_rows`` without a null in it, and ``est_keys`` among them."""
    partial_aggs, final_aggs = [], []
    for i, (name, columns) in enumerate(candidates.items()):
        all_non_null = F.least(
            F.lit(True), *[F.isnotnull(column) for column in columns]
        )
        sketch = F.hll_sketch_agg(F.when(all_non_null, token(*columns)), _HLL_BITS)
        partial_aggs += [
            F.count_if(all_non_null).alias(f"rows_{i}"),
            sketch.alias(f"sketch_{i}"),
        ]
        est_keys = null_to_zero(F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{i}")))
        final_aggs.append(F.struct(F.lit(name), total(f"rows_{i}"), est_keys))
    merged = (
        _group_for_partial_merge(df)
        .agg(*partial_aggs)
        .agg(F.array(*final_aggs).alias("candidates"))
    )
    return merged.select(F.inline("candidates")).toDF("candidate", "n_rows", "est_keys")


def hot_keys(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values of ``column`` that account for about ``min_share`` or more of its non-null rows.

    ``est_rows`` estimates a value's row count to within a tenth of ``min_share * total_rows``.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    n_counters = F.lit(math.ceil(_COUNTERS_PER_HOT_KEY / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), n_counters)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    return (
        _group_for_partial_merge(df.where(F.isnotnull(column)))
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy(F.lit(True))
        .agg(merged.alias("sketch"), F.sum("n_rows").alias("total_rows"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
            "total_rows",
        )
        .toDF(column, "est_rows", "total_rows")
        .where(F.col("est_rows") >= F.col("total_rows") * min_share)
    )


def key_sketches(
    keys_by_table: Mapping[str, DataFrame], bits: int = THETA_BITS
) -> DataFrame:
    """Build one theta ``sketch`` per named table, treating each input row as a key.

    Key columns are matched by position and coerced to a common type. Keys containing a null are
    excluded. A sketch retains the ``2^bits`` smallest hashes, 8 bytes each, so it can be stored
    and reused.
    """
    tagged_dfs = [df.select(F.lit(name), "*") for name, df in keys_by_table.items()]
    key_cols = [f"key_{i}" for i in range(1, len(tagged_dfs[0].columns))]
    df = reduce(DataFrame.union, tagged_dfs).toDF("table_name", *key_cols)
    tokens = screen(df, check_not_null(*key_cols)).accepted.select(
        "table_name", token(*key_cols)
    )
    # Null tokens do not affect a sketch, but ensure that empty tables get an output row.
    placeholders = [{"table_name": name} for name in keys_by_table]
    tokens = small_frame(
        df.sparkSession, placeholders, "table_name string, token bigint"
    ).union(tokens)
    sketch = F.theta_sketch_agg("token", bits).alias("sketch")
    return merge_sketches(
        _group_for_partial_merge(tokens, "table_name").agg(sketch), bits
    )


def merge_sketches(sketches: DataFrame, bits: int = THETA_BITS) -> DataFrame:
    """Merge partial sketches, such as those of existing and new rows, into one per table."""
    return sketches.groupBy("table_name").agg(
        F.theta_union_agg("sketch", bits).alias("sketch")
    )


def key_overlaps(sketches: DataFrame, bits: int = THETA_BITS) -> DataFrame:
    """Estimate the key intersection, difference and union sizes for each pair of tables.

    ``table_a`` is the name that sorts first. The standard error is at most ``2^(-bits/2)`` of the
    union size, and counts are exact when the union has fewer than ``2^bits`` keys.
    """
    sorted_sketches = F.sort_array(F.collect_list(F.struct("table_name", "sketch")))
    collected_df = sketches.agg(sorted_sketches.alias("all"))

    def estimate_overlap(left: Column, right: Column) -> Column:
        a, b = left["sketch"], right["sketch"]
        set_ops = {
            "est_both": F.theta_intersection(a, b),
            "est_only_a": F.theta_difference(a, b),
            "est_only_b": F.theta_difference(b, a),
            "est_either": F.theta_union(a, b, bits),
        }
        names = left["table_name"].alias("table_a"), right["table_name"].alias(
            "table_b"
        )
        return F.struct(
            *names,
            *[
                F.theta_sketch_estimate(sketch).alias(c)
                for c, sketch in set_ops.items()
            ],
        )

    def compare_with_remaining(left: Column, index: Column) -> Column:
        remaining = F.slice("all", index + 2, F.size("all"))
        return F.transform(remaining, lambda right: estimate_overlap(left, right))

    return collected_df.select(
        F.inline(F.flatten(F.transform("all", compare_with_remaining)))
    )


def _group_for_partial_merge(df: DataFrame, *by: str) -> GroupedData:
    """Group rows for a two-stage merge, so that no single task receives every partial sketch."""
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        *by, "_group"
    )
