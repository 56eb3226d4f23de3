"""Profile table sizes and partition key skew by scanning the data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.columns import null_to_zero, total
from keyloom.functions.sizes import row_bytes
from keyloom.functions.tokens import TokenRange
from keyloom.table import KeyedTable


def partition_sizes(table: KeyedTable) -> DataFrame:
    """One row per partition key, with its ``n_rows`` and ``n_bytes``."""
    n_bytes = F.sum(row_bytes(table.rows.schema)).alias("n_bytes")
    return table.rows.groupBy(*table.key.partition).agg(
        F.count("*").alias("n_rows"), n_bytes
    )


def row_counts(tables: Iterable[KeyedTable]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table scan."""
    return _union_table_reports(
        tables, lambda table: table.to_df().agg(F.count("*").alias("n_rows"))
    )


def size_profile(tables: Iterable[KeyedTable], total_name: str = "total") -> DataFrame:
    """Rows, partition keys, bytes and the largest key of each table, and of all of them."""

    def profile_table(table: KeyedTable) -> DataFrame:
        return partition_sizes(table).agg(
            total("n_rows").alias("n_rows"),
            F.count("*").alias("n_keys"),
            total("n_bytes").alias("n_bytes"),
            null_to_zero(F.max("n_rows")).alias("max_key_rows"),
            null_to_zero(F.max("n_bytes")).alias("max_key_bytes"),
        )

    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_keys", "n_bytes")]
    maxima = [F.max(name).alias(name) for name in ("max_key_rows", "max_key_bytes")]
    profile = (
        _union_table_reports(tables, profile_table)
        .rollup("table_name")
        .agg(*sums, *maxima)
    )
    return profile.fillna(total_name, "table_name")


def largest_partitions(tables: Iterable[KeyedTable], n_keys: int) -> DataFrame:
    """Each table's ``n_keys`` partition keys with the most rows, and their share of its rows.

    ``partition_value`` is the key as text, its columns joined by ``'|'``.
    """
    largest_first = F.desc("n_rows"), F.asc("partition_value")

    def get_top_partitions(table: KeyedTable) -> DataFrame:
        key_str = F.concat_ws(
            "|", *[F.col(name).cast("string") for name in table.key.partition]
        )
        sizes_df = partition_sizes(table).select(
            key_str.alias("partition_value"), "n_rows"
        )
        share = F.col("n_rows") / table.rows.agg(F.count("*")).scalar()
        return sizes_df.orderBy(*largest_first).limit(n_keys).withColumn("share", share)

    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(*largest_first))
    return _union_table_reports(tables, get_top_partitions).select(
        "table_name", rank.alias("rank_no"), "partition_value", "n_rows", "share"
    )


def partition_row_quantiles(
    tables: Iterable[KeyedTable], per_mille: Sequence[int]
) -> DataFrame:
    """Quantiles of the rows per partition key, as ``width``, in each table; null if it is empty.

    They are read off a histogram, which stays small: n rows have at most sqrt(2n) distinct widths.
    """

    def build_histogram(table: KeyedTable) -> DataFrame:
        histogram_df = (
            partition_sizes(table).groupBy(F.col("n_rows").alias("width")).count()
        )
        return histogram_df.union(table.rows.sparkSession.sql("SELECT NULL, 0"))

    table_window = Window.partitionBy("table_name")
    reaches_quantile = F.col("_up_to") * 1000 >= F.col("per_mille") * F.col("n_keys")
    return (
        _union_table_reports(tables, build_histogram)
        .withColumn("n_keys", F.sum("count").over(table_window))
        .withColumn("_up_to", F.sum("count").over(table_window.orderBy("width")))
        .withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .groupBy("table_name", "per_mille", "n_keys")
        .agg(F.min(F.when(reaches_quantile, F.col("width"))).alias("width"))
    )


def estimate_from_token_range(
    tables: Iterable[KeyedTable], token_range: TokenRange
) -> DataFrame:
    """Extrapolate each table's key and row counts from the complete partitions in a token range."""

    def estimate_counts(table: KeyedTable) -> DataFrame:
        return partition_sizes(table.in_token_range(token_range)).agg(
            F.lit(token_range.fraction).alias("fraction"),
            F.round(F.count("*") / token_range.fraction).cast("long").alias("est_keys"),
            F.round(total("n_rows") / token_range.fraction)
            .cast("long")
            .alias("est_rows"),
        )

    return _union_table_reports(tables, estimate_counts)


def _union_table_reports(
    tables: Iterable[KeyedTable], build_report: Callable[[KeyedTable], DataFrame]
) -> DataFrame:
    reports = [
        build_report(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    ]
    return reduce(DataFrame.unionByName, reports)
