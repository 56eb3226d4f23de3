"""Jobs that profile the store: table sizes, hot keys, key overlap, shard counts and clock skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.clock import epoch_micros
from keyloom.functions.tokens import token_slice
from keyloom.operators import profiles
from keyloom.operators.dominance import count_greater_before
from keyloom.operators.sizing import ShardBounds, Sharding, estimate_sizes
from keyloom.operators.sketches import (
    candidate_key_counts,
    hot_keys,
    key_overlaps,
    key_sketches,
)
from keyloom.session import materialize
from keyloom.table import KeyedTable
from keyloom.tracker.tables import read, scan

_WIDE_TABLES = ("readings", "segments", "charts")
# Midpoint between the hot threshold (1% of lookups) and the not-hot threshold (0.5%).
_HOT_KEY_MIN_SHARE = 0.0075


def profile_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, key and byte counts for the four large tables, plus overall totals."""
    return profiles.size_profile(_scan_tables(spark, data_dir, "videos", *_WIDE_TABLES))


def find_largest_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 partition keys with the most rows in each clustered table."""
    return profiles.largest_partitions(_scan_tables(spark, data_dir, *_WIDE_TABLES), 20)


def approx_partition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the rows per partition key in each clustered table."""
    per_mille = [500, 750, 950, 980, 990, 999]
    return profiles.partition_row_quantiles(
        _scan_tables(spark, data_dir, *_WIDE_TABLES), per_mille
    )


def estimate_size_from_token_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clustered table's key and row counts from a quarter of the token range."""
    return profiles.estimate_from_token_range(
        _scan_tables(spark, data_dir, *_WIDE_TABLES), token_slice(0, 4)
    )


def plan_export_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the export and return key, row and byte counts per table and shard."""
    tables = _scan_tables(spark, data_dir, "videos", "readings", "segments")
    sharding = Sharding.measured(tables, ShardBounds())
    shard_sizes = [
        profiles.partition_sizes(table)
        .groupBy(
            F.lit(table.name).alias("table_name"),
            sharding.shard_of(table).alias("shard"),
        )
        .agg(
            F.count("*").alias("n_keys"),
            *[F.sum(c).alias(c) for c in ("n_rows", "n_bytes")],
        )
        for table in tables
    ]
    return reduce(DataFrame.union, shard_sizes)


def estimate_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key counts and MB for other tenants' tables from the store's per-range statistics."""
    return estimate_sizes(
        read(spark, data_dir, "size_estimates"), ["keyspace_name", "table_name"]
    )


def estimate_keyspace_shard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each tenant's keyspace and the number of shards needed to export it."""
    by_keyspace = estimate_table_sizes(spark, data_dir).groupBy("keyspace_name")
    size_aggs = [F.sum(name).alias(name) for name in ("est_keys", "est_mb")]
    n_shards = ShardBounds().n_shards("est_keys", "est_mb")
    return by_keyspace.agg(F.count("*").alias("n_tables"), *size_aggs).withColumn(
        "n_shards", n_shards
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many partitions each of four possible partition keys would give a table of plays."""
    candidates = {
        "video": ["video_id"],
        "viewer": ["viewer_id"],
        "site_day": ["site", F.col("played_at").cast("date")],
        "viewer_video": ["viewer_id", "video_id"],
    }
    return candidate_key_counts(read(spark, data_dir, "plays"), candidates)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that each account for roughly 1% or more of all lookups."""
    hot_videos = hot_keys(
        read(spark, data_dir, "plays"), "video_id", _HOT_KEY_MIN_SHARE
    )
    return hot_videos.toDF("video_id", "est_lookups", "total_lookups")


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise ``video_id`` overlap between plays, readings, segments and videos."""
    table_names = "plays", "readings", "segments", "videos"
    keys_by_table = {
        name: read(spark, data_dir, name).select("video_id") for name in table_names
    }
    return key_overlaps(key_sketches(keys_by_table))


def overtaken_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each statement, count earlier statements on the same video with a later write time."""
    write_ts = F.coalesce("write_ts", epoch_micros("written_at")).alias("stamp")
    write_log = read(spark, data_dir, "segment_writes").where("video_id IS NOT NULL")
    statements = materialize(
        write_log.select("write_id", "video_id", write_ts).distinct(), "statements"
    )
    inversion_counts = count_greater_before(
        KeyedTable(statements, "video_id; write_id"), "stamp"
    )
    return inversion_counts.withColumnRenamed("n_greater", "n_newer")


def _scan_tables(spark: SparkSession, data_dir: str, *names: str) -> list[KeyedTable]:
    return [scan(spark, data_dir, name) for name in names]
