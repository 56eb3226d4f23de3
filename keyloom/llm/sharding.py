"""Sharding by extendible hashing (Fagin et al., 1979), using only built-in Spark functions.

A bucket contains all rows that share a hash prefix. Only buckets over the byte limit are split on
the next bit. Adding rows therefore never moves a document between existing shards: a shard either
keeps its documents or splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.columns import annotate, let, text_or_empty
from keyloom.llm.scratch import ScratchSpace, materialize_table

_HASH_BITS = 62
# Number of additional split levels evaluated in each pass over the hashes.
_BITS_PER_PASS = 6
# Metadata key on the shard column that stores the number of shards.
_N_SHARDS_NAME = "n_shards"
_MAX_WRITE_TASKS = 1 << 20


def assign_shards(
    docs: DataFrame, max_bytes: int, key_cols: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Assign each row to a shard that holds at most ``max_bytes`` of UTF-8 text.

    Adds ``shard`` (a leading 1 bit followed by the hash prefix of its rows), ``shard_depth`` (the
    length of that prefix), ``shard_bytes`` and ``oversized``.

    Rows with equal ``key_cols``, such as duplicates, always share a shard. If such a group or a
    single text exceeds the limit, it gets its own shard, flagged as oversized. Null is a valid key
    value, and null text counts as zero bytes. Other columns pass through unless an output column
    overwrites them, and empty input returns an empty DataFrame.
    """
    if max_bytes < 1:
        raise ValueError("A shard holds at least one byte")
    row_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - _HASH_BITS)
    n_bytes = F.sum(F.octet_length(text_or_empty())).alias("n_bytes")
    with ScratchSpace(docs.sparkSession) as scratch:
        bytes_by_hash = scratch.table(
            docs.groupBy(row_hash.alias("hash")).agg(n_bytes), "weights"
        )
        total_bytes = bytes_by_hash.agg(F.sum("n_bytes")).first()[0] or 0
        slot_bits = (total_bytes // max_bytes).bit_length()
        buckets = _split_buckets(
            bytes_by_hash, max_bytes, slot_bits + _BITS_PER_PASS, scratch
        )
        bucket_lookup = materialize_table(
            _build_bucket_lookup(buckets, slot_bits), "directory"
        )
        n_shards = buckets.count()

    def build_output_columns(slot: Column) -> dict[str, Column]:
        def find_bucket(hash_value: Column) -> Column:
            return F.filter(
                slot["buckets"],
                lambda b: _hash_prefix(hash_value, b["depth"]) == b["prefix"],
            )[0]

        bucket = let(row_hash, find_bucket)
        return {
            "shard": _shift("shiftleft", 1, bucket["depth"]) + bucket["prefix"],
            "shard_depth": bucket["depth"],
            "shard_bytes": bucket["n_bytes"],
            "oversized": bucket["n_bytes"] > max_bytes,
        }

    sharded = annotate(
        docs,
        {"slot": _hash_prefix(row_hash, slot_bits)},
        bucket_lookup,
        build_output_columns,
    )
    return sharded.withMetadata("shard", {_N_SHARDS_NAME: n_shards})


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write each shard as one Parquet file under ``shard=N`` in a new folder, and read it back.

    Uses about one task per shard, regardless of the session's number of shuffle partitions.
    """
    n_shards = sharded.schema["shard"].metadata.get(_N_SHARDS_NAME)
    if n_shards is None:
        n_shards = sharded.agg(F.approx_count_distinct("shard")).first()[0]
    n_tasks = min(max(n_shards, 1), _MAX_WRITE_TASKS)
    sharded.repartition(n_tasks, "shard").write.partitionBy("shard").parquet(folder)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def _split_buckets(
    bytes_by_hash: DataFrame, max_bytes: int, max_depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Split oversized buckets and return the ``depth``, ``prefix`` and ``n_bytes`` of each leaf bucket.

    Each pass computes bucket sizes for the pending hashes at several depths at once. Only hashes in
    buckets that are still too large at the pass's maximum depth carry over to the next pass.
    """

    def should_split(n_bytes: Column, n_hashes: Column) -> Column:
        return (n_bytes > max_bytes) & (n_hashes > 1)

    siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = should_split(
        F.sum("n_bytes").over(siblings), F.sum("n_hashes").over(siblings)
    )
    totals = [F.sum(name).alias(name) for name in ("n_bytes", "n_hashes")]
    pending = bytes_by_hash.withColumn("n_hashes", F.lit(1))
    min_depth = 0
    leaf_buckets = []
    while True:
        max_depth = min(max_depth, _HASH_BITS)
        pending = pending.withColumn("prefix", _hash_prefix(F.col("hash"), max_depth))
        depths = F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        prefix_at_depth = _shift(
            "shiftright", F.col("prefix"), max_depth - F.col("depth")
        )
        buckets = (
            pending.groupBy("prefix")
            .agg(*totals)
            .withColumn("depth", depths)
            .groupBy("depth", prefix_at_depth.alias("prefix"))
            .agg(*totals)
            .withColumn("exists", (F.col("depth") == 0) | parent_splits)
            .where("exists")
            .withColumn("splits", should_split(F.col("n_bytes"), F.col("n_hashes")))
        )
        buckets = scratch.table(buckets, "buckets")
        leaf_buckets.append(
            buckets.where("NOT splits").select("depth", "prefix", "n_bytes")
        )
        oversized = buckets.where(F.col("splits") & (F.col("depth") == max_depth))
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaf_buckets)
        pending = scratch.table(
            pending.join(oversized, "prefix", "left_semi"), "pending"
        )
        min_depth = max_depth + 1
        max_depth = max_depth + _BITS_PER_PASS


def _build_bucket_lookup(buckets: DataFrame, slot_bits: int) -> DataFrame:
    """Map each ``slot`` (a fixed-length hash prefix) to the buckets that can contain its rows.

    A shallower bucket spans several slots. Deeper buckets share a slot, so one deep split does not
    double the lookup table, which has at most two slots for each shard's worth of bytes.
    """
    suffix_bits = _HASH_BITS - F.col("depth")
    min_hash = _shift("shiftleft", F.col("prefix"), suffix_bits)
    max_hash = min_hash + (_shift("shiftleft", 1, suffix_bits) - 1)
    slots = F.sequence(
        _hash_prefix(min_hash, slot_bits), _hash_prefix(max_hash, slot_bits)
    )
    exploded = buckets.select(
        F.explode(slots).alias("slot"), F.struct("*").alias("bucket")
    )
    return exploded.groupBy("slot").agg(F.collect_list("bucket").alias("buckets"))


def _hash_prefix(row_hash: Column, depth: Column | int) -> Column:
    return _shift("shiftright", row_hash, _HASH_BITS - depth)


def _shift(function_name: str, value: Column | int, n_bits: Column | int) -> Column:
    return F.call_function(function_name, F.lit(value).cast("bigint"), F.lit(n_bits))
