"""Tests for extendible hash sharding against a reference that splits buckets recursively."""

import pytest
from pyspark.sql import functions as F

from keyloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import create_docs_df, make_edge_case_docs, generate_text
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_shards(rows, max_bytes, shard=1):
    """Map each hash to its shard ID and that shard's size in bytes."""
    n_bytes = sum(size for _, size in rows)
    hashes = {row_hash for row_hash, _ in rows}
    if n_bytes <= max_bytes or len(hashes) == 1:
        return dict.fromkeys(hashes, (shard, n_bytes))
    buckets = [
        [row for row in rows if row[0] >> 64 - shard.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    left, right = (
        brute_force_shards(bucket, max_bytes, 2 * shard + bit)
        for bit, bucket in enumerate(buckets)
    )
    return left | right


@pytest.mark.parametrize("max_bytes", [1, 3000, 10**9])
def test_splits_only_oversized_buckets(spark, max_bytes):
    docs = [(n, generate_text(n, n % 60)) for n in range(200)] + make_edge_case_docs()
    docs += [(300, "x" * 1_000_000)] + [(301, generate_text(1, 50))] * 20
    extra_columns = ["hash", "slot", "prefix", "depth", "n_bytes", "Shard"]
    sharded_df = assign_shards(create_docs_df(spark, docs, extra_columns), max_bytes)
    rows = sharded_df.withColumn("own", F.xxhash64("doc_id", "text")).collect()
    expected = brute_force_shards(
        [(row.own, len((row.text or "").encode())) for row in rows], max_bytes
    )

    assert len(rows) == len(docs)
    for row in rows:
        assert (row.shard, row.shard_bytes) == expected[row.own]
        assert row.shard_depth == row.shard.bit_length() - 1
        assert row.oversized == (row.shard_bytes > max_bytes)
        assert {row[name] for name in extra_columns[:5]} == {"x"}
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize("n_docs", [0, 60])
def test_writes_one_file_per_shard(spark, tmp_path, n_docs):
    sharded_df = assign_shards(
        create_docs_df(spark, [(n, generate_text(n, 30)) for n in range(n_docs)]), 2000
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df.select(*sharded_df.columns)
    ) == collect_sorted_rows(sharded_df)
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(
        {f"shard={row.shard}" for row in sharded_df.collect()}
    )


def test_write_parallelism_scales_with_shard_count(spark, tmp_path):
    sharded_df = assign_shards(
        create_docs_df(spark, [(n, generate_text(n, 30)) for n in range(60)]), 600
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = list(tmp_path.glob("shards/*/*.parquet"))
    assert len({file.name.split("-")[1] for file in files}) > len(files) / 2 > 10
