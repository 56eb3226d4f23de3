"""Test multi-index hashing against a brute-force nearest-neighbor search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm import hamming_search
from keyloom.llm.hamming_search import nearest_codes, sign_code
from tests.support import assert_rows, create_df

CODES_SCHEMA = "id bigint, code array<bigint>"


def brute_force_knn(rows, queries, k):
    def to_integer_codes(records):
        valid_records = [
            (id_, code) for id_, code in records if None not in (id_, code)
        ]
        return {
            (id_, sum(word % 2**64 << 64 * n for n, word in enumerate(code)))
            for id_, code in valid_records
        }

    for query_id, query_code in to_integer_codes(queries):
        nearest = sorted(
            ((code ^ query_code).bit_count(), id_)
            for id_, code in to_integer_codes(rows)
        )[:k]
        for rank, (distance, id_) in enumerate(nearest, 1):
            yield query_id, rank, id_, distance


@pytest.mark.parametrize(
    ("n_rows", "n_words", "k"), [(5000, 1, 10), (300, 3, 1), (3, 1, 5)]
)
def test_index_has_full_recall(spark, n_rows, n_words, k):
    codes = np.random.default_rng(n_rows).integers(
        -(2**63), 2**63, size=(n_rows, n_words)
    )
    query_codes = np.concatenate([codes[:40] ^ 0x1_0001_0001, ~codes[:2]])
    rows, queries = (
        list(enumerate(code_array.tolist())) for code_array in (codes, query_codes)
    )
    neighbors_df = nearest_codes(
        create_df(spark, CODES_SCHEMA, rows),
        create_df(spark, CODES_SCHEMA, queries),
        k,
        700,
    )
    assert_rows(neighbors_df, list(brute_force_knn(rows, queries, k)))


def test_query_with_close_neighbors_probes_only_matching_buckets(spark, monkeypatch):
    original_probe_parts = hamming_search._probe_parts
    n_probes = spark.sparkContext.accumulator(0)

    def count_probes(*args):
        batches = list(args[-1])
        n_probes.add(sum(len(batch["query"].drop_null()) for batch in batches))
        return original_probe_parts(*args[:-1], batches)

    monkeypatch.setattr(hamming_search, "_probe_parts", count_probes)
    codes_df = spark.range(20_000).selectExpr(
        "id", "array(xxhash64(id div 4) ^ (id % 4)) AS code"
    )
    neighbors_df = nearest_codes(
        codes_df, codes_df.where("id % 20 = 0"), k=4, bucket_rows=100
    )
    assert neighbors_df.where("neighbor_id div 4 = query_id div 4").count() == 4000
    # Each query probes one of 256 buckets in each of four segments; some buckets are split in two.
    assert 4 * 1000 <= n_probes.value < 2 * 4 * 1000


def test_skewed_codes_ties_and_edge_cases_across_shards(spark):
    codes = np.random.default_rng(0).integers(-(2**63), 2**63, size=(300, 1)).tolist()
    rows = [(n, [7] if n % 3 == 0 else code) for n, code in enumerate(codes)]
    rows += [rows[0], (None, [7]), (400, None), (401, [7, 1]), (1, [6])]
    queries = rows[:12] + rows[-5:]
    conflicting_columns = {
        name: F.lit("x") for name in ("shard", "block", "rank", "distance")
    }
    input_dfs = (
        create_df(spark, CODES_SCHEMA, records).withColumns(conflicting_columns)
        for records in (rows, queries)
    )
    neighbors_df = nearest_codes(*input_dfs, k=4, bucket_rows=70)
    assert_rows(neighbors_df, list(brute_force_knn(rows, queries, 4)))


def test_task_size_is_bounded_with_skewed_ids_and_duplicate_rows(spark, monkeypatch):
    class SizeLimitedPostings(hamming_search.Postings):
        def __init__(self, *args):
            if len(args[-1]) > 100:
                raise MemoryError("too many rows for the test")
            super().__init__(*args)

    monkeypatch.setattr(hamming_search, "Postings", SizeLimitedPostings)
    rows = [(n % 2 * n, [n * n]) for n in range(300)] + [(5, [9]), (5, [9, 0])] * 100
    neighbors_df = nearest_codes(
        *[create_df(spark, CODES_SCHEMA, rows)] * 2, k=3, bucket_rows=70
    )
    assert_rows(neighbors_df, list(brute_force_knn(rows, rows, 3)))


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, [0])]), ([(1, [0])], []), ([], [])]
)
def test_empty_index_or_queries(spark, rows, queries):
    assert (
        nearest_codes(
            create_df(spark, CODES_SCHEMA, rows),
            create_df(spark, CODES_SCHEMA, queries),
        ).collect()
        == []
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 0.5], [1.0] * 65, [], None]
    vectors_df = create_df(spark, "n int, vector array<float>", enumerate(vectors))
    expected = [(0, [0b100001]), (1, [-1, 1]), (2, None), (3, None)]
    assert_rows(vectors_df.select("n", sign_code("vector")), expected)
