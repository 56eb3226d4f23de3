"""Test min-max hashing statistics against theory and its clusters against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.arrays import lengths_to_offsets
from keyloom.llm.buckets import BucketJoin, overlap_matrix
from keyloom.llm.minhash import Banding, minhash_duplicates
from tests.llm.corpora import (
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
)
from tests.llm.test_jaccard import brute_force_components
from tests.support import assert_rows, collect_sorted_rows


def assert_matches_brute_force(
    spark, docs, threshold_percent=85, shingle_size=3, extra=(), **options
):
    result_df = minhash_duplicates(
        create_docs_df(spark, docs, extra),
        threshold_percent / 100,
        shingle_size,
        **options,
    )
    expected = [
        (*row[:3], row[0] == row[2])
        for row in brute_force_components(docs, threshold_percent, shingle_size)
    ]
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )
    return result_df


def generate_pair_signatures(banding, n_shared, n_own, n_pairs=3000):
    values = np.random.default_rng(0).integers(
        2**63, size=(n_pairs, n_shared + 2 * n_own)
    )
    offsets = np.arange(n_pairs) * (n_shared + n_own)
    shingle_sets = values[:, n_own:], values[:, :-n_own]
    return [banding.signatures(shingles.ravel(), offsets) for shingles in shingle_sets]


def test_estimate_is_unbiased_with_lower_variance_than_standard_minhash():
    left_signatures, right_signatures = generate_pair_signatures(
        Banding(16, 8), n_shared=2, n_own=1
    )
    estimates = (left_signatures == right_signatures).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * (0.5 * 0.5 / 128)


@pytest.mark.parametrize("scale", [1, 10])
def test_band_collision_rate_matches_theory(scale):
    banding = Banding.for_threshold(0.85)
    left_buckets, right_buckets = map(
        banding.buckets, generate_pair_signatures(banding, 34 * scale, 3 * scale)
    )
    n_collisions = (left_buckets == right_buckets).sum(axis=1)
    collision_prob = 0.85**banding.band_rows
    assert banding.miss_chance(0.85) <= 1e-7 and n_collisions.min() > 0
    assert n_collisions.mean() == pytest.approx(
        banding.n_bands * collision_prob, rel=0.02
    )
    assert n_collisions.var() < 1.1 * banding.n_bands * collision_prob * (
        1 - collision_prob
    )


@settings(max_examples=100)
@given(st.lists(st.sets(st.integers(0, 60), min_size=1), min_size=2, max_size=6))
def test_overlaps_are_exact(shingle_sets):
    shingles = np.array(
        [value for shingle_set in shingle_sets for value in shingle_set], np.uint64
    )
    overlaps = overlap_matrix(
        shingles, lengths_to_offsets(list(map(len, shingle_sets)))
    )
    assert all(
        overlaps[i, j] == len(shingle_sets[i] & shingle_sets[j])
        for j in range(len(shingle_sets))
        for i in range(j)
    )


def test_large_clusters_chains_and_edge_cases_with_small_tiles(spark, no_broadcast):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    docs = [(n, replace_random_words(base_text, n, n % 6)) for n in range(100, 170)]
    docs += [
        (7 * n % 25, " ".join(chain_words[7 * n : 7 * n + 100])) for n in range(25)
    ]
    # Subsets with 34 and 33 of 40 shingles: exactly at the threshold and just below it.
    docs += [
        (200, generate_text(3, 42)),
        (201, generate_text(3, 36)),
        (202, generate_text(4, 42)),
        (203, generate_text(4, 35)),
    ]
    docs += [(210, "É b"), (211, "é b"), (212, "É\n B")]
    extra_columns = ["digest", "node", "root", "id", "KEPT", "component_id"]
    result_df = assert_matches_brute_force(
        spark, docs + make_edge_case_docs(), extra=extra_columns, tile_sets=4
    )
    assert collect_sorted_rows(result_df.select(*extra_columns[:4]).distinct()) == [
        ("x",) * 4
    ]


@pytest.mark.parametrize(("percent", "size"), [(40, 2), (100, 1)])
def test_small_vocabulary(spark, percent, size):
    rng = random.Random(percent)
    texts = (" ".join(rng.choices("abcdefg", k=rng.randrange(25))) for _ in range(150))
    assert_matches_brute_force(
        spark, list(enumerate(texts)), percent, size, tile_sets=8
    )


def test_large_cluster_needs_few_bucket_probes_per_document(spark, monkeypatch):
    original_connected = BucketJoin._connected
    probe_counts = []

    def record_probe_counts(bucket_join, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_connected(bucket_join, probes_df, *args)

    monkeypatch.setattr(BucketJoin, "_connected", record_probe_counts)
    docs = [(n, replace_random_words(generate_text(1, 100), n, 1)) for n in range(2000)]
    below_threshold_doc = (2000, replace_random_words(generate_text(1, 100), 2000, 5))
    components_df = minhash_duplicates(
        create_docs_df(spark, [*docs, below_threshold_doc]), 0.85, 3, tile_sets=16
    )
    assert_rows(components_df.groupBy("component_id").count(), [(0, 2000), (2000, 1)])
    assert sum(probe_counts) < 4 * len(docs)


def test_compares_long_texts_without_truncation(spark):
    long_text = generate_text(1, 60_000)
    docs = [
        (1, long_text),
        (2, replace_random_words(long_text, 2, 900)),
        (3, long_text[:200_000] + generate_text(3, 30_000)),
    ]
    assert_matches_brute_force(spark, docs)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_or_null_input(spark, docs):
    assert_matches_brute_force(spark, docs)
