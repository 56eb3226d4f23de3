"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.arrays import lengths_to_offsets
from keyloom.llm.jaccard import near_duplicates
from keyloom.llm.tiles import TileJoin, overlap_bounds, compute_overlaps
from tests.llm.corpora import (
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
    rank_of,
    split_words,
)
from tests.support import assert_rows, collect_sorted_rows


def brute_force_components(docs, threshold_percent, shingle_size):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [get_shingles(text) for _, text in docs]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= threshold_percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for doc_index, (doc_id, _) in enumerate(docs):
        visited = {doc_index}
        while frontier := set().union(*(neighbors[node] for node in visited)) - visited:
            visited |= frontier
        component_id = min((docs[node][0] for node in visited), key=rank_of)
        yield doc_id, len(shingle_sets[doc_index]), component_id, len(
            neighbors[doc_index]
        )


def assert_matches_brute_force(
    spark, docs, threshold_percent=75, shingle_size=5, extra=(), **options
):
    run_join = partial(
        near_duplicates,
        create_docs_df(spark, docs, extra),
        threshold_percent / 100,
        shingle_size,
        **options,
    )
    result_df = run_join()
    expected = list(brute_force_components(docs, threshold_percent, shingle_size))
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )
    components_df = run_join(count_links=False).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows(components_df, [row[:3] for row in expected])
    return result_df


def test_large_clusters_chains_and_edge_cases_with_small_tiles(
    spark, many_blocks, no_broadcast
):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    docs = [(n, replace_random_words(base_text, n, n % 5)) for n in range(100, 160)]
    docs += [
        (7 * n % 25, " ".join(chain_words[10 * n : 10 * n + 100])) for n in range(25)
    ]
    # Subsets with 30 and 29 of 40 shingles: exactly at the threshold and just below it.
    docs += [
        (200, generate_text(3, 44)),
        (201, generate_text(3, 34)),
        (202, generate_text(4, 44)),
        (203, generate_text(4, 33)),
    ]
    docs += [(210, "É b"), (211, "é b"), (212, "É\n B")]
    extra_columns = ["digest", "node", "root", "tile", "n_links", "Component_ID"]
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


def test_connects_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    original_links, link_counts = TileJoin._links, []

    def record_link_counts(*args):
        links_df = original_links(*args)
        link_counts.append(links_df.groupBy().sum("n_links").first()[0] or 0)
        return links_df

    monkeypatch.setattr(TileJoin, "_links", record_link_counts)
    docs_df = create_docs_df(
        spark,
        [(n, replace_random_words(generate_text(1, 100), n, 1)) for n in range(2000)],
    )
    components_df = near_duplicates(docs_df, count_links=False, tile_sets=16)
    assert collect_sorted_rows(components_df.select("component_id").distinct()) == [
        (0,)
    ]
    assert sum(link_counts) < 2000 * 2000 / 10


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


def build_pair_inputs(shingle_sets):
    shingles = np.array(
        [value for shingle_set in shingle_sets for value in sorted(shingle_set)],
        np.uint64,
    )
    return (
        shingles,
        lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
        *np.triu_indices(len(shingle_sets), 1),
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.sets(st.integers(0, 400), min_size=1, max_size=150), min_size=2, max_size=6
    )
)
def test_signatures_give_upper_bound_on_exact_overlap(shingle_sets):
    *_, left_indices, right_indices = pair_inputs = build_pair_inputs(shingle_sets)
    exact_overlaps = [
        len(shingle_sets[i] & shingle_sets[j])
        for i, j in zip(left_indices, right_indices)
    ]
    assert compute_overlaps(*pair_inputs).tolist() == exact_overlaps
    assert (overlap_bounds(*pair_inputs) >= exact_overlaps).all()


def test_signatures_prune_unrelated_sets():
    shingle_sets = [
        set(row.tolist())
        for row in np.random.default_rng(0).integers(2**62, size=(20, 300))
    ]
    assert overlap_bounds(*build_pair_inputs(shingle_sets)).max() < 0.75 * 300
