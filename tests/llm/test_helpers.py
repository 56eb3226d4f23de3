"""Test word hashing, blocks, the count-min sketch, the word cache and connected components."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm.blocks import FAN_OUT_SETTING, by_block
from keyloom.llm.components import connected_components
from keyloom.llm.count_min import CountMin
from keyloom.llm.scratch import ScratchSpace
from keyloom.llm.texts import distinct_texts, text_blocks
from keyloom.llm.vocabulary import WordCache
from keyloom.llm.words import Words
from keyloom.session import configured
from tests.llm.corpora import create_docs_df, generate_text, split_words
from tests.support import create_df, collect_sorted_rows


@settings(max_examples=300)
@given(st.lists(st.text("ab\0é \t\n\x0b\x0c\r\x1c\x85", max_size=40), max_size=6))
def test_word_splitting_and_window_hashes_match_reference(texts):
    words = Words(pa.array(texts, pa.string()))
    words_by_doc = [split_words(text) for text in texts]
    assert words.to_arrow().cast(pa.large_string()).to_pylist() == sum(words_by_doc, [])
    windows = [
        tuple(doc_words[i : i + 3])
        for doc_words in words_by_doc
        if doc_words
        for i in range(max(len(doc_words) - 2, 1))
    ]
    hashes = words.windows(3, keep_short=True)[0].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_full_word_cache_still_encodes_every_word():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.uint8())
        )

    cache = WordCache(encode, max_bytes=30)
    for batch in ([b"a", b"bc", b"a"], [], [b"long word", b"bc"], [b"long word", b"a"]):
        assert cache.ids_of(pa.array(batch, pa.binary())).to_pylist() == [
            list(word) for word in batch
        ]
    assert cache_misses == [b"a", b"bc", b"long word", b"long word"]


def test_multi_stage_shuffle_routes_records_to_target_block(spark, many_blocks):
    docs_df = create_docs_df(spark, [(n, generate_text(n, 40)) for n in range(100)])
    blocks = text_blocks(docs_df, distinct_texts(docs_df))

    def partition_by_id(block, texts):
        return texts.select(["first_id"]), texts["first_id"].to_numpy() % 23

    with configured(spark, {FAN_OUT_SETTING: 3}):
        shuffled_blocks = blocks.send(partition_by_id, 23)
    result_df = shuffled_blocks.rows(
        lambda block, rows: {"id": rows["first_id"], "block": [block] * len(rows)},
        "id bigint, block int",
    )
    assert sorted(collect_sorted_rows(result_df)) == [(n, n % 23) for n in range(100)]


def test_duplicate_rows_do_not_skew_blocks(spark, many_blocks, monkeypatch):
    block_sizes = []

    def record_block_sizes(df, n_blocks):
        block_sizes.extend(
            size for _, size in collect_sorted_rows(df.groupBy("block").count())
        )
        return by_block(df, n_blocks)

    monkeypatch.setattr("keyloom.llm.texts.by_block", record_block_sizes)
    unique_docs = [(n, generate_text(n, 10)) for n in range(100)]
    docs_df = create_docs_df(
        spark, unique_docs + [unique_docs[7], (None, generate_text(8, 10))] * 100
    )
    blocks = text_blocks(docs_df, distinct_texts(docs_df))
    result_df = blocks.rows(
        lambda block, rows: rows, "first_id bigint, text string, n_copies bigint"
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (n, text, 101 if n in (7, 8) else 1) for n, text in unique_docs
    ]
    assert max(block_sizes) < 25


def test_merged_sketches_match_global_sketch_and_never_underestimate(
    spark, many_blocks
):
    texts = [generate_text(n, 100) + " hot" * n for n in range(40)]
    docs_df = create_docs_df(spark, enumerate(texts))
    blocks = text_blocks(docs_df, distinct_texts(docs_df))
    sketch = CountMin.for_blocks(blocks, bytes_per_key=7)
    repeats = sketch.repeats(blocks, lambda rows: Words(rows["text"]).hashes())

    global_counters = zip(*sketch.filled(Words(pa.array(texts)).hashes()))
    merged_df = repeats.rows(
        lambda block, block_counters: block_counters, "counter bigint, total bigint"
    )
    assert blocks.count > 5 and sketch.n_slices > 2
    assert dict(collect_sorted_rows(merged_df)) == {
        counter: total for counter, total in global_counters if total > 1
    }

    def estimate_word_counts(block, rows, block_counters):
        words = Words(rows["text"])
        return {
            "word": words.to_arrow(),
            "estimate": sketch.estimates(words.hashes(), block_counters),
        }

    estimates = collect_sorted_rows(
        blocks.rows(
            estimate_word_counts, "word string, estimate bigint", repeats
        ).distinct()
    )
    counts = Counter(" ".join(texts).split())
    assert len(estimates) == len(counts)
    assert all(estimate >= counts[word] for word, estimate in estimates)
    assert np.mean([estimate == counts[word] for word, estimate in estimates]) > 0.98


@pytest.mark.parametrize("task_edges", [60, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, task_edges):
    chain = random.Random(0).sample(range(60), 60)
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400))]
    edges_df = create_df(
        spark, "node bigint, root bigint", [(max(pair), min(pair)) for pair in pairs]
    )
    with ScratchSpace(spark) as scratch:
        roots = dict(
            collect_sorted_rows(connected_components(edges_df, scratch, task_edges))
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    with ScratchSpace(spark) as outer:
        outer_df = outer.table(spark.range(3), "staying")
        with ScratchSpace(spark) as inner:
            inner_file = Path(
                inner.table(outer_df, "going").inputFiles()[0].removeprefix("file://")
            )
            assert (
                inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
                and inner_file.exists()
            )
        assert not inner_file.exists()
        assert outer_df.count() == 3
