"""Tests for word-window deduplication against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest

from keyloom.llm import window_dedup
from keyloom.llm.blocks import BLOCK_BYTES_SETTING, Blocks
from keyloom.llm.count_min import CountMin
from keyloom.llm.window_dedup import remove_repeated_windows
from keyloom.session import configured
from tests.llm.corpora import (
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
    rank_of,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_window_dedup(docs, size):
    def get_windows(text):
        words = split_words(text)
        return [tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)]

    min_ranks = {}
    for doc_id, text in sorted(docs, key=lambda doc: rank_of(doc[0]), reverse=True):
        min_ranks |= dict.fromkeys(get_windows(text), rank_of(doc_id))
    for doc_id, text in docs:
        duplicate_starts = [
            pos
            for pos, window in enumerate(get_windows(text))
            if min_ranks[window] < rank_of(doc_id)
        ]
        removed_positions, words = {
            pos + offset for pos in duplicate_starts for offset in range(size)
        }, split_words(text)
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def assert_matches_brute_force(spark, docs, size=13, extra=()):
    result_df = remove_repeated_windows(create_docs_df(spark, docs, extra), size)
    rows = collect_sorted_rows(result_df.select("doc_id", "n_words", "clean_text"))
    actual = [(doc_id, n_words, split_words(text)) for doc_id, n_words, text in rows]
    assert sorted(actual, key=repr) == sorted(
        brute_force_window_dedup(docs, size), key=repr
    )
    return result_df


def test_handles_duplicates_shared_passages_and_edge_case_docs(spark, many_blocks):
    base_text = generate_text(1, 200)
    passage = generate_text(2, 20)
    docs = [
        (n, f"{generate_text(n, 30)} {passage}\n{generate_text(-n - 500, 5)}")
        for n in range(10, 60)
    ]
    docs += [(n, replace_random_words(base_text, n, n % 7)) for n in range(60, 80)]
    docs += [
        (3, passage.replace(" ", " \n\t")),
        (2, generate_text(2, 12)),
        (1, f"{base_text} {base_text}"),
    ]
    extra_columns = ["digest", "first_id", "block", "spans", "N_WORDS", "clean_text"]
    result_df = assert_matches_brute_force(
        spark, docs + make_edge_case_docs(), extra=extra_columns
    )
    assert collect_sorted_rows(result_df.select(*extra_columns[:4]).distinct()) == [
        ("x",) * 4
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_small_vocabulary_matches_brute_force(spark, many_blocks, size):
    rng = random.Random(size)
    texts = (" ".join(rng.choices("abcde", k=rng.randrange(40))) for _ in range(120))
    assert_matches_brute_force(
        spark, [(rng.randrange(100), text) for text in texts], size
    )


def test_sketch_false_positives_do_not_change_results(spark, monkeypatch):
    class SaturatedCountMin(CountMin):
        def estimates(self, keys, repeats):
            return np.full(len(keys), 2)

    monkeypatch.setattr(window_dedup, "CountMin", SaturatedCountMin)
    assert_matches_brute_force(
        spark, [(n, replace_random_words(generate_text(1, 80), n, 3)) for n in range(8)]
    )


def test_joining_spans_does_not_shuffle_text(spark, monkeypatch):
    original_rows, byte_counts = Blocks.rows, []

    def spy_on_rows(blocks, work, ddl, beside=None):
        if beside is not None:
            byte_counts.append(blocks.total("n_bytes"))
        return original_rows(blocks, work, ddl, beside)

    monkeypatch.setattr(Blocks, "rows", spy_on_rows)
    docs = [
        (n, f"{generate_text(n, 2000)} {generate_text(0, 20)}") for n in range(1, 9)
    ]
    assert_matches_brute_force(spark, docs + make_edge_case_docs())
    candidate_bytes, span_bytes = byte_counts
    assert span_bytes < candidate_bytes / 10


def test_passage_windows_are_colocated_unless_passage_is_frequent(spark, monkeypatch):
    original_send = Blocks.send
    assignments = []
    block_counts = []

    def get_candidate_assignments(group, candidates):
        ids = candidates["first_id"].to_numpy()[~candidates["decided"].to_numpy()]
        return {"doc_id": ids, "receiver": np.full(len(ids), group)}

    def spy_on_send(blocks, work, count, beside=None):
        if work is window_dedup._find_duplicate_windows:
            assignments.extend(
                collect_sorted_rows(
                    blocks.rows(
                        get_candidate_assignments, "doc_id bigint, receiver bigint"
                    )
                )
            )
            block_counts.append(blocks.count)
        return original_send(blocks, work, count, beside)

    monkeypatch.setattr(Blocks, "send", spy_on_send)
    rare_passage_docs = [(n, f"{generate_text(7, 300)} {n}") for n in (1000, 1001)]
    frequent_passage_docs = [
        (n, f"{generate_text(8, 1000)} {n}") for n in range(2000, 2040)
    ]
    with configured(spark, {BLOCK_BYTES_SETTING: 30_000}):
        assert_matches_brute_force(
            spark, rare_passage_docs + frequent_passage_docs + make_edge_case_docs()
        )

    rare_counts = Counter(group for doc_id, group in assignments if doc_id == 1000)
    assert sum(n for _, n in rare_counts.most_common(2)) > 0.9 * rare_counts.total()
    frequent_counts = Counter(
        group for doc_id, group in assignments if doc_id in range(2000, 2040)
    )
    assert len(frequent_counts) == block_counts[0] > 5
    assert max(frequent_counts.values()) < 1.5 * frequent_counts.total() / len(
        frequent_counts
    )


def test_finds_duplicates_at_end_of_very_long_doc(spark):
    long_text = generate_text(1, 150_000)
    assert_matches_brute_force(
        spark, [(1, long_text[-300:]), (2, long_text), (3, "x" * 1_000_000)]
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_docs_df(spark, [(1, "b c"), (2, "a\n\nb  c d\te")])
    result_df = remove_repeated_windows(docs_df, 2).select(
        "doc_id", "removed_spans", "clean_text"
    )
    assert collect_sorted_rows(result_df) == [
        (1, [], "b c"),
        (2, [(3, 8)], "a\n\nd\te"),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    assert_matches_brute_force(spark, docs)
