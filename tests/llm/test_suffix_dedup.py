"""Tests for byte-level substring deduplication and prefix doubling against brute force."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from keyloom.llm import arrays, blocks
from keyloom.llm.doubling import RUNS_SCHEMA, double_prefixes
from keyloom.llm.scratch import ScratchSpace
from keyloom.llm.suffix_dedup import _find_periodic_ranges, remove_repeated_bytes
from keyloom.session import configured
from tests.llm.corpora import (
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows, create_df, collect_sorted_rows


def brute_force_suffix_dedup(docs, length):
    def get_substrings(data):
        return [data[pos : pos + length] for pos in range(len(data) - length + 1)]

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        substring for _, data in encoded for substring in get_substrings(data)
    )
    for doc_id, data in encoded:
        mask = bytearray(b"k" * len(data))
        for pos, substring in enumerate(get_substrings(data)):
            if counts[substring] > 1:
                mask[pos : pos + length] = b"r" * length
        retained_parts = [
            data[slice(*match.span())] for match in re.finditer(b"k+", mask)
        ]
        removed_spans = [match.span() for match in re.finditer(b"r+", mask)]
        yield doc_id, removed_spans, b"".join(retained_parts), "".join(
            part.decode(errors="ignore") for part in retained_parts
        )


def assert_matches_brute_force(spark, docs, length=200, extra=()):
    result_df = remove_repeated_bytes(create_docs_df(spark, docs, extra), length)
    actual_df = result_df.select("doc_id", "removed_spans", "kept_bytes", "clean_text")
    assert_rows(actual_df, list(brute_force_suffix_dedup(docs, length)))
    return result_df


def test_handles_duplicates_shared_passages_overlaps_and_edge_case_docs(
    spark, many_blocks
):
    base_text = generate_text(1, 300)
    passage = generate_text(2, 50)
    ascii_bytes = generate_text(3, 200).encode("ascii", "ignore")
    docs = [
        (n, f"{generate_text(n, 20)} {passage} {generate_text(n + 100, 9)}")
        for n in range(10, 50)
    ]
    docs += [(n, replace_random_words(base_text, n, n % 9)) for n in range(50, 70)]
    docs += [(70, "a" * 200), (71, "b" * 201), (72, "start " + "cd " * 150 + "end")]
    docs += [
        (73, f"é{generate_text(4, 40)}日"),
        (74, f"ĩ{generate_text(4, 40)}旦"),
        (75, f"{generate_text(5, 40)}|" * 2),
    ]
    # Add shared substrings of 199 and 200 bytes, and two halves that must not match across documents.
    for doc_id, delimiter in ((80, "<"), (81, ">")):
        docs.append(
            (
                doc_id,
                delimiter.join(
                    ["", ascii_bytes[:199].decode(), ascii_bytes[300:500].decode(), ""]
                ),
            )
        )
    full_text = ascii_bytes[600:900].decode()
    docs += [(82, full_text), (83, full_text[:150]), (84, full_text[150:])]
    extra_columns = ["digest", "position", "rank", "spans", "kept_bytes", "Clean_Text"]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = assert_matches_brute_force(
            spark, docs + make_edge_case_docs(), extra=extra_columns
        )
    assert collect_sorted_rows(result_df.select(*extra_columns[:4]).distinct()) == [
        ("x",) * 4
    ]


@pytest.mark.parametrize("length", [3, 37])
def test_small_vocabulary_matches_brute_force(spark, many_blocks, length):
    rng = random.Random(length)
    vocab_size = 40 // length + 3
    vocab = [
        "".join(rng.choices("abcdefgé🧶", k=length // 6 + 1)) for _ in range(vocab_size)
    ]
    docs = [(n, "".join(rng.choices(vocab, k=rng.randrange(30)))) for n in range(60)]
    assert_matches_brute_force(spark, docs, length)


def test_finds_duplicates_throughout_very_long_docs(spark):
    long_text = generate_text(1, 40_000)
    excerpts = "".join(
        long_text[pos : pos + 230] for pos in range(0, len(long_text), 1111)
    )
    assert_matches_brute_force(
        spark, [(1, long_text), (2, excerpts), (3, "x" * 100_000 + "y")]
    )


@pytest.mark.parametrize("length", [12, 200])
def test_periodic_runs_and_their_boundaries_match_brute_force(
    spark, many_blocks, length
):
    rng = random.Random(length)
    patterns = ["x", "ab", "é", "aab", "=-" * 3 + "+", generate_text(1, 4)]

    def make_periodic_run():
        pattern = rng.choice(patterns)
        return (pattern * 5 * length)[rng.randrange(3) : rng.randrange(5 * length)]

    docs = [
        (n, "".join(make_periodic_run() for _ in range(rng.randint(1, 3))))
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark, [*docs, (60, "q" * 9 * length), (61, "q" * length)], length
    )


@pytest.mark.parametrize("length", [3, 12, 200])
def test_substrings_skip_ranking_only_after_two_occurrences_in_same_doc(length):
    rng = random.Random(length)
    patterns = [b"x", b"\0", b"ab", b"aab", b"0123456789" * 3 + b"!"]

    def make_periodic_run():
        return (rng.choice(patterns) * 8 * length)[: rng.randrange(8 * length)]

    texts = [
        b"".join(make_periodic_run() for _ in range(rng.randrange(4)))
        for _ in range(200)
    ]
    data, offsets = arrays.flatten_text_bytes(pa.array(texts))
    starts, ends = _find_periodic_ranges(data, offsets, length)
    assert len(starts) > 20
    for start, end, row in zip(starts, ends, offsets.searchsorted(starts, "right") - 1):
        text = texts[row]
        for pos in range(start - offsets[row], end - offsets[row]):
            substring = text[pos : pos + length]
            assert (
                len(substring) == length
                and 0 < text.find(substring, text.find(substring) + 1) < pos
            )


def test_long_periodic_runs_use_bounded_memory(spark, monkeypatch):
    original_table_of = blocks.table_of

    def check_memory_and_build_table(columns, schema):
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        if peak_bytes > 150e6 or len(pa.table(columns)) > 10_000:
            raise MemoryError("too much for the test")
        return original_table_of(columns, schema)

    def open_with_memory_tracing(payloads, original_open=blocks._opened):
        tracemalloc.start()
        return original_open(payloads)

    monkeypatch.setattr(blocks, "table_of", check_memory_and_build_table)
    monkeypatch.setattr(blocks, "_opened", open_with_memory_tracing)
    size = 8 << 20
    docs_df = create_docs_df(
        spark, [(1, f"<{'x' * size}>"), (2, f"[{'ab' * (size // 2)}]")]
    )
    actual_df = remove_repeated_bytes(docs_df).select(
        "doc_id", "removed_spans", "clean_text"
    )
    assert_rows(actual_df, [(1, [(1, size + 1)], "<>"), (2, [(1, size + 1)], "[]")])


@pytest.mark.parametrize("docs", [[], [(1, None), (2, generate_text(1, 100))]])
def test_handles_input_without_duplicates(spark, docs):
    assert_matches_brute_force(spark, docs)


def test_prefix_doubling_ranks_suffixes_by_first_occurrence_of_prefix(spark):
    text = "".join(random.Random(0).choices("ab", k=700))

    def get_tied_ranks(depth):
        prefixes = [text[pos : pos + depth] for pos in range(len(text) - depth + 1)]
        return {
            pos: text.index(p)
            for pos, p in enumerate(prefixes)
            if prefixes.count(p) > 1
        }

    runs_df = create_df(
        spark, RUNS_SCHEMA, [(pos, 1, rank) for pos, rank in get_tied_ranks(1).items()]
    )
    with ScratchSpace(spark) as scratch:
        actual = collect_sorted_rows(double_prefixes(runs_df, 1, 11, 1, scratch))
    assert {
        pos + n: rank + n for pos, size, rank in actual for n in range(size)
    } == get_tied_ranks(11)
