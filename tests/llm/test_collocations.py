"""Test phrase counts and collocations against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.llm import collocations
from keyloom.llm.blocks import BLOCK_BYTES_SETTING
from keyloom.llm.collocations import count_phrases, mine_collocations
from keyloom.llm.multikey import frequent_prefixes
from keyloom.session import configured
from tests.llm.corpora import make_edge_case_docs
from tests.support import assert_rows, create_df


def generate_repetitive_text(seed, n_words):
    """Generate text from a small vocabulary so that many phrases repeat and have tied counts."""
    rng = random.Random(seed)
    words = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "new york",
        "ice cream van",
        "\U0001f600",
        "ｚ",
        "a\xa0b",
    ]
    separators = [" "] * 30 + [*"\t.,;:!?\n\x0b\x0c\r", "  ", ". "]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(n_words))


def corpus(spark, docs):
    docs_df = create_df(
        spark, "doc_id bigint, text string, lang string", docs
    ).repartition(3)
    return docs_df.withColumns(
        {name: F.lit("x") for name in ("phrase", "count", "rank", "block")}
    )


def count_ngrams(docs, max_words):
    counts = Counter()
    for _, text, lang in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def brute_force_collocations(counts, min_count, max_per_language):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    max_superphrase_counts = Counter()
    scored = []
    ranks = Counter()
    for (lang, words), count in candidates.items():
        for subphrase in {
            words[i:j] for j in range(len(words) + 1) for i in range(j)
        } - {words}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, *part_counts = min(
            (10**6 * count * count // (x * y), k, x, y)
            for k, (x, y) in enumerate(split_counts)
        )
        if 2 * max_superphrase_counts[lang, words] < count:
            scored.append(
                (lang, " ".join(words), count, *part_counts, counts[lang, ()], score)
            )
    for lang, *row in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= max_per_language:
            yield lang, ranks[lang], *row


@settings(max_examples=200)
@given(
    st.lists(st.tuples(*[st.integers(-1, 3)] * 3, st.integers(1, 3))), st.integers(1, 8)
)
def test_frequent_prefixes_match_brute_force(suffixes, min_count):
    table = np.array(suffixes, np.int64).reshape(-1, 4)
    counts = Counter()
    for *keys, weight in suffixes:
        counts.update(
            {tuple(keys[:n]): weight for n in (1, 2, 3) if min(keys[:n]) >= 0}
        )
    keys, exempt_lengths = table.ravel(), 1 * (table[:, 0] == 2)
    levels = frequent_prefixes(
        keys, 4 * np.arange(len(table)), table[:, 3], exempt_lengths, min_count, 3
    )
    actual = [
        (tuple(keys[offset : offset + length]), count)
        for length, level in enumerate(levels, start=1)
        for offset, count in zip(*level)
    ]
    expected = [
        (prefix, n) for prefix, n in counts.items() if n >= min_count or prefix == (2,)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("max_words", "min_count", "n_best"), [(3, 10, 2000), (5, 2, 40)]
)
def test_edge_cases_with_skewed_prefixes_and_multi_stage_shuffle(
    spark, many_blocks, max_words, min_count, n_best
):
    langs = ["en", "en", "EN", None, "und", "", "e n"]
    docs = [
        (n, generate_repetitive_text(n % 40, 20 + 3 * n), langs[n % 7])
        for n in range(70)
    ]
    docs += [(n, "ha " * 200, "en") for n in range(6)] + [
        (*doc, "odd") for doc in make_edge_case_docs()
    ]
    docs += [(80, ". ,", "wordless"), (81, "alone", "rare")]
    result_df = mine_collocations(corpus(spark, docs), max_words, min_count, n_best)
    counts = count_ngrams(docs, max_words)
    assert_rows(result_df, list(brute_force_collocations(counts, min_count, n_best)))
    frequent = [(key, n) for key, n in counts.items() if n >= min_count or not key[1]]
    expected = [(lang, " ".join(words), len(words), n) for (lang, words), n in frequent]
    assert_rows(count_phrases(corpus(spark, docs), max_words, min_count), expected)


def test_hot_bigram_does_not_skew_buckets(spark, monkeypatch):
    original_send = collocations.send_from_texts
    bucket_sizes = []

    def record_bucket_sizes(*args):
        buckets = original_send(*args)
        bucket_sizes.extend(
            row[1] for row in buckets.parcels.groupBy("block").sum("n_rows").collect()
        )
        return buckets

    monkeypatch.setattr(collocations, "send_from_texts", record_bucket_sizes)
    docs = [
        (n, " ".join(f"hot pair w{n}x{k}" for k in range(50)), "en") for n in range(300)
    ]
    with configured(spark, {BLOCK_BYTES_SETTING: 8000}):
        counts_df = count_phrases(corpus(spark, docs)).where("n_words = 2")
        assert_rows(counts_df, [("en", "hot pair", 2, 15_000)])
    assert len(bucket_sizes) > 25 and max(bucket_sizes) < 1.5 * min(bucket_sizes)


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    counts = {
        (): 9 * 10**15,
        ("x",): 3 * 10**15 + 1,
        ("y",): 3 * 10**15,
        ("x", "y"): 3 * 10**15,
    }
    rows = [
        ("en", " ".join(words), len(words), count) for words, count in counts.items()
    ]
    counts_df = create_df(
        spark, "lang string, phrase string, n_words int, count bigint", rows
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    [row] = mine_collocations(corpus(spark, [])).collect()
    assert row.score == 999_999


@pytest.mark.parametrize(
    "docs",
    [[], [(1, None, None)], [(1, generate_repetitive_text(1, 150_000), "en")]],
    ids=["empty", "null", "long"],
)
def test_empty_and_very_long_input(spark, docs):
    expected = list(brute_force_collocations(count_ngrams(docs, 3), 10, 2000))
    assert_rows(mine_collocations(corpus(spark, docs)), expected)
