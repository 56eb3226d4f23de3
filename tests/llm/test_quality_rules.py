"""Tests for text statistics and boilerplate line removal."""

import random
import re
from collections import Counter, defaultdict

import pytest

from keyloom.llm.columns import text_or_empty
from keyloom.llm.quality_rules import (
    BoilerplateThresholds,
    apply_quality_rules,
    base_statistics,
)
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_df, get_physical_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def brute_force_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def brute_force_quality_rules(rows, thresholds):
    def normalize_line(line):
        return tuple(split_words(re.sub("[0-9]+", "0", line.lower())))

    docs_by_key = defaultdict(set)
    for doc_id, text, host in rows:
        for line in filter(None, map(normalize_line, (text or "").split("\n"))):
            for key in (host, line), host:
                docs_by_key[key].add(text if thresholds.copies_count_once else doc_id)
    for doc_id, text, host in rows:
        max_doc_freq = max(
            thresholds.max_docs, thresholds.max_share * len(docs_by_key[host])
        )
        lines = (text or "").split("\n")
        clean_lines = [
            line
            for line in lines
            if len(docs_by_key[host, normalize_line(line)]) <= max_doc_freq
        ]
        n_words, *_, fails_base_rules = brute_force_statistics(text or "")
        n_words_left = len(split_words("\n".join(clean_lines)))
        has_enough_words = n_words_left >= max(
            thresholds.min_words_left, thresholds.min_share_left * n_words
        )
        passes_filter = not fails_base_rules and (
            clean_lines == lines or has_enough_words
        )
        yield doc_id, "\n".join(clean_lines), len(lines) - len(
            clean_lines
        ), n_words_left, passes_filter


@pytest.mark.parametrize("copies_count_once", [False, True])
def test_line_removal_and_filtering_match_brute_force(spark, copies_count_once):
    rng = random.Random(1)
    thresholds = BoilerplateThresholds(
        max_share=0.1, copies_count_once=copies_count_once
    )
    shared_lines = [
        "",
        " \t",
        "Page 1",
        "page  22\r",
        *(generate_text(n, 5 * n) for n in range(1, 15)),
    ]

    def make_text(n):
        lines = [
            generate_text(100 + n, rng.randrange(90)),
            *rng.choices(shared_lines, k=rng.randrange(6)),
        ]
        return "\n".join(rng.sample(lines, len(lines)))

    rows = [(n, make_text(n), rng.choice(["a", "a", "b", None])) for n in range(150)]
    rows += [(n, generate_text(500, 60), "a") for n in range(500, 530)] + [
        (600, generate_text(600, 60), "a")
    ] * 30
    rows += [(*doc, "b") for doc in make_edge_case_docs()]
    result_df = apply_quality_rules(create_df(spark, SCHEMA, rows), thresholds)
    actual_df = result_df.select(
        "doc_id", "clean_text", "n_lines_removed", "n_words_left", "kept"
    )
    assert_rows(actual_df, list(brute_force_quality_rules(rows, thresholds)))
    assert result_df.where("doc_id = 500").first().kept == copies_count_once


def test_base_statistics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "é#", "🧶<", "\n", "\n", "\r", " ", "\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(100)]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        "a a a",
        "a a a a",
        generate_text(2, 120_000) + " " + generate_text(2, 9),
    ]
    texts += [
        f"{generate_text(3, n)} {generate_text(4, 100 - 2 * n)} {generate_text(3, n)}"
        for n in (25, 26)
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]
    actual_df = create_docs_df(spark, docs).select(
        "doc_id", base_statistics(text_or_empty())
    )
    assert_rows(
        actual_df,
        [(doc_id, brute_force_statistics(text or "")) for doc_id, text in docs],
    )


def test_removes_lines_only_on_hosts_where_they_are_frequent(spark):
    def make_footer(n):
        return f"{'Page' if n % 2 else ' PAGE '} {n} of\tthe site\r"

    boilerplate = generate_text(0, 80)
    rows = [
        (n, f"{generate_text(n, 60)}\n\n{make_footer(n)}", "a") for n in range(1, 7)
    ]
    rows += [
        (n, f"{generate_text(n, 60)}\n\n{make_footer(n)}", "b") for n in range(11, 16)
    ]
    rows += [
        (n, f"{boilerplate}\n{generate_text(n, 58 + n)}", None) for n in range(20, 26)
    ]
    result_df = apply_quality_rules(create_df(spark, SCHEMA, rows))
    assert_rows(
        result_df.select(
            "doc_id", "clean_text", "n_lines_removed", "n_words_left", "kept"
        ),
        [(n, generate_text(n, 60) + "\n", 1, 60, True) for n in range(1, 7)]
        + [(n, text, 0, 65, True) for n, text, source in rows if source == "b"]
        + [(n, generate_text(n, 58 + n), 1, 58 + n, n >= 22) for n in range(20, 26)],
    )
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_removes_line_only_if_it_also_exceeds_max_share(spark):
    rows = [
        (n, generate_text(n, 60) + "\nmenu" * (n < 10) + "\nhome" * (n < 11), "a")
        for n in range(20)
    ]
    result_df = apply_quality_rules(
        create_df(spark, SCHEMA, rows), BoilerplateThresholds(max_share=0.5)
    )
    assert (
        result_df.where("doc_id = 0").first()["clean_text"]
        == generate_text(0, 60) + "\nmenu"
    )


def test_handles_duplicates_edge_case_docs_and_column_name_collisions(spark):
    docs = make_edge_case_docs() + [(n, generate_text(1, 60)) for n in range(20)]
    extra_columns = [
        "source",
        "id",
        "host",
        "content",
        "line",
        "lines",
        "KEPT",
        "n_words",
    ]
    result_df = apply_quality_rules(
        create_docs_df(spark, docs, extra_columns),
        BoilerplateThresholds(copies_count_once=True),
    )
    expected = [
        (doc_id, text or "", len(split_words(text)) >= 50) for doc_id, text in docs
    ]
    assert_rows(result_df.select("doc_id", "clean_text", "kept"), expected)
    assert collect_sorted_rows(result_df.select(*extra_columns[:6]).distinct()) == [
        ("x",) * 6
    ]


def test_handles_empty_input(spark):
    assert apply_quality_rules(create_df(spark, SCHEMA, [])).collect() == []
