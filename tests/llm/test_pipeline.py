"""Test each pipeline stage on synthetic cases and the full pipeline on the sample tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyloom.llm.jobs import quality_model
from tests.llm import test_jaccard, test_packing, test_suffix_dedup
from tests.llm.corpora import (
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.llm.test_quality_classifier import plain_score
from tests.support import assert_rows

SMALL_DATA_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
CONFLICTING_COLUMNS = [
    "source",
    "kept",
    "score",
    "clean_text",
    "component_id",
    "content",
    "row",
]


def documents(spark, docs):
    docs_df = create_docs_df(spark, docs, CONFLICTING_COLUMNS)
    return docs_df.withColumn("n_chars", F.char_length("text").cast("bigint"))


def run_and_check_stage(stage, spark, docs):
    """Run a stage, validate its schema and other columns, and return sorted (doc_id, text) pairs."""
    input_df = documents(spark, docs)
    result_df = stage(spark, input_df, SMALL_DATA_DIR)
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert all(row[name] == "x" for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(((row.doc_id, row.text) for row in rows), key=repr)


def test_rules_strip_boilerplate_and_drop_rejected_documents(spark):
    docs = [(n, generate_text(n, 60) + "\nAll rights reserved") for n in range(6)]
    docs += [(6, "too short"), (7, "again and " * 50), (8, None)]
    output_docs = run_and_check_stage(corpus_pipeline.filter_by_rules, spark, docs)
    assert output_docs == [(n, generate_text(n, 60)) for n in range(6)]


def test_classifier_filters_out_low_quality_documents(spark):
    tables = (
        spark.read.parquet(f"{SMALL_DATA_DIR}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = next(tables).join(next(tables), "doc_id").collect()
    output_docs = dict(
        run_and_check_stage(
            corpus_pipeline.filter_by_classifier, spark, [row[:2] for row in rows]
        )
    )
    assert sum((row.doc_id in output_docs) == row.quality for row in rows) > 0.95 * len(
        rows
    )


def test_keeps_one_document_per_near_duplicate_cluster(spark):
    base_text = generate_text(1, 200)
    docs = [
        (3, base_text),
        (1, replace_random_words(base_text, 1, 2)),
        (2, base_text),
        (4, "other"),
        (4, "other"),
        (5, None),
    ]
    output_docs = run_and_check_stage(corpus_pipeline.drop_near_duplicates, spark, docs)
    assert output_docs == [docs[1], (4, "other"), (5, None)]


def test_removes_repeated_passages(spark):
    docs = [
        (1, f"one<{generate_text(1, 60)}>two"),
        (2, f"three[{generate_text(1, 60)}]"),
        (3, generate_text(3, 60)),
    ]
    output_docs = run_and_check_stage(
        corpus_pipeline.remove_repeated_passages, spark, docs
    )
    assert output_docs == [(1, "one<>two"), (2, "three[]"), docs[2]]


def test_drops_only_documents_left_blank_by_passage_removal(spark):
    passage = generate_text(1, 60)
    docs = [
        (1, f"<{passage}>"),
        (2, passage),
        (3, f" {passage}\n"),
        (4, ""),
        (5, " "),
        (6, None),
    ]
    output_docs = run_and_check_stage(
        corpus_pipeline.remove_repeated_passages, spark, docs
    )
    assert output_docs == [(1, "<>"), (4, ""), (5, " "), (6, "")]


@pytest.mark.parametrize(
    "docs",
    [[], [*make_edge_case_docs(), (1, generate_text(1, 100_000))]],
    ids=["empty", "odd"],
)
def test_all_stages_match_reference_on_empty_and_edge_case_input(spark, docs):
    model = quality_model(spark, SMALL_DATA_DIR)
    components = test_jaccard.brute_force_components(docs, 75, 5)
    deduplicated_docs = [
        (row[0], row[-1])
        for row in test_suffix_dedup.brute_force_suffix_dedup(docs, 200)
    ]
    retained_docs = [
        doc
        for doc, (_, text) in zip(deduplicated_docs, docs)
        if doc[1] == (text or "") or split_words(doc[1])
    ]
    expected = {
        "quality_rules": [doc for doc in docs if len(split_words(doc[1])) >= 50],
        "quality_classifier": [
            doc for doc in docs if plain_score(model, doc[1]) >= 0.3
        ],
        "near_duplicates": {
            doc
            for doc, component_row in zip(docs, components)
            if component_row[2] == doc[0]
        },
        "suffix_dedup": retained_docs,
    }
    *stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in stages:
        assert run_and_check_stage(stage, spark, docs) == sorted(
            expected[name], key=repr
        )
    first_pieces_df = pack(spark, documents(spark, docs), SMALL_DATA_DIR).where(
        "start = 0"
    )
    token_counts = [(doc_id, len(test_packing.ids_of(text))) for doc_id, text in docs]
    assert_rows(first_pieces_df.select("doc_id", "doc_tokens"), token_counts)


def test_full_pipeline_packs_most_documents_without_duplicates(spark):
    docs_df = spark.read.parquet(f"{SMALL_DATA_DIR}/documents.parquet")
    packed_df = docs_df.join(
        corpus_pipeline.run(spark, SMALL_DATA_DIR), "doc_id", "left_semi"
    )
    assert (
        0.5 * docs_df.count()
        < packed_df.count()
        == packed_df.select("text").distinct().count()
    )
