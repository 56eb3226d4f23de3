"""Test the full-table jobs on the sample tables."""

import hashlib
import os
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm import jobs
from keyloom.llm.__main__ import main
from tests.llm import (
    test_alignment,
    test_packing,
    test_piece_codec,
    test_quality_classifier,
    test_suffix_dedup,
)
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows

SMALL_DATA_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark):
    return dict(
        jobs.read_table(spark, SMALL_DATA_DIR, "documents")
        .select("doc_id", "text")
        .collect()
    )


def test_pack_corpus_has_correct_checksums_and_low_padding(spark, texts):
    pieces = jobs.pack_corpus(spark, SMALL_DATA_DIR).collect()
    token_ids = {
        doc_id: np.array(test_packing.ids_of(text), "<u4")
        for doc_id, text in texts.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, token_ids.values()))
    assert n_tokens > 0.97 * 4096 * len({piece.sequence_id for piece in pieces})


def test_shards_respect_size_limit_and_include_every_document(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jobs, "SHARD_BYTES", 100_000)
    shards_df = jobs.shard_corpus(spark, SMALL_DATA_DIR)
    sizes_df = shards_df.select("doc_id", "n_bytes", "oversized")
    assert_rows(
        sizes_df,
        [(doc_id, len(text.encode()), False) for doc_id, text in texts.items()],
    )
    totals = collect_sorted_rows(
        shards_df.groupBy("shard", "shard_bytes").sum("n_bytes")
    )
    assert len(totals) > 4 and all(
        reported_bytes == actual_bytes <= 100_000
        for _, reported_bytes, actual_bytes in totals
    )


def test_quality_scores_match_reference_implementation(spark, texts):
    score_text = partial(
        test_quality_classifier.plain_score, jobs.quality_model(spark, SMALL_DATA_DIR)
    )
    scores_df = jobs.classify_quality(spark, SMALL_DATA_DIR).select("doc_id", "score")
    assert_rows(
        scores_df, [(doc_id, float(score_text(text))) for doc_id, text in texts.items()]
    )


def test_encode_pieces_matches_sentencepiece(spark, texts):
    encode = test_piece_codec.REFERENCE_TOKENIZER.encode
    encoded_df = jobs.encode_pieces(spark, SMALL_DATA_DIR).drop("n_tokens")
    assert_rows(
        encoded_df, [(doc_id, encode(text), True) for doc_id, text in texts.items()]
    )


def test_dedup_byte_strings_matches_brute_force(spark, texts):
    expected = []
    for (
        doc_id,
        spans,
        deduplicated_bytes,
        _,
    ) in test_suffix_dedup.brute_force_suffix_dedup(texts.items(), 200):
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(deduplicated_bytes).hexdigest()
        expected.append(
            (doc_id, size, size - len(deduplicated_bytes), len(spans), digest)
        )
    assert_rows(jobs.dedup_byte_strings(spark, SMALL_DATA_DIR), expected)


def test_align_corpus_matches_brute_force(spark, texts):
    documents, _ = test_alignment.brute_force_alignment(texts.items())
    digests = [
        row[-1] and hashlib.sha256(row[-1].encode()).hexdigest() for row in documents
    ]
    expected = [(*row[:-1], digest) for row, digest in zip(documents, digests)]
    assert_rows(jobs.align_corpus(spark, SMALL_DATA_DIR), expected)


def test_predicts_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    scored_df = jobs.classify_quality(spark, data_dir)
    labels_df = jobs.read_table(spark, data_dir, "labels")
    by_label = scored_df.where("held_out").join(labels_df, "doc_id").groupBy("quality")
    recalls_df = by_label.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert [recall > 0.9 for _, recall in recalls_df.collect()] == [True, True]

    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    jobs.read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        jobs.classify_quality(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)


def test_job_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("keyloom.llm.__main__.build_session", lambda: spark)
    main(["nearest_embeddings", SMALL_DATA_DIR, str(tmp_path / "nearest")])
    output_df = spark.read.parquet(str(tmp_path / "nearest"))
    assert_matches_sql(
        output_df, jobs.expected_sql("nearest_embeddings"), SMALL_DATA_DIR
    )
