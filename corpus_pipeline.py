"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage but
the last returns documents with up-to-date ``text`` and ``n_chars``. Nulls, empty text, duplicates
and ties are handled by the stage's operator. Extra columns pass through regardless of their names.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.columns import WORD_PATTERN, id_or_max
from keyloom.llm.jaccard import near_duplicates
from keyloom.llm.jobs import (
    WORD_TOKENIZER,
    quality_model,
    read_table,
    repartition_small_corpus,
)
from keyloom.llm.packing import assemble_sequences, pack_documents
from keyloom.llm.quality_classifier import score_quality
from keyloom.llm.quality_rules import BoilerplateThresholds, apply_quality_rules
from keyloom.llm.scratch import ScratchSpace, materialize_table
from keyloom.llm.suffix_dedup import remove_repeated_bytes
from keyloom.session import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents.

    Duplicates count once in boilerplate detection, so the near-duplicate stage can keep one copy.
    """
    thresholds = BoilerplateThresholds(copies_count_once=True)
    evaluated_df = apply_quality_rules(
        _wrap_columns(repartition_small_corpus(docs), "source"), thresholds
    )
    return _unwrap_columns(evaluated_df.where("kept"), F.col("clean_text"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    scored_df = score_quality(_wrap_columns(docs), quality_model(spark, sf_dir))
    return _unwrap_columns(scored_df.where("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster and drop duplicate rows."""
    join_keys = {"id": id_or_max(), "content": F.xxhash64("text")}
    keyed_df = _wrap_columns(docs).withColumns(join_keys)
    clustered_df = near_duplicates(keyed_df, count_links=False)
    canonical_df = clustered_df.where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select(*join_keys)
    # Deduplicating on the join keys lets the join reuse the partitioning, so text is shuffled once.
    return _unwrap_columns(
        keyed_df.dropDuplicates(list(join_keys)).join(
            canonical_df.distinct(), list(join_keys)
        )
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of at least 200 bytes that occurs more than once.

    A document is dropped only if the removal leaves it with no words to pack.
    """
    cleaned_df = remove_repeated_bytes(_wrap_columns(docs))
    clean_text = F.col("clean_text")
    return _unwrap_columns(
        cleaned_df.where(
            (F.size("removed_spans") == 0) | clean_text.rlike(WORD_PATTERN)
        ),
        clean_text,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, assigned to 4096-token sequences."""
    chunks_df = pack_documents(docs, WORD_TOKENIZER)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize_table(last_stage(spark, docs, sf_dir), last_name)


def _wrap_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's inputs, nesting other columns in a struct to avoid name collisions."""
    row_struct = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", *required_columns, row_struct.alias("row"))


def _unwrap_columns(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Restore the original columns, optionally updating ``text`` and ``n_chars``."""
    field_types = {field.name: field.dataType for field in df.schema["row"].dataType}
    overrides = {"text": F.col("text")}
    if new_text is not None:
        df = df.withColumn("text", new_text)
        overrides["n_chars"] = F.char_length("text").cast(
            field_types.get("n_chars", "bigint")
        )
    return df.select(
        *(overrides.get(name, F.col("row")[name]).alias(name) for name in field_types)
    )


def main() -> None:
    """Write padded training sequences for the documents in a data directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args()
    chunks_df = run(build_session(), args.data_folder)
    assemble_sequences(chunks_df).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
