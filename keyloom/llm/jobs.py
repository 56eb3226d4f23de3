"""Jobs that run each corpus operator on a full table, given a session and a data directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Jobs return digests instead of large values. Where a job can be expressed in SQL, ``sql/<job>.sql``
holds a DuckDB reference query that the tests compare it against.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.alignment import align_tokenizers
from keyloom.llm.collocations import mine_collocations
from keyloom.llm.columns import let, text_or_empty, split_words
from keyloom.llm.hamming_search import nearest_codes, sign_code
from keyloom.llm.jaccard import near_duplicates
from keyloom.llm.minhash import minhash_duplicates
from keyloom.llm.packing import pack_documents
from keyloom.llm.piece_codec import PieceCodec
from keyloom.llm.quality_classifier import fit_quality_model, score_quality
from keyloom.llm.quality_rules import apply_quality_rules
from keyloom.llm.rule_ensemble import RuleEnsemble
from keyloom.llm.sharding import assign_shards, write_shards
from keyloom.llm.suffix_dedup import remove_repeated_bytes
from keyloom.llm.warc import index_pages, read_archives, write_archives
from keyloom.llm.window_dedup import remove_repeated_windows
from keyloom.operators.estimates import estimated_bytes
from keyloom.session import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARD_BYTES = 16 << 20

_SMALL_CORPUS_BYTES = 24 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a corpus across all cores if it is too small for one file split per core."""
    if estimated_bytes(docs) > _SMALL_CORPUS_BYTES:
        return docs
    return docs.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")


def expected_sql(job: str) -> str:
    """Return the DuckDB reference query for a job."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{job}.sql")
        .read_text(encoding="utf-8")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, storing duplicate payloads as revisit records, and index the output."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return index_pages(read_archives(spark, archive_dir)).drop("url")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with its CRC-32."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), WORD_TOKENIZER)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and ``kept`` flag after per-source boilerplate removal."""
    return apply_quality_rules(
        repartition_small_corpus(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_left",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors by sign-bit Hamming distance for each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return nearest_codes(codes, codes.where(F.col("id") % 20 == 0), k=10)


def dedup_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and output digests."""
    cleaned = remove_repeated_windows(read_table(spark, data_dir, "documents"))

    def summarize(remaining_words: Column) -> Column:
        digest = F.sha2(F.array_join(remaining_words, " "), 256).alias("kept_sha256")
        return F.struct(
            (F.col("n_words") - F.size(remaining_words)).alias("n_removed"), digest
        )

    summary = let(split_words(F.col("clean_text")), summarize).alias("rest")
    return cleaned.select("doc_id", "n_words", summary).select(
        "doc_id", "n_words", "rest.*"
    )


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text and return the shard assignments."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), SHARD_BYTES)
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    written = write_shards(sharded, scratch_folder(spark, "shards"))
    return written.select(
        "doc_id", n_bytes, "shard", "shard_depth", "shard_bytes", "oversized"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on 5-word shingles."""
    clustered = near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=False
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def count_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster as in :func:`group_near_duplicates` and count each document's near duplicates."""
    clustered = near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = repartition_small_corpus(read_table(spark, data_dir, "documents"))
    scored = score_quality(docs, quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the encoding round-trips."""
    pieces = PieceCodec(spark, PIECE_MODEL).encode_checked("text").alias("pieces")
    encoded = repartition_small_corpus(read_table(spark, data_dir, "documents")).select(
        "doc_id", pieces
    )
    n_tokens = F.size("pieces.ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "pieces.*")


def dedup_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return byte counts, span counts and output digests."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def align_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    docs = repartition_small_corpus(read_table(spark, data_dir, "documents"))
    aligned = align_tokenizers(docs, BYTE_TOKENIZER, PIECE_MODEL).documents
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 highest-scoring bigram and trigram collocations per language."""
    return mine_collocations(
        repartition_small_corpus(read_table(spark, data_dir, "documents"))
    )


def dedup_by_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.85 on 3-word shingles; flag those to keep."""
    clustered = minhash_duplicates(
        repartition_small_corpus(read_table(spark, data_dir, "documents")),
        0.85,
        shingle=3,
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")
