"""Helpers for running deduplication operators on a corpus's distinct texts instead of its rows.

Each text is processed once, regardless of how many copies it has. It is keyed by its SHA-256
``digest`` and by ``first_id``, the smallest id among its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from keyloom.functions.columns import integer_divide
from keyloom.llm.arrays import merge_intervals, lengths_to_offsets
from keyloom.llm.blocks import (
    PARCEL_SCHEMA,
    Blocks,
    block_bytes,
    get_block_count,
    by_block,
    pack_parcels,
)
from keyloom.llm.columns import annotate, let, id_or_max, text_or_empty

SPAN_ROWS_SCHEMA = "first_id bigint, digest binary, start int, end int"
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_TEXT_KEY = ["first_id", "digest"]
# Duplicates of a row tolerated in one block; above this, a deduplication shuffle is worthwhile.
_MAX_REPEATS = 8

# A position identifies a corpus byte: the block id, then this many bits of offset within the block.
OFFSET_BITS = 32


def text_digest() -> Column:
    """Return the SHA-256 digest of a document's text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one row per text with ``digest``, ``first_id``, ``n_copies`` and total ``n_bytes``."""
    return docs.groupBy(text_digest().alias("digest")).agg(
        F.min(id_or_max()).alias("first_id"),
        F.count("*").alias("n_copies"),
        F.sum(F.octet_length(text_or_empty())).alias("n_bytes"),
    )


def text_blocks(
    docs: DataFrame, texts: DataFrame, overlap: int | None = None
) -> Blocks:
    """Partition distinct texts into blocks of ``first_id``, ``digest``, ``n_copies`` and ``text``.

    Rows are partitioned by both id and text to spread copies across blocks. A text is kept only in
    the block of its first copy. Copies with the same id land in the same block, so if they could
    overflow it they are deduplicated first, mostly map-side.

    If ``overlap`` is set, long texts are split across blocks in chunks that overlap by that many
    bytes. ``origin`` is a chunk's byte offset within its text.
    """
    spark, row_overhead = docs.sparkSession, 64
    estimated_size = F.col("n_bytes") + row_overhead * F.col("n_copies")
    n_bytes, max_bytes = (
        n or 0 for n in texts.agg(F.sum(estimated_size), F.max(estimated_size)).first()
    )
    n_blocks = get_block_count(spark, n_bytes)
    stride = max(block_bytes(spark) // 8, overlap or 1)
    block = F.pmod(
        F.xxhash64(*_TEXT_KEY) + integer_divide("origin", stride), F.lit(n_blocks)
    )
    block = block.cast("int").alias("block")
    rows = docs.select(
        id_or_max().alias("first_id"),
        text_digest().alias("digest"),
        text_or_empty().cast("binary").alias("text"),
    )
    if max_bytes > block_bytes(spark) and _max_rows_per_id(docs) > _MAX_REPEATS:
        rows = rows.distinct()

    def chunk_offsets(size: Column) -> Column:
        max_offset = (
            F.lit(0) if overlap is None else F.greatest(size - overlap - 1, F.lit(0))
        )
        return F.sequence(F.lit(0), max_offset.cast("int"), F.lit(stride))

    def split_into_chunks(row: Column) -> Column:
        def build_chunk(origin: Column) -> Column:
            text = row["text"].substr(origin + 1, F.lit(stride + overlap))
            return F.struct(row["first_id"], row["digest"], text, origin)

        return F.transform(chunk_offsets(F.octet_length(row["text"])), build_chunk)

    def build_block(key: tuple, index: pa.Table, copies: pa.Table) -> pa.Table:
        index = index.drop_columns("block").sort_by(
            [(c, "ascending") for c in (*_TEXT_KEY, "origin")]
        )
        matched_texts = copies["text"].take(
            pc.index_in(_chunk_keys(index), _chunk_keys(copies))
        )
        return pack_parcels(
            {key[0].as_py(): index.append_column("text", matched_texts)}
        )

    if overlap is None:
        rows = rows.withColumn("origin", F.lit(0))
    else:
        rows = rows.select(F.inline(let(F.struct("*"), split_into_chunks))).toDF(
            *rows.columns, "origin"
        )
    texts = texts.withColumn(
        "origin", F.explode(chunk_offsets(integer_divide("n_bytes", F.col("n_copies"))))
    )
    index = by_block(texts.select(block, *_TEXT_KEY, "n_copies", "origin"), n_blocks)
    copies = by_block(rows.select(block, "digest", "origin", "text"), n_blocks)
    return Blocks(
        index.cogroup(copies).applyInArrow(build_block, PARCEL_SCHEMA),
        n_blocks,
        gathered=True,
    )


def _chunk_keys(chunks: pa.Table) -> pa.ChunkedArray:
    origins = chunks["origin"].cast(pa.string()).cast(chunks["digest"].type)
    return pc.binary_join_element_wise(
        chunks["digest"], origins, pa.scalar(b"", origins.type)
    )


def _max_rows_per_id(docs: DataFrame) -> int:
    return docs.groupBy(id_or_max().alias("id")).count().agg(F.max("count")).first()[0]


def outline(block: int, texts: pa.Table) -> pa.Table:
    """Reduce a block to text keys and ``length``, which suffice to compute positions and spans."""
    return texts.select(_TEXT_KEY).append_column("length", _lengths(texts))


def text_positions(block: int, texts: pa.Table) -> np.ndarray:
    """Return each text's start position, leaving a one-byte gap so texts are never adjacent."""
    lengths = _lengths(texts).to_numpy().astype(np.int64)
    return (block << OFFSET_BITS) + lengths_to_offsets(lengths + 1)[:-1]


def _lengths(texts: pa.Table) -> pa.ChunkedArray:
    return (
        pc.binary_length(texts["text"])
        if "text" in texts.column_names
        else texts["length"]
    )


def group_by_position_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by the block that contains their ``position``."""
    block = F.shiftright("position", OFFSET_BITS).cast("int")
    return by_block(df.withColumn("block", block), n_blocks)


def positions_to_spans(
    block: int, texts: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Merge position ranges and convert them to byte spans within the block's texts.

    ``row`` is the index of the text that contains each span.
    """
    starts, ends = merge_intervals(starts, ends)
    positions = text_positions(block, texts)
    rows = np.searchsorted(positions, starts, side="right") - 1
    keys = {name: texts[name].take(rows) for name in _TEXT_KEY}
    return {
        **keys,
        "row": rows,
        "start": starts - positions[rows],
        "end": ends - positions[rows],
    }


def with_spans(
    docs: DataFrame,
    texts: DataFrame,
    spans: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns ``build_columns`` derives from each text's ``n_copies`` and sorted ``spans``.

    To avoid hot join keys, only a text's first copy is matched; later copies get a null struct.
    """
    bounds = [
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    ]
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        let(F.struct(*bounds), _merge_spans).alias("spans")
    )
    annotations = texts.join(spans_by_text, _TEXT_KEY, "left").select(
        *_TEXT_KEY,
        "n_copies",
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
    )
    return annotate(
        docs,
        {"first_id": id_or_max(), "digest": text_digest()},
        annotations,
        build_columns,
    )


def _merge_spans(bounds: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    starts, ends = bounds["start"], bounds["end"]
    merged_starts = F.filter(
        starts, lambda start, i: ~(F.get(ends, i - 1) >= start).eqNullSafe(True)
    )
    merged_ends = F.filter(
        ends, lambda end, i: ~(F.get(starts, i + 1) <= end).eqNullSafe(True)
    )
    return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)


def whole_span_if(condition: Column) -> Column:
    """Return an array with one full-text span if ``condition`` holds, otherwise an empty array."""
    full_span = F.struct(
        F.lit(0).alias("start"), F.octet_length(text_or_empty()).alias("end")
    )
    return F.when(condition, F.array(full_span)).otherwise(F.array()).cast(_SPANS_TYPE)


def remove_spans(spans: Column) -> Column:
    """Return the bytes of a document's text with the given sorted spans removed."""

    def concat_gaps(data: Column, spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.octet_length(data))
        # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
        parts = F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(parts, "").cast("binary")

    return let(
        text_or_empty().cast("binary"),
        lambda data: let(spans, lambda s: concat_gaps(data, s)),
    )
