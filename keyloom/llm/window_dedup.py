"""Substring deduplication over sliding word windows, with a count-min sketch prefilter.

The first pass builds a sketch of all window hashes. The sketch never underestimates, so a window
with a count of one is unique. The second pass shuffles only the remaining candidates and groups
them by their exact words, so neither sketch error nor hash collisions can affect the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import texts as corpus
from keyloom.llm.arrays import group_minimum, factorize, numbers, concat_ranges
from keyloom.llm.blocks import Records, get_block_count
from keyloom.llm.columns import WORD_PATTERN, count_matches, text_or_empty
from keyloom.llm.count_min import CountMin
from keyloom.llm.scratch import ScratchSpace, materialize_table
from keyloom.llm.words import BYTES_PER_WORD, Words


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them. All windows are matched
    against the original input. Adds ``removed_spans`` (sorted ``start`` and ``end`` UTF-8 byte
    offsets of the removed text), ``clean_text`` (the remaining text) and ``n_words``.

    Nothing is removed from texts that are null, empty or shorter than one window. Repeats within a
    document, or between rows with the same id such as duplicate rows, are ignored. A null id sorts
    last. Other columns pass through unless an output column has the same name, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    texts = materialize_table(corpus.distinct_texts(docs), "texts")
    with ScratchSpace(spark) as scratch:
        blocks = corpus.text_blocks(docs, texts).saved(scratch, "blocks")
        sketch = CountMin.for_blocks(blocks, BYTES_PER_WORD)
        # One tag per group in the worst case, where every window is repeated.
        n_tags = blocks.count * window
        repeats = sketch.repeats(
            blocks, lambda rows: Words(rows["text"]).windows(window)[0], n_tags
        ).saved(scratch, "repeats")
        # Size each group to hold as many words as a block holds bytes.
        n_groups = get_block_count(spark, repeats.total("n_rows") * window)
        find_candidates = partial(
            _find_candidate_windows, sketch, window, n_tags, n_groups
        )
        candidates = blocks.send(find_candidates, n_groups, repeats)
        duplicates = candidates.send(_find_duplicate_windows, blocks.count).saved(
            scratch, "windows"
        )
        outlines = blocks.map(corpus.outline)
        spans = materialize_table(
            outlines.rows(_get_duplicate_spans, corpus.SPAN_ROWS_SCHEMA, duplicates),
            "spans",
        )

    def build_span_columns(first_copy: Column) -> dict[str, Column]:
        duplicate_doc_spans = corpus.whole_span_if(F.col("n_words") >= window)
        return {"removed_spans": F.coalesce(first_copy["spans"], duplicate_doc_spans)}

    docs_with_counts = docs.withColumn(
        "n_words", count_matches(text_or_empty(), WORD_PATTERN)
    )
    clean_text = corpus.remove_spans(F.col("removed_spans")).cast("string")
    return corpus.with_spans(
        docs_with_counts, texts, spans, build_span_columns
    ).withColumn("clean_text", clean_text)


def _find_candidate_windows(
    sketch: CountMin,
    window: int,
    n_tags: int,
    n_groups: int,
    block: int,
    texts: pa.Table,
    repeats: pa.Table | None,
) -> tuple[Records, np.ndarray]:
    """Return the block's candidate duplicates and shuffle groups that co-locate equal windows.

    A window that also occurs under a smaller id in this block is a known duplicate. It is shuffled
    without its words and can go to any group, so the window's own group receives at most one
    document per block.

    Windows from a shared passage overlap and only compress well when shuffled together. They are
    therefore partitioned by their common tag and salted across as many groups as they have copies.
    However frequent a passage is, each of those groups receives about one copy's worth of data.
    """
    words = Words(texts["text"])
    hashes, n_windows = words.windows(window)
    n_copies = sketch.estimates(hashes, repeats)
    is_candidate = n_copies > 1
    hashes = hashes[is_candidate]
    n_copies = n_copies[is_candidate].astype(np.uint64)
    groups = sketch.tags(hashes, repeats) * n_groups // n_tags + (
        hashes % n_copies
    ).view(np.int64)
    first_words = concat_ranges(words.offsets[:-1], n_windows)[is_candidate]
    row_indices = np.repeat(np.arange(len(texts)), n_windows)[is_candidate]
    ids = texts["first_id"].to_numpy()[row_indices]

    word_array = words.to_arrow()
    parts = (word_array.take(first_words + shift) for shift in range(window))
    ngrams = pc.binary_join_element_wise(*parts, pa.scalar(b" ", word_array.type))
    is_local_duplicate = ids > group_minimum(factorize(ngrams), ids)

    # A window's span includes its trailing whitespace.
    ends = np.append(words.starts, len(words.data))[first_words + window]
    lengths = (
        np.minimum(ends, words.text_offsets[row_indices + 1])
        - words.starts[first_words]
    )
    byte_offsets = words.starts[first_words] - words.text_offsets[row_indices]
    records = {
        "words": pc.if_else(
            is_local_duplicate, pa.scalar(b"", word_array.type), ngrams
        ),
        "first_id": ids,
        "decided": is_local_duplicate,
        "position": corpus.text_positions(block, texts)[row_indices] + byte_offsets,
        "length": lengths.astype(np.int32),
    }
    return records, np.where(is_local_duplicate, block, groups) % n_groups


def _find_duplicate_windows(
    group: int, suspects: pa.Table
) -> tuple[Records, np.ndarray]:
    """Return the windows that also occur under a smaller id, routed back to their source blocks."""
    ids, is_local_duplicate, positions = numbers(
        suspects, "first_id", "decided", "position"
    )
    is_duplicate = is_local_duplicate | (
        ids > group_minimum(factorize(suspects["words"]), ids)
    )
    records = suspects.select(["position", "length"]).filter(is_duplicate)
    return records, positions[is_duplicate] >> corpus.OFFSET_BITS


def _get_duplicate_spans(
    block: int, texts: pa.Table, later: pa.Table | None
) -> Records:
    empty = np.empty(0, np.int64)
    starts, lengths = (
        (empty, empty) if later is None else numbers(later, "position", "length")
    )
    return corpus.positions_to_spans(block, texts, starts, starts + lengths)
