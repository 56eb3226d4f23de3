"""Exact Jaccard similarity self-join of documents on their word shingles.

Each distinct text is converted to a shingle set. A count-min sketch orders shingles by ascending
frequency for prefix filtering, and :mod:`keyloom.llm.tiles` joins the sets in size-banded tiles
using bitmap signatures.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import null_to_zero
from keyloom.llm import arrays
from keyloom.llm import texts as corpus
from keyloom.llm.blocks import LARGE_ROW_WRITE_OPTIONS, Records
from keyloom.llm.columns import MAX_ID, annotate
from keyloom.llm.count_min import CountMin
from keyloom.llm.scratch import ScratchSpace, materialize_table
from keyloom.llm.tiles import TileJoin
from keyloom.llm.words import BYTES_PER_WORD, Words
from keyloom.operators.joins import splittable_join

_SETS_SCHEMA = (
    "node bigint, first_id bigint, digest binary, n_copies bigint, n_shingles bigint, "
    "shared binary, prefix array<bigint>"
)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle: int = 5,
    count_links: bool = True,
    tile_sets: int = 512,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle`` consecutive words with A-Z lowercased; a shorter text forms a single
    shingle. Shingles are compared by 64-bit hash. Adds ``n_shingles`` (the set size) and
    ``component_id`` (the minimum id in the connected component). ``tile_sets`` controls the tile
    size and does not affect the result.

    ``count_links`` also adds ``n_links``, the number of other rows linked to each row. This needs
    one comparison per link, which is quadratic in the size of a near-duplicate cluster. Disabling
    it produces the same components at roughly linear cost per cluster.

    Null texts and texts without words are never linked. Otherwise, identical texts are always
    linked, including duplicate rows; sharing an id is not enough to link rows. A component with
    only null ids gets a null id. Other columns are preserved unless an output column has the same
    name. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or shingle < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with ScratchSpace(docs.sparkSession) as scratch:
        sets = _build_shingle_sets(docs, shingle, min_similarity, scratch)
        tile_join = TileJoin(
            sets.where(F.size("prefix") > 0), min_similarity, tile_sets, scratch
        )
        if count_links:
            roots, link_counts = tile_join.roots_and_links()
            components = _assign_component_ids(sets, roots).join(
                link_counts, "node", "left"
            )
        else:
            components = _assign_component_ids(sets, tile_join.roots())
        components = materialize_table(
            components.drop("node", "root", "first_id"), "classes"
        )

    def build_output_columns(text_info: Column) -> dict[str, Column]:
        has_words = text_info["n_shingles"] > 0
        component = F.when(
            has_words, F.nullif(text_info["component_id"], F.lit(MAX_ID))
        )
        columns = {
            "n_shingles": text_info["n_shingles"],
            "component_id": F.coalesce(component, "doc_id"),
        }
        if count_links:
            n_links = null_to_zero(text_info["n_links"]) + text_info["n_copies"] - 1
            columns["n_links"] = F.when(has_words, n_links).otherwise(0)
        return columns

    return annotate(
        docs, {"digest": corpus.text_digest()}, components, build_output_columns
    )


def _build_shingle_sets(
    docs: DataFrame, shingle: int, least: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per distinct text with its ``node`` id, shingle set and prefix."""
    with ScratchSpace(docs.sparkSession) as staging:
        distinct_texts = staging.table(corpus.distinct_texts(docs), "texts")
        blocks = corpus.text_blocks(docs, distinct_texts).saved(staging, "blocks")
        sketch = CountMin.for_blocks(blocks, BYTES_PER_WORD)
        repeats = sketch.repeats(
            blocks, lambda texts: _hash_shingles(texts, shingle)[0]
        )
        sets = blocks.rows(
            partial(_build_set_records, sketch, shingle, least), _SETS_SCHEMA, repeats
        )
        return scratch.table(sets, "sets", **LARGE_ROW_WRITE_OPTIONS)


def _hash_shingles(texts: pa.Table, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and their row indices."""
    hashes, counts = Words(texts["text"], fold_case=True).windows(
        shingle, keep_short=True
    )
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    row_idx = np.repeat(np.arange(len(texts)), counts)
    distinct_idx = arrays.run_offsets(row_idx, hashes)[:-1]
    return hashes[distinct_idx], row_idx[distinct_idx]


def _build_set_records(
    sketch: CountMin,
    shingle: int,
    least: Fraction,
    block: int,
    texts: pa.Table,
    repeats: pa.Table | None,
) -> Records:
    hashes, row_idx = _hash_shingles(texts, shingle)
    sizes = np.bincount(row_idx, minlength=len(texts))
    frequencies = sketch.estimates(hashes, repeats)
    is_shared = frequencies > 1
    hashes = hashes[is_shared]
    row_idx = row_idx[is_shared]
    frequencies = frequencies[is_shared]
    n_shared = np.bincount(row_idx, minlength=len(texts))
    offsets = arrays.lengths_to_offsets(n_shared)

    # The prefix excludes the last ``min_overlap - 1`` shingles. Shingles seen once cannot match.
    min_overlap = -(-sizes * least.numerator // least.denominator)
    prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    hashes_by_frequency = hashes[np.lexsort((frequencies, row_idx))].view(np.int64)
    prefixes = hashes_by_frequency[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    n_stored = np.where(prefix_lengths > 0, n_shared, 0)
    stored_hashes = hashes[arrays.concat_ranges(offsets[:-1], n_stored)]
    return {
        **{name: texts[name] for name in ("first_id", "digest", "n_copies")},
        "node": (block << corpus.OFFSET_BITS) + np.arange(len(texts)),
        "n_shingles": sizes,
        "shared": arrays.binary_array(
            stored_hashes, 8 * arrays.lengths_to_offsets(n_stored)
        ),
        "prefix": pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(prefix_lengths), prefixes
        ),
    }


def _assign_component_ids(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum document id in each text's connected component."""
    texts = sets.drop("shared", "prefix").join(roots, "node", "left")
    texts = texts.withColumn("root", F.coalesce("root", "node"))
    min_ids = texts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return splittable_join(texts, min_ids, ["root"])
