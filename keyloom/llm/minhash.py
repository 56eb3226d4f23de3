"""Near-duplicate removal using min-max hashing (Ji et al., 2013) and LSH banding.

Under a random permutation, the probability that two sets have the same minimum shingle equals their
Jaccard similarity, and likewise for the maximum. Using both halves the number of permutations per
signature. The two matches are negatively correlated, so the estimate is unbiased and has lower
variance than with independent values. Texts whose signatures match on an entire band share a
bucket, and :mod:`keyloom.llm.buckets` verifies these candidate pairs against the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import arrays
from keyloom.llm.blocks import LARGE_ROW_WRITE_OPTIONS
from keyloom.llm.buckets import BucketJoin
from keyloom.llm.columns import MAX_ID, annotate, id_or_max, text_or_empty
from keyloom.llm.scratch import ScratchSpace, materialize_table
from keyloom.llm.texts import text_digest
from keyloom.llm.words import Words
from keyloom.operators.joins import splittable_join

_SIGNATURES_SCHEMA = (
    "id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
)
_SETS_SCHEMA = "node bigint, shingles binary"
# Bytes of text hashed per chunk, sized so that the shingles fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_MAX_SIGNATURE = 512


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme for signatures built from ``n_bands * band_rows / 2`` permutations.

    Half the bands hold minima and half maxima, so the values within a band are independent.
    """

    n_bands: int
    band_rows: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_bands < 2 or self.n_bands % 2 or self.band_rows < 1:
            raise ValueError(
                "A signature has an even number of bands, none of them empty"
            )

    @classmethod
    def for_threshold(cls, threshold: float, max_miss: float = 1e-7) -> Banding:
        """Maximize rows per band within the signature size and false negative rate limits."""
        for band_rows in range(16, 0, -1):
            band_miss_prob = max(1 - threshold**band_rows, max_miss)
            n_bands = 2 * math.ceil(math.log(max_miss, band_miss_prob) / 2)
            if n_bands * band_rows <= _MAX_SIGNATURE:
                break
        return cls(n_bands, band_rows)

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the probability that two sets this similar share no bucket."""
        return (1 - similarity**self.band_rows) ** self.n_bands

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the signature matrix for concatenated, non-empty shingle sets.

        Each column holds one set's minima followed by its maxima.
        """
        n_permutations = self.n_bands * self.band_rows // 2
        hash_params = (
            np.arange(1, 2 * n_permutations + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        hash_params = (
            arrays.mix64(hash_params + np.uint64(self.seed))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
        for (mask, multiplier), minima, maxima in zip(hash_params, *extrema):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= multiplier | 1
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return extrema.reshape(2 * n_permutations, -1)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values to a bucket key, returning one row per signature."""
        bands = signatures.reshape(self.n_bands, self.band_rows, -1)
        hashes = (
            np.arange(1, self.n_bands + 1, dtype=np.uint64)[:, None]
            * arrays.GOLDEN_GAMMA
        )
        for row in range(self.band_rows):
            hashes = arrays.mix64(hashes + bands[:, row])
        return hashes.T.view(np.int64)


def minhash_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle: int = 5,
    banding: Banding | None = None,
    tile_sets: int = 512,
) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle`` consecutive words with A-Z lowercased; a shorter text forms a single
    shingle. Shingles are compared by 64-bit hash. Adds ``n_shingles`` (the set size),
    ``component_id`` (the minimum id in the connected component) and ``kept`` (whether the row has
    that id). There are no false positives. The default ``banding`` has a false negative rate of
    1e-7 at the threshold, and far lower above it. ``tile_sets`` only sets the comparison tile size.

    Null texts and texts without words are never linked and are always kept. Otherwise, identical
    texts are always linked; sharing an id is not enough to link rows. All rows tied on the minimum
    id, such as duplicate rows, are kept. Null ids sort last. Other columns are preserved unless an
    output column has the same name. Empty input returns an empty DataFrame. A long text is hashed
    without splitting, which uses about 20 times its size in memory.
    """
    if not 0 < threshold <= 1 or shingle < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    text = text_or_empty().cast("binary").alias("text")
    doc_texts = docs.select(
        id_or_max().alias("id"), text_digest().alias("digest"), text
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = _compute_text_signatures(
            doc_texts, shingle, banding or Banding.for_threshold(threshold)
        )
        signatures = scratch.table(signatures, "signatures")
        members = scratch.table(_find_shared_buckets(signatures), "buckets")
        sets = scratch.table(
            _build_candidate_sets(members, signatures, doc_texts, shingle),
            "sets",
            **LARGE_ROW_WRITE_OPTIONS,
        )
        roots = BucketJoin(members, sets, min_similarity, tile_sets, scratch).roots()
        components = materialize_table(
            _assign_component_ids(signatures, roots), "classes"
        )

    def build_output_columns(text_info: Column) -> dict[str, Column]:
        min_id = F.when(
            text_info["n_shingles"] > 0,
            F.nullif(text_info["component_id"], F.lit(MAX_ID)),
        )
        component = F.coalesce(min_id, "doc_id")
        is_canonical = component.eqNullSafe(F.col("doc_id"))
        return {
            "n_shingles": text_info["n_shingles"],
            "component_id": component,
            "kept": is_canonical,
        }

    return annotate(docs, {"digest": text_digest()}, components, build_output_columns)


def shingle_sets(texts: pa.ChunkedArray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the per-text offsets."""
    hashes, counts = Words(texts, fold_case=True).windows(shingle, keep_short=True)
    offsets = arrays.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_idx = arrays.run_offsets(
        np.repeat(np.arange(len(counts)), counts), hashes
    )[:-1]
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _compute_text_signatures(
    doc_texts: DataFrame, shingle: int, banding: Banding
) -> DataFrame:
    """Return one row per distinct text with its LSH buckets, minimum ``id`` and ``node`` id.

    The text itself is not shuffled.
    """
    schema = arrays.arrow_schema(_SIGNATURES_SCHEMA)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rebatch_by_size(batches, "text", _CHUNK_BYTES):
            shingles, offsets = shingle_sets(chunk["text"], shingle)
            sizes = np.diff(offsets)
            buckets = banding.buckets(
                banding.signatures(shingles, offsets[:-1][sizes > 0])
            )
            bucket_offsets = arrays.lengths_to_offsets((sizes > 0) * banding.n_bands)
            buckets = pa.LargeListArray.from_arrays(bucket_offsets, buckets.ravel())
            hashed = chunk.append_column("n_shingles", [sizes]).append_column(
                "buckets", buckets
            )
            yield from arrays.table_of(hashed, schema).to_batches()

    by_digest = doc_texts.mapInArrow(hash_batches, _SIGNATURES_SCHEMA).groupBy(
        "digest", "n_shingles"
    )
    signatures = by_digest.agg(
        F.min("id").alias("id"), F.first("buckets").alias("buckets")
    )
    return signatures.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple nodes, and its minimum node as ``leader``."""
    members = signatures.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    return splittable_join(members, buckets.where("n > 1").drop("n"), ["bucket"])


def _build_candidate_sets(
    members: DataFrame, signatures: DataFrame, doc_texts: DataFrame, shingle: int
) -> DataFrame:
    """Build the full shingle set of each text that shares a bucket, using its minimum-id row."""
    schema = arrays.arrow_schema(_SETS_SCHEMA)

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rebatch_by_size(batches, "text", _CHUNK_BYTES):
            shingles, offsets = shingle_sets(chunk["text"], shingle)
            sets = chunk.append_column(
                "shingles", arrays.binary_array(shingles, 8 * offsets)
            )
            yield from arrays.table_of(sets, schema).to_batches()

    candidate_keys = signatures.join(members.select("node").distinct(), "node").select(
        "id", "digest", "node"
    )
    candidate_texts = splittable_join(
        doc_texts, candidate_keys, ["id", "digest"]
    ).select("node", "text")
    return candidate_texts.distinct().mapInArrow(build_sets, _SETS_SCHEMA)


def _assign_component_ids(signatures: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each text's ``digest``, ``n_shingles`` and its connected component's minimum id."""
    signatures = signatures.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    min_ids = signatures.groupBy("root").agg(F.min("id").alias("component_id"))
    components = splittable_join(signatures, min_ids, ["root"])
    return components.select("digest", "n_shingles", "component_id")
