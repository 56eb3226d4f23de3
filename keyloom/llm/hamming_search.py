"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2014).

A code is split into ``m`` segments, each with its own hash table. Two codes within distance
``m * r + s`` are within ``r`` in one of the first ``s + 1`` segments, or within ``r - 1`` in one of
the others. The search therefore increases the radius and verifies candidates until it has covered
the distance to the k-th nearest match.

The hash tables are partitioned into buckets by the leading bits of each segment value. Each round
searches one radius, and a query probes only the buckets within that radius of its own. A query is
complete once the distance to its k-th nearest match across all buckets is covered. Nothing is
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import null_to_zero
from keyloom.llm import arrays
from keyloom.llm.multi_index import Postings, Segment, plan_segments
from keyloom.llm.scratch import ScratchSpace, materialize_table
from keyloom.operators.joins import splittable_join
from keyloom.operators.slots import top_per_group

_MATCHES_SCHEMA = "query bigint, distance int, id bigint"
_EMPTY_MATCHES_SQL = "CAST(array() AS array<struct<distance: int, id: bigint>>)"
_BUCKET_KEY = ["segment", "prefix"]
_MAX_TASKS = 100_000


def sign_code(vector: Column | str) -> Column:
    """Binarize a vector into an array of 64-bit words, with one bit per component, set if positive.

    Null and NaN components give a zero bit. Returns null for a null or empty vector.
    """

    def encode_bit(value: Column, position: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        return F.when((value > 0) & ~F.isnan(value), mask).otherwise(0)

    def pack_word(start: Column) -> Column:
        bits = F.transform(F.slice(vector, start, 64), encode_bit)
        return F.aggregate(
            bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    size = F.array_size(vector)
    return F.when(
        size > 0, F.transform(F.sequence(F.lit(1), size, F.lit(64)), pack_word)
    )


def nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int = 10, bucket_rows: int = 1 << 18
) -> DataFrame:
    """Find the ``k`` nearest rows to each query by Hamming distance.

    Both inputs need ``id`` and ``code`` columns. Returns ``query_id``, a 1-based ``rank``,
    ``neighbor_id`` and ``distance``. Ties go to the smaller id, and a query present in ``rows``
    matches itself. Shorter codes are zero-padded. Each task keeps about ``bucket_rows`` rows in
    memory at a time, which does not affect the result.

    Rows and queries with a null id or code are dropped, and duplicates are removed. Queries with
    the same id but different codes are ranked separately. With fewer than ``k`` rows, each query
    matches all of them. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with ScratchSpace(rows.sparkSession) as scratch:
        all_codes = scratch.table(
            _codes(rows, False).union(_codes(queries, True)), "codes"
        )
        n_words, n_rows = all_codes.agg(
            F.max(F.size("code")), F.count_if(~F.col("is_query"))
        ).first()
        words = [null_to_zero(F.get("code", i)) for i in range(n_words or 1)]
        all_codes = all_codes.withColumn("code", F.array(*words)).distinct()
        rows, queries = all_codes.where("NOT is_query"), all_codes.where("is_query")
        # Ties are broken by id, so only the k smallest ids per code are needed, even for a hot code.
        rows = top_per_group(rows, ["code"], ["id"], k).select("id", "code")
        index = _Index.of(rows, n_rows, len(words), bucket_rows, scratch)
        matches = index.search(queries.select("code").distinct(), k, scratch)
        nearest = splittable_join(queries, matches, ["code"]).select(
            "id", F.posexplode("best")
        )
        nearest = nearest.select("id", F.col("pos") + 1, "col.id", "col.distance")
        return materialize_table(
            nearest.toDF("query_id", "rank", "neighbor_id", "distance"), "nearest"
        )


@dataclass(frozen=True)
class _Index:
    """An index with one posting per row and ``segment``, bucketed by the segment value's ``prefix``.

    Prefixes are ``prefix_bits`` long. ``buckets`` holds the number of parts each bucket is split
    into, which is one unless the bucket is oversized.
    """

    postings: DataFrame
    buckets: DataFrame
    segments: list[Segment]
    prefix_bits: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_rows: int,
        n_words: int,
        bucket_rows: int,
        scratch: ScratchSpace,
    ) -> _Index:
        segments = plan_segments(n_rows, n_words)
        n_bits = min(
            (n_rows // bucket_rows).bit_length(),
            *(segment.width for segment in segments),
        )
        postings = rows.select("id", "code", _explode_buckets(segments, n_bits))
        n_parts = F.ceil(F.count("*") / bucket_rows).alias("n_parts")
        buckets = scratch.table(postings.groupBy(*_BUCKET_KEY).agg(n_parts), "buckets")
        salt = F.pmod(F.xxhash64("id", "code"), "n_parts").alias("part")
        postings = splittable_join(postings, buckets, _BUCKET_KEY).select(
            *_BUCKET_KEY, salt, "id", "code"
        )
        return cls(scratch.table(postings, "postings"), buckets, segments, n_bits)

    def search(self, codes: DataFrame, k: int, scratch: ScratchSpace) -> DataFrame:
        """Return each ``code`` with its top ``k`` matches in ``best``, as sorted (distance, id) structs."""
        initial_state = {
            "query": F.monotonically_increasing_id(),
            "best": F.expr(_EMPTY_MATCHES_SQL),
        }
        active = scratch.table(codes.withColumns(initial_state), "queries")
        completed = []
        max_distance = sum(segment.width for segment in self.segments)
        kth_distance = F.coalesce(F.get("best", k - 1)["distance"], F.lit(max_distance))
        for radius in count():
            matches = self._finds(
                active.select("query", "code", kth_distance.alias("bound")), radius, k
            )
            matches = top_per_group(matches, ["query"], ["distance", "id"], k).groupBy(
                "query"
            )
            matches = matches.agg(
                F.collect_list(F.struct("distance", "id")).alias("found")
            )
            candidates = F.concat(
                "best", F.coalesce("found", F.expr(_EMPTY_MATCHES_SQL))
            )
            top_k = F.slice(F.sort_array(candidates), 1, k).alias("best")
            queries = active.join(matches, "query", "left").select(
                "query", "code", top_k
            )
            queries = scratch.table(queries, "queries")
            is_complete = kth_distance < len(self.segments) * (radius + 1)
            completed.append(queries.where(is_complete))
            active = queries.where(~is_complete)
            if active.isEmpty():
                return reduce(DataFrame.union, completed).drop("query")

    def _finds(self, queries: DataFrame, radius: int, k: int) -> DataFrame:
        """Find matches at one radius within each query's ``bound``, its current k-th best distance."""
        n_bits = self.prefix_bits
        n_segments = len(self.segments)
        probes = queries.select(
            "*", _explode_buckets(self.segments, n_bits), F.lit(-1).alias("bit")
        )
        probes = probes.where(F.col("bound") >= n_segments * radius + F.col("segment"))
        for _ in range(min(radius, n_bits)):
            # Each step flips a higher bit than the previous one. Bit index n_bits means no flip.
            higher_bits = F.sequence(
                F.least(F.col("bit") + 1, F.lit(n_bits)), F.lit(n_bits)
            )
            flipped_prefix = F.expr(f"prefix ^ (shiftleft(1L, bit) % {2**n_bits})")
            probes = probes.withColumn("bit", F.explode(higher_bits)).withColumn(
                "prefix", flipped_prefix
            )
        salt = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
        probes = splittable_join(probes, self.buckets, _BUCKET_KEY)
        probes = probes.select(*_BUCKET_KEY, salt, "query", "code", "bound")
        partition_id = (
            F.col("prefix") * n_segments + F.col("segment") + F.col("part")
        ) % _MAX_TASKS
        return (
            self.postings.unionByName(probes, allowMissingColumns=True)
            .repartitionById(
                min(n_segments << n_bits, _MAX_TASKS), partition_id.cast("int")
            )
            .sortWithinPartitions(*_BUCKET_KEY, "part", F.isnotnull("query"))
            .mapInArrow(
                partial(_probe_parts, self.segments, n_bits, radius, k), _MATCHES_SCHEMA
            )
        )


def _codes(side: DataFrame, is_query: bool) -> DataFrame:
    id_ = F.col("id").cast("bigint")
    code = F.col("code").cast("array<bigint>")
    return (
        side.select(id_, code, F.lit(is_query)).toDF("id", "code", "is_query").dropna()
    )


def _explode_buckets(segments: list[Segment], n_bits: int) -> Column:
    prefixes = (
        F.shiftright(
            F.col("code")[segment.word], segment.shift + segment.width - n_bits
        )
        for segment in segments
    )
    masked = [prefix.bitwiseAND(2**n_bits - 1) for prefix in prefixes]
    return F.posexplode(F.array(*masked)).alias(*_BUCKET_KEY)


def _probe_parts(
    segments: list[Segment],
    n_bits: int,
    radius: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer each bucket part's postings, which sort first, then stream its probes against them."""
    current_key, buffered, postings = None, [], None
    for batch in batches:
        keys = arrays.numbers(batch, *_BUCKET_KEY, "part")
        is_probe = batch["query"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(arrays.run_offsets(*keys, is_probe)):
            rows = batch[start:end]
            key = [int(key_col[start]) for key_col in keys]
            codes = rows["code"].flatten().to_numpy().reshape(len(rows), -1)
            if key != current_key:
                current_key, buffered, postings = key, [], None
            if not is_probe[start]:
                buffered.append((rows["id"].to_numpy(), codes))
            elif buffered:
                low_bits = segments[key[0]].width - n_bits
                columns = map(np.concatenate, zip(*buffered))
                postings = postings or Postings(segments, key[0], low_bits, *columns)
                query_ids, bounds = arrays.numbers(rows, "query", "bound")
                for query_indices, ids, distances in postings.search(
                    codes, bounds, radius, k
                ):
                    matches = {
                        "query": query_ids[query_indices],
                        "distance": distances,
                        "id": ids,
                    }
                    yield pa.record_batch(matches)
