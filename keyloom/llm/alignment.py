"""Token alignment between two tokenizers, for transferring a model to a different vocabulary.

All processing within a task uses Arrow. Token id lists are flattened with their parent indices, a
segmented cumulative sum gives each token's end byte offset, and a full outer hash join of the two
tokenizations on document and end offset gives one row per link (two overlapping tokens). The first
pass materializes the links and counts them per id pair, with partial aggregation in each task and
final aggregation in Spark. The second pass scores each document's links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyloom.functions.columns import integer_divide
from keyloom.llm import arrays
from keyloom.llm.blocks import LARGE_ROW_WRITE_OPTIONS, block_bytes
from keyloom.llm.columns import text_or_empty
from keyloom.llm.scratch import materialize_table
from keyloom.llm.tokenizer_pair import TokenizerPair
from keyloom.llm.vocabulary import cache_per_worker, read_vocabulary
from keyloom.operators.joins import splittable_join

# Each row holds either a document's token ids and steps, or a task's partial count for one pair.
_LIST_COLUMNS = ("ids_a", "ids_b", "steps")
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        **dict.fromkeys(_LIST_COLUMNS, "binary"),
        "pair": "int64",
        "n_links": "int64",
    }
)
_LINK_COUNTS_SCHEMA = "row bigint, pair bigint, n_own bigint"
_DOCUMENTS_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
    "count_sum bigint, groups string"
)
# A step is a bitmask indicating which of a link's two tokens end at that link.
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
# Tokens aligned per chunk, sized so that the join's hash table fits in the CPU cache.
_CHUNK_SIZE = 1 << 15
_MAX_HELD_COUNTS = 1 << 19


@dataclass(frozen=True)
class Alignment:
    """The result of aligning two tokenizations of a corpus.

    Attributes:
        documents: One row per input row, with ``doc_id``, token counts ``n_a`` and ``n_b``,
            ``n_groups`` and ``n_links``. ``n_best`` counts the links whose pair ``is_best``, and
            ``count_sum`` sums the corpus-wide count of each link's pair. ``groups`` lists the
            token ids in order, e.g. ``a1,a2|b1;a3|b2,b3``.
        pairs: One row per linked ``id_a`` and ``id_b``, with the corpus-wide ``n_links`` and
            ``is_best``, which is true if no pair with the same ``id_b`` has more links.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    tokenizer_a: str,
    model_b: str,
    max_broadcast_pairs: int = 2_000_000,
) -> Alignment:
    """Align the byte-level BPE (A) and SentencePiece (B) tokenizations of each text.

    Each text is prefixed with a space. Special tokens are neither added nor recognised. Two tokens
    are linked if their byte ranges overlap, and a group ends at each shared token boundary. Pair
    counts are broadcast for scoring if there are at most ``max_broadcast_pairs``. Otherwise they
    are joined, which gives the same result.

    A text that is null or empty, or that either tokenizer cannot round-trip byte for byte, has no
    tokens: its statistics are 0 and its groups are empty. Pairs tied for the most links are all
    marked best. Document ids do not affect the alignment, so they may be null or duplicated.
    Duplicate rows are each counted and each produce an output row. Other columns are ignored, and
    empty input gives empty results. Long texts are not split, and aligning one takes about sixty
    times its size in memory.
    """
    spark = docs.sparkSession
    files = (read_vocabulary(tokenizer_a), read_vocabulary(model_b))
    tokenizer_pair = TokenizerPair(*files)
    aligner = _Aligner(
        pc.binary_length(tokenizer_pair.bytes_a),
        pc.binary_length(tokenizer_pair.bytes_b),
    )
    tokenizers = cache_per_worker(spark, files, lambda files: TokenizerPair(*files))
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    encode = partial(_encode_and_count, aligner, tokenizers, block_bytes(spark) // 2)
    encoded = texts.mapInArrow(encode, from_arrow_schema(_ENCODED_SCHEMA))
    # The generated row ids are stable once the table is materialized.
    encoded = encoded.withColumn("row", F.monotonically_increasing_id())
    encoded = materialize_table(
        encoded, "token-ids", **{**LARGE_ROW_WRITE_OPTIONS, "compression": "zstd"}
    )
    pair_counts = materialize_table(
        _aggregate_pair_counts(encoded.dropna(subset="pair"), aligner.n_ids), "id-pairs"
    )
    doc_rows = encoded.where("pair IS NULL").select("row", "doc_id", *_LIST_COLUMNS)

    get_scores = None
    if pair_counts.count() <= max_broadcast_pairs:
        scores = pair_counts.select("pair", "n_links", "is_best").toArrow()
        get_scores = cache_per_worker(
            spark, scores, lambda scores: scores.to_pandas().set_index("pair")
        )
    else:
        doc_rows = doc_rows.join(
            _score_with_join(aligner, doc_rows, pair_counts), "row", "left"
        )
    return Alignment(
        doc_rows.mapInArrow(
            partial(_compute_document_stats, aligner, get_scores), _DOCUMENTS_SCHEMA
        ),
        pair_counts.select("id_a", "id_b", "n_links", "is_best"),
    )


@dataclass(frozen=True, eq=False)
class _Aligner:
    """Aligns tokens using their byte lengths. Id pairs are encoded as ``id_a * n_ids + id_b``."""

    lengths_a: pa.Array
    lengths_b: pa.Array

    @property
    def n_ids(self) -> int:
        return max(len(self.lengths_a), len(self.lengths_b))

    def steps(self, ids_a: pa.Array, ids_b: pa.Array) -> pa.Array:
        """Return each document's links in order, encoded as steps.

        An overlap ends when either token ends, so each distinct end offset identifies one link.
        """
        ends_a, doc_offsets = _token_ends(ids_a, self.lengths_a, "a", _A_ENDS)
        ends_b, _ = _token_ends(ids_b, self.lengths_b, "b", _B_ENDS)
        links = ends_a.join(
            ends_b, "doc_end", join_type="full outer", use_threads=False
        )
        join_keys = links["doc_end"].to_numpy()
        # The join does not preserve order. Index links by last byte to restore it without a sort.
        steps_by_byte = np.zeros(doc_offsets[-1], np.uint8)
        steps = pc.add(links["a"].fill_null(0), links["b"].fill_null(0))
        steps_by_byte[
            doc_offsets[join_keys >> 32] + join_keys.astype(np.uint32) - 1
        ] = steps
        last_bytes = np.flatnonzero(steps_by_byte > 0)
        offsets = np.searchsorted(last_bytes, doc_offsets)
        return pa.LargeListArray.from_arrays(offsets, steps_by_byte[last_bytes])

    def links(self, ids_a: pa.Array, ids_b: pa.Array, steps: pa.Array) -> pa.Table:
        """Return the ``doc`` index and encoded ``pair`` of each link."""

        def repeat_per_link(ids: pa.Array, end_flag: int) -> np.ndarray:
            n_links = np.diff(
                np.flatnonzero(steps.values.to_numpy() & end_flag > 0), prepend=-1
            )
            return np.repeat(pc.list_flatten(ids).to_numpy(), n_links).astype(np.int64)

        pairs = repeat_per_link(ids_a, _A_ENDS) * self.n_ids + repeat_per_link(
            ids_b, _B_ENDS
        )
        return pa.table({"doc": pc.list_parent_indices(steps), "pair": pairs})

    def packed(self, *list_arrays: pa.Array) -> dict[str, pa.Array]:
        """Pack each list of ids or steps into a binary value, which Spark writes much faster."""
        packed = {}
        for name, list_array in zip(_LIST_COLUMNS, list_arrays):
            values = pc.list_flatten(list_array).to_numpy().astype(self._kind(name))
            offsets = values.itemsize * arrays.lengths_to_offsets(
                pc.list_value_length(list_array)
            )
            packed[name] = arrays.binary_array(values, offsets)
        return packed

    def unpacked(self, rows: pa.Table) -> Iterator[pa.Array]:
        """Unpack the binary columns produced by `packed` into list arrays."""
        for name in _LIST_COLUMNS:
            data, offsets = arrays.flatten_text_bytes(rows[name])
            values = data.copy().view(self._kind(name))
            yield pa.LargeListArray.from_arrays(offsets // values.itemsize, values)

    def _kind(self, name: str) -> np.dtype:
        return np.min_scalar_type(_BOTH_END if name == "steps" else self.n_ids)


def _token_ends(
    ids: pa.Array, lengths: pa.Array, flag_column: str, end_flag: int
) -> tuple[pa.Table, np.ndarray]:
    """Return token end flags keyed by (document, end offset), and the documents' byte offsets."""
    doc_indices = pc.list_parent_indices(ids)
    lengths = lengths.take(pc.list_flatten(ids))
    offsets = pc.cumulative_sum(pa.concat_arrays([pa.array([0]), lengths]))
    doc_offsets = offsets.take(pc.subtract(ids.offsets, ids.offsets[0]))
    ends = pc.subtract(offsets[1:], doc_offsets.take(doc_indices))
    join_keys = pc.bit_wise_or(pc.shift_left(doc_indices, 32), ends)
    steps = np.full(len(join_keys), end_flag, np.uint8)
    return pa.table({"doc_end": join_keys, flag_column: steps}), doc_offsets.to_numpy()


def _encode_and_count(
    aligner: _Aligner,
    tokenizers: Callable[[], TokenizerPair],
    text_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_counts: list[pa.Table] = []
    for texts in arrays.rebatch_by_size(batches, "text", text_bytes):
        ids = pa.table(
            [texts["doc_id"], *tokenizers().encode(texts["text"])], ["doc_id", "a", "b"]
        )
        aligned = []
        for chunk in arrays.rebatch_by_size(ids.to_batches(), "a", _CHUNK_SIZE):
            list_arrays = [arrays.to_contiguous_array(chunk[side]) for side in "ab"]
            list_arrays.append(aligner.steps(*list_arrays))
            aligned.append(
                pa.table({"doc_id": chunk["doc_id"], **aligner.packed(*list_arrays)})
            )
            buffered_counts.append(
                _count_links(aligner.links(*list_arrays), ["pair"], "n_links")
            )
        yield from _to_encoded_batches(pa.concat_tables(aligned).combine_chunks())
        if sum(map(len, buffered_counts)) > _MAX_HELD_COUNTS:
            buffered_counts = [_sum_link_counts(buffered_counts)]
            if 2 * len(buffered_counts[0]) > _MAX_HELD_COUNTS:
                yield from _to_encoded_batches(buffered_counts.pop())
    if buffered_counts:
        yield from _to_encoded_batches(_sum_link_counts(buffered_counts))


def _count_links(links: pa.Table, keys: list[str], count_column: str) -> pa.Table:
    counts = links.group_by(keys, use_threads=False).aggregate([([], "count_all")])
    return counts.rename_columns({"count_all": count_column})


def _sum_link_counts(counts: list[pa.Table]) -> pa.Table:
    by_pair = pa.concat_tables(counts).group_by("pair", use_threads=False)
    return by_pair.aggregate([("n_links", "sum")]).rename_columns(
        {"n_links_sum": "n_links"}
    )


def _to_encoded_batches(table: pa.Table) -> list[pa.RecordBatch]:
    null_columns = dict.fromkeys(_ENCODED_SCHEMA.names, pa.nulls(len(table)))
    return arrays.table_of(
        null_columns | dict(zip(table.column_names, table)), _ENCODED_SCHEMA
    ).to_batches()


def _aggregate_pair_counts(partial_counts: DataFrame, n_ids: int) -> DataFrame:
    """Sum the partial counts per pair. Each window partition has at most one row per ``id_a``."""
    max_links = F.max("n_links").over(Window.partitionBy("id_b"))
    return (
        partial_counts.groupBy("pair")
        .agg(F.sum("n_links").alias("n_links"))
        .withColumn("id_a", integer_divide("pair", n_ids).cast("int"))
        .withColumn("id_b", (F.col("pair") % n_ids).cast("int"))
        .withColumn("is_best", F.col("n_links") == max_links)
    )


def _score_with_join(
    aligner: _Aligner, doc_rows: DataFrame, pair_counts: DataFrame
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` per ``row`` with tokens. Spark splits skewed pairs."""
    schema = arrays.arrow_schema(_LINK_COUNTS_SCHEMA)

    def count_pairs_per_doc(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rebatch_by_size(batches, "steps", _CHUNK_SIZE):
            doc_counts = _count_links(
                aligner.links(*aligner.unpacked(chunk)), ["doc", "pair"], "n_own"
            )
            doc_counts = doc_counts.append_column(
                "row", chunk["row"].take(doc_counts["doc"])
            )
            yield from arrays.table_of(doc_counts, schema).to_batches()

    links = splittable_join(
        doc_rows.mapInArrow(count_pairs_per_doc, _LINK_COUNTS_SCHEMA),
        pair_counts,
        ["pair"],
    )
    return links.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n_own"))).alias("n_best"),
        F.sum(F.col("n_own") * F.col("n_links")).alias("count_sum"),
    )


def _compute_document_stats(
    aligner: _Aligner,
    known: Callable[[], pd.DataFrame] | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute alignment statistics for each document.

    Scores come from the broadcast lookup ``known`` if given, otherwise from the pre-joined columns.
    """
    id_strings = pa.array(np.arange(aligner.n_ids)).cast(pa.string())
    for chunk in arrays.rebatch_by_size(batches, "steps", 4 * _CHUNK_SIZE):
        ids_a, ids_b, steps = aligner.unpacked(chunk)
        if known is None:
            n_best, count_sum = (
                chunk[name].fill_null(0) for name in ("n_best", "count_sum")
            )
        else:
            pair_indices = known().index.get_indexer(
                aligner.links(ids_a, ids_b, steps)["pair"].to_numpy()
            )
            scores = (
                known()[name].to_numpy()[pair_indices]
                for name in ("is_best", "n_links")
            )
            n_best, count_sum = (
                np.diff(arrays.lengths_to_offsets(values)[steps.offsets])
                for values in scores
            )
        sides = zip((ids_a, ids_b), (_A_ENDS, _B_ENDS))
        formatted_sides = (
            _format_token_groups(id_strings.take(ids.values), steps, flag)
            for ids, flag in sides
        )
        groups = pc.binary_join_element_wise(*formatted_sides, "|")
        group_ends = np.flatnonzero(steps.values.to_numpy() == _BOTH_END)
        groups = pa.LargeListArray.from_arrays(
            np.searchsorted(group_ends, steps.offsets), groups
        )
        list_arrays = {"n_a": ids_a, "n_b": ids_b, "n_groups": groups, "n_links": steps}
        stats = {
            "doc_id": chunk["doc_id"],
            **{
                name: pc.list_value_length(list_array)
                for name, list_array in list_arrays.items()
            },
            "n_best": n_best,
            "count_sum": count_sum,
            "groups": pc.binary_join(groups, ";"),
        }
        yield from pa.table(stats).to_batches()


def _format_token_groups(tokens: pa.Array, steps: pa.Array, end_flag: int) -> pa.Array:
    """Format one tokenizer's tokens as a comma-separated string per group."""
    all_steps = steps.values.to_numpy()
    group_ends = (
        np.flatnonzero(np.compress(all_steps & end_flag > 0, all_steps) == _BOTH_END)
        + 1
    )
    return pc.binary_join(
        pa.LargeListArray.from_arrays(np.append(0, group_ends), tokens), ","
    )
