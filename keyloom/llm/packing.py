"""Pack tokenized documents, in order, into fixed-length training sequences.

A sequence may end at a document or sentence boundary. Dynamic programming selects the cuts that
minimize padding plus penalties for splitting documents. The best previous cut is a sliding-window
minimum, which a monotonic queue provides in amortized constant time.

Documents are range-partitioned by id (the ``lane`` column), and each partition is packed
independently in chunks of a few megabytes of text. Partition bounds depend only on the data, so the
result is independent of the input partitioning.
"""

from __future__ import annotations

import itertools
import json
import operator
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import integer_divide
from keyloom.llm import arrays
from keyloom.llm.columns import id_or_max, text_or_empty
from keyloom.llm.tokenizing import Tokens, batch_tokenizer
from keyloom.llm.vocabulary import cache_per_worker, read_vocabulary

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)

_CHUNK_BYTES = 4 << 20
_SAMPLES_PER_PARTITION = 16
_MAX_SAMPLED_IDS = 1 << 20


@dataclass(frozen=True)
class Packing:
    """Packing configuration: sequence length, end-of-document token id and cut penalties.

    Penalties are expressed as an equivalent number of padding tokens. Cuts between documents have
    no penalty. Mid-sentence cuts are allowed so that sentences of any length can be packed.
    """

    length: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    packing: Packing = Packing(),
    lane_docs: int = 2048,
) -> DataFrame:
    """Tokenize documents and pack them into sequences in document id order.

    Returns one row per document piece: its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``offset`` in sequence ``sequence_id``, and its token ``ids`` as
    little-endian 32-bit integers. Every token belongs to exactly one piece. Sequence ids increase
    with document ids but are not consecutive. ``tokenizer_file`` must be in the ``tokenizers``
    library format. A tokenizer that drops whitespace is assumed to encode each word independently,
    so none of its tokens or rules may span two words.

    A null or empty text produces only the end-of-document token. Null ids sort last, and duplicate
    rows are each packed. Rows with the same id are spread across several partitions if there are
    too many for one, then ordered by text. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if packing.length < 1:
        raise ValueError("A sequence holds at least one token")
    tokenizer_json = read_vocabulary(tokenizer_file).decode()
    get_tokenizer = cache_per_worker(docs.sparkSession, tokenizer_json, batch_tokenizer)
    schema = arrays.arrow_schema(PIECES_SCHEMA)

    def pack_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = get_tokenizer()
        rows = itertools.chain.from_iterable(zip(*batch.columns) for batch in batches)
        for partition_id, partition_rows in itertools.groupby(
            rows, lambda row: row[0].as_py()
        ):
            next_sequence_id = partition_id << 32
            for doc_ids, texts in _iter_document_chunks(
                (row[1].as_py(), row[2].as_py()) for row in partition_rows
            ):
                pieces = _pack_chunk(doc_ids, tokenize(texts), packing)
                pieces["sequence_id"] += next_sequence_id
                next_sequence_id = pieces["sequence_id"][-1] + 1
                yield from pa.table(pieces).cast(schema).to_batches()

    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    bounds = _compute_partition_bounds(docs, lane_docs)
    return (
        docs.select(
            _assign_partition(bounds).alias("lane"),
            F.col("doc_id").cast("bigint"),
            text,
        )
        .repartitionById(len(bounds) + 1, "lane")
        .sortWithinPartitions("lane", F.asc_nulls_last("doc_id"), "text")
        .mapInArrow(pack_partitions, PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame,
    length: int = 4096,
    pad_id: int = 0,
    keep_powers_of_two: bool = True,
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens`` and its ``ids`` padded to ``length``.

    With ``keep_powers_of_two``, sequences whose length is a power of two are left unpadded, since
    they can be batched directly with others of the same length.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    token_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_tokens = F.sum("length")
    padded_length = F.when(
        (F.bit_count(n_tokens) == 1) & keep_powers_of_two, n_tokens
    ).otherwise(length)
    padded = F.call_function(
        "rpad", token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), padded.alias("ids")
    )


def find_min_cost_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Select the cuts that minimize padding plus penalties.

    ``positions`` must be ascending; the first and last are always selected. A sequence from ``a``
    to ``b`` has ``length - (b - a)`` padding, so the best cut before ``b`` is the one within
    ``length`` tokens with the lowest score (cost plus position). The queue keeps these candidates
    in ascending score order.
    """
    predecessors = [0] * len(positions)
    scores = [positions[0]] * len(positions)
    queue = deque([0])
    for cut in range(1, len(positions)):
        window_start = positions[cut] - length
        while positions[queue[0]] < window_start:
            queue.popleft()
        predecessors[cut] = best = queue[0]
        scores[cut] = score = scores[best] + length + penalties[cut]
        while scores[queue[-1]] >= score:
            queue.pop()
        queue.append(cut)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _compute_partition_bounds(docs: DataFrame, lane_docs: int) -> list[int]:
    """Compute the lower bounds of range partitions from a deterministic sample of document ids.

    Partitions grow beyond ``lane_docs`` documents when needed to limit the sample size. An id is
    sampled once per full stride of its rows, and its hash decides whether the remainder adds a
    sample. A heavily skewed id is therefore the lower bound of multiple partitions.
    """
    stride = max(
        lane_docs // _SAMPLES_PER_PARTITION, docs.count() // _MAX_SAMPLED_IDS, 1
    )
    n_samples = integer_divide(
        F.col("count") + stride - 1 - F.pmod(F.xxhash64("id"), stride), stride
    )
    id_counts = docs.groupBy(id_or_max().alias("id")).count()
    sampled_ids = id_counts.select(
        F.explode(F.array_repeat("id", n_samples.cast("int")))
    ).toArrow()[0]
    return np.sort(sampled_ids.to_numpy())[
        _SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION
    ].tolist()


def _assign_partition(bounds: list[int]) -> Column:
    """Return a document's partition id, salted by text hash if several start at its id."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<bigint>")
    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def count_preceding_bounds(compare: Callable[[Column, Column], Column]) -> Column:
        def bisect(acc: Column, step: Column) -> Column:
            precedes_id = compare(F.get(bounds_array, acc + step - 1), id_or_max())
            return F.when(precedes_id, acc + step).otherwise(acc)

        return F.aggregate(steps, F.lit(0), bisect)

    last_partition = count_preceding_bounds(operator.le)
    if len(set(bounds)) == len(bounds):
        return last_partition
    n_partitions = F.greatest(
        last_partition - count_preceding_bounds(operator.lt), F.lit(1)
    )
    return last_partition - F.pmod(F.hash(text_or_empty()), n_partitions)


def _iter_document_chunks(
    docs: Iterable[tuple[int | None, bytes]],
) -> Iterator[tuple[list, list]]:
    """Yield the ids and texts of consecutive documents in chunks of about ``_CHUNK_BYTES``."""
    doc_ids, texts, n_bytes = [], [], 0
    for doc_id, text in docs:
        if n_bytes >= _CHUNK_BYTES:
            yield doc_ids, texts
            doc_ids, texts, n_bytes = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        n_bytes += len(text) + 16
    yield doc_ids, texts


def _pack_chunk(doc_ids: list, tokens: Tokens, packing: Packing) -> dict:
    ids_with_eos = np.insert(
        tokens.ids.astype("<u4"), tokens.offsets[1:], packing.end_id
    )
    doc_offsets = tokens.offsets + np.arange(len(doc_ids) + 1)
    n_preceding_eos = np.searchsorted(
        tokens.offsets[1:], tokens.sentence_ends, side="right"
    )
    sentence_ends = tokens.sentence_ends + n_preceding_eos

    candidate_cuts = _find_candidate_cuts(doc_offsets, sentence_ends, packing)
    cuts = np.array(find_min_cost_cuts(*candidate_cuts, packing.length))
    piece_offsets = np.union1d(cuts, doc_offsets)
    doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
    sequence_idx = np.searchsorted(cuts, piece_offsets[:-1], side="right") - 1
    return {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
        "start": piece_offsets[:-1] - doc_offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "sequence_id": sequence_idx,
        "offset": piece_offsets[:-1] - cuts[sequence_idx],
        "ids": arrays.binary_array(ids_with_eos, 4 * piece_offsets),
    }


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, packing: Packing
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = max(packing.length // 64, 1)
    mid_sentence_cuts = arrays.concat_ranges(
        boundaries[:-1] + step, (np.diff(boundaries) - 1) // step, step
    )
    penalties[mid_sentence_cuts] = packing.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()
