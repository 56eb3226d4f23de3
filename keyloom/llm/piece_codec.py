"""SentencePiece encoding and decoding as column functions, using suffix-array matching.

Texts are split at boundaries that no piece can span, and the distinct chunks of a batch are
concatenated. A binary search over the sorted suffixes finds every occurrence of each piece. These
occurrences are the edges of a lattice. Edges are sorted by position and relaxed from left to right,
keeping at each position the final edge of the BPE segmentation up to that point.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyloom.llm import arrays
from keyloom.llm.piece_model import SPACE_MARK, PieceModel
from keyloom.llm.vocabulary import WordCache, cache_per_worker, read_vocabulary

# This byte never occurs in valid UTF-8, so no piece matches across it.
_SEPARATOR = 0xFF
_TEXT_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 18
# Relaxation is vectorised across chunks up to this offset. The few longer chunks finish edge by edge.
_LOCKSTEP_BYTES = 128
_PROBE_TEXT = "  Unbelievably  ﬁne, 12 ＡÉs\n\U0001f9f6 internationalization "


class PieceCodec:
    """Encodes and decodes with a SentencePiece model, producing the same ids as SentencePiece.

    The model must be BPE with byte fallback, a dummy prefix and no other normalisation. Each value
    is processed independently and without truncation, so other columns, ties, duplicate rows and
    empty tables need no special handling.
    """

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        tables = vars(_load_validated_model(read_vocabulary(model_file)))
        self._segmenter = cache_per_worker(
            spark, tables, lambda tables: Segmenter(PieceModel(**tables))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as piece ids. Null or empty text returns an empty array."""
        get_segmenter = self._segmenter

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return get_segmenter().encode(texts)

        return encode_pieces(_to_valid_utf8(text))

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, true if the ids decode back to the text.

        This uses one Python worker per task, whereas `encode` followed by `decode` uses two.
        """
        get_segmenter = self._segmenter

        @F.arrow_udf("ids array<int>, round_trip boolean")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            parts = []
            for batch in _slice_by_size(texts, _TEXT_BYTES):
                ids = get_segmenter().encode(batch)
                round_trip = pc.equal(
                    get_segmenter().decode(ids), batch.cast(pa.binary())
                )
                parts.append(
                    pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])
                )
            return pa.concat_arrays(parts)

        return encode_and_decode(_to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to the original text, with U+2581 replaced by a space.

        A null array returns an empty string. Null and out-of-vocabulary ids decode as the unknown
        piece, and invalid UTF-8 is replaced by U+FFFD.
        """
        get_segmenter = self._segmenter

        @F.arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return get_segmenter().decode(id_lists)

        return F.make_valid_utf8(
            decode_pieces(F.coalesce(ids, F.array())).cast("string")
        )


class Segmenter:
    """Encodes and decodes Arrow batches for `PieceCodec`."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._cache = model, WordCache(self._encode_chunks)
        self._lengths = pc.binary_length(model.surfaces).to_numpy().astype(np.int32)
        self._pieces = model.surfaces.take(model.reachable)
        self._has_prefix = pc.starts_with(model.surfaces, " ").to_numpy(False)
        self._has_prefix[[model.unknown_id, *model.byte_ids]] = False

        # A byte pair can be split unless a piece contains it or the second is a continuation byte.
        data, offsets = arrays.flatten_text_bytes(self._pieces)
        interior = np.setdiff1d(np.arange(len(data)), offsets)
        self._can_part = np.ones((256, 256), bool)
        self._can_part[data[interior - 1], data[interior]] = self._can_part[
            :, 0x80:0xC0
        ] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        parts = (
            self._encode_texts(batch) for batch in _slice_by_size(texts, _TEXT_BYTES)
        )
        return pa.concat_arrays([part.cast(pa.list_(pa.int32())) for part in parts])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        parts = (
            self._decode_lists(batch)
            for batch in _slice_by_size(id_lists, _TEXT_BYTES // 4)
        )
        return pa.concat_arrays([part.cast(pa.binary()) for part in parts])

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = self._model.unknown_id
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._lengths)), ids, unknown_id)
        data, piece_offsets = arrays.flatten_text_bytes(self._model.surfaces.take(ids))
        offsets = piece_offsets[arrays.lengths_to_offsets(_value_lengths(id_lists))]
        # Strip the dummy prefix: the leading space of each text's first non-empty piece.
        non_empty = np.flatnonzero(np.diff(offsets))
        first_pieces = (
            np.searchsorted(piece_offsets, offsets[non_empty], side="right") - 1
        )
        prefix_offsets = offsets[non_empty][self._has_prefix[ids[first_pieces]]]
        offsets = offsets - np.searchsorted(prefix_offsets, offsets)
        return arrays.binary_array(np.delete(data, prefix_offsets), offsets)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_text_bytes(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        sizes = np.diff(offsets)
        data = np.insert(data, offsets[:-1][sizes > 0], ord(" "))
        offsets = arrays.lengths_to_offsets(sizes + (sizes > 0))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_part.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._cache.ids_of(arrays.binary_array(data, boundaries))
        list_offsets = ids.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(list_offsets, ids.values)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._segment(batch) for batch in _slice_by_size(chunks, _LATTICE_BYTES)]
        )

    def _segment(self, chunks: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_text_bytes(chunks)
        data = np.insert(data, offsets[1:], _SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        depths = arrays.concat_ranges(np.zeros(len(chunks), int), np.diff(offsets))
        last_piece = self._relax(*self._edges(data), depths)

        is_end = np.zeros(len(data), bool)
        positions = offsets[1:] - 1
        while len(positions := positions[depths[positions] > 0]):
            is_end[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
        ids = last_piece[is_end].astype(np.min_scalar_type(len(self._lengths)))
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(is_end)[offsets].astype(np.int32), ids
        )

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's start offset and piece id, with byte fallback for unknown characters."""
        starts, matches = find_occurrences(data, self._pieces)
        is_known = data == _SEPARATOR
        is_known[starts] = True
        is_lead_byte = data & 0xC0 != 0x80
        unknown = np.flatnonzero(
            ~is_known[is_lead_byte][np.cumsum(is_lead_byte) - 1]
        ).astype(np.int32)
        pieces = np.append(
            self._model.reachable[matches], self._model.byte_ids[data[unknown]]
        )
        return np.append(starts, unknown), pieces

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Return, for each position, the last piece in the encoding of the chunk prefix ending there."""
        model = self._model
        ends = starts + self._lengths[pieces]
        # The unknown piece never merges, so it serves as the start-of-chunk sentinel.
        last_piece = np.full(len(depths), model.unknown_id, np.int32)
        levels = np.minimum(depths, _LOCKSTEP_BYTES).astype(np.uint8)[ends]
        order = np.argsort(levels, kind="stable")
        bounds = np.searchsorted(
            levels[order], np.arange(_LOCKSTEP_BYTES, dtype=np.uint8) + 1
        )
        *edges_by_level, tail = np.split(order, bounds)
        for edges in filter(len, edges_by_level):
            pairs = last_piece[starts[edges]].astype(np.int64) << 32 | pieces[edges]
            encoded_pairs = pc.dictionary_encode(pairs)
            is_valid = model.stay_apart(
                *np.divmod(encoded_pairs.dictionary.to_numpy(), 1 << 32)
            )
            edges = edges[is_valid[encoded_pairs.indices.to_numpy()]]
            last_piece[ends[edges]] = pieces[edges]

        is_valid_pair = functools.cache(
            lambda a, b: model.stay_apart(np.array([a]), np.array([b]))[0]
        )
        tail, last_piece_view = tail[np.argsort(ends[tail])], memoryview(last_piece)
        for start, end, piece in zip(
            *(memoryview(values[tail]) for values in (starts, ends, pieces))
        ):
            if is_valid_pair(last_piece_view[start], piece):
                last_piece_view[end] = piece
        return last_piece


def find_occurrences(
    data: np.ndarray, patterns: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and pattern index of every match in ``data``.

    ``data`` must end with a byte that no pattern contains. Suffixes are sorted eight bytes at a time.
    After the first eight, only the ranges that a longer pattern still needs to search are sorted.
    """
    data_windows, (pattern_bytes, offsets) = arrays.sliding_uint64(
        data
    ), arrays.flatten_text_bytes(patterns)
    pattern_windows = arrays.sliding_uint64(pattern_bytes)
    lengths = np.diff(offsets)
    suffixes = np.arange(len(data), dtype=np.int32)
    keys = np.zeros(len(data) + 1, np.uint64)
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), len(data))
    for depth in range(0, lengths.max(), 8):
        active = np.flatnonzero((lengths > depth) & (low < high))
        range_starts, unique_indices = np.unique(low[active], return_index=True)
        sizes = high[active][unique_indices] - range_starts
        rows = arrays.concat_ranges(range_starts, sizes)
        next_keys = data_windows[suffixes[rows] + depth].byteswap()
        order = np.argsort(next_keys)
        order = order[np.argsort(np.repeat(range_starts, sizes)[order], kind="stable")]
        suffixes[rows], keys[rows] = suffixes[rows][order], next_keys[order]

        n_padding_bits = 8 * np.maximum(depth + 8 - lengths[active], 0).astype(
            np.uint64
        )
        padding_mask = (np.uint64(1) << n_padding_bits) - np.uint64(1)
        targets = pattern_windows[offsets[active] + depth].byteswap()
        low[active] = _bisect(
            keys, low[active], high[active], np.less, targets & ~padding_mask
        )
        high[active] = _bisect(
            keys, low[active], high[active], np.less_equal, targets | padding_mask
        )
    pattern_indices = np.repeat(np.arange(len(patterns), dtype=np.int32), high - low)
    return suffixes[arrays.concat_ranges(low, high - low)], pattern_indices


def _bisect(
    keys: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    compare: np.ufunc,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first index in each sorted range where ``compare(key, target)`` is false."""
    while (is_active := low < high).any():
        middle = (low + high) >> 1
        go_right = is_active & compare(keys[middle], targets)
        low = np.where(go_right, middle + 1, low)
        high = np.where(go_right, high, middle)
    return low


def _to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _value_lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy()


def _slice_by_size(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split texts or lists into one or more slices of about ``size`` bytes or elements each."""
    bounds = arrays.run_offsets(
        arrays.lengths_to_offsets(_value_lengths(values))[:-1] // size
    )[1:-1].tolist()
    return (
        values[start:end] for start, end in zip([0, *bounds], [*bounds, len(values)])
    )


@functools.lru_cache(maxsize=2)
def _load_validated_model(proto: bytes) -> PieceModel:
    model = PieceModel.from_proto(proto)
    expected = SentencePieceProcessor(model_proto=proto).encode(_PROBE_TEXT)
    if Segmenter(model).encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
        raise ValueError(
            "The model must be BPE with a dummy prefix and no other normalisation"
        )
    return model
