"""Encode texts with two tokenizers: a byte-level BPE (A) and a SentencePiece model (B).

Texts are split at boundaries that no token of either tokenizer can cross, roughly once per word.
Concatenating the segments' ids gives the ids of the full text, so each distinct segment is encoded
only once.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyloom.llm import arrays
from keyloom.llm.piece_model import SPACE_MARK
from keyloom.llm.vocabulary import WordCache

# A byte-level vocabulary maps these bytes to themselves and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Protocol buffers merge by concatenation. This sets ``normalizer_spec.add_dummy_prefix`` to false.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
_PARTS_PER_CALL = 256


class TokenizerPair:
    """Encodes texts with both tokenizers. ``bytes_a`` and ``bytes_b`` map token ids to bytes."""

    def __init__(self, definition_a: bytes, model_b: bytes) -> None:
        config = json.loads(definition_a)
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("The first tokenizer must be a byte-level one")
        self._a = Tokenizer.from_buffer(definition_a)
        self._a.encode_special_tokens = True
        self._a.no_padding()
        self._a.no_truncation()
        self._b = SentencePieceProcessor(model_proto=model_b + _NO_DUMMY_PREFIX_PROTO)
        if self._b.normalize("  a ").replace(SPACE_MARK, " ") != "  a ":
            raise ValueError("The SentencePiece model must keep white space")
        self.bytes_a, self.bytes_b = _byte_level_vocab(self._a), _sentencepiece_vocab(
            self._b
        )
        self._lengths_a = pc.binary_length(self.bytes_a).to_numpy()
        self._cuts = _build_safe_split_table(self.bytes_b) & _is_standard_byte_level(
            config
        )
        self._cache = WordCache(self._encode_parts)

    def encode(self, texts: pa.ChunkedArray) -> tuple[pa.Array, pa.Array]:
        """Prefix each binary text with a space and return its token id lists from A and B.

        Both lists are empty if the text is null, empty or fails to round-trip in either tokenizer.
        """
        texts = arrays.to_contiguous_array(texts).cast(pa.large_binary()).fill_null(b"")
        space = pa.scalar(b" ", texts.type)
        empty = pa.scalar(b"", texts.type)
        inputs = pc.binary_join_element_wise(empty, texts, space)
        inputs = pc.if_else(pc.equal(texts, empty), empty, inputs)
        segments, text_offsets = self._cut(inputs)
        segment_ids = self._cache.ids_of(segments).flatten()
        ids_a, ids_b = (
            _to_list_array(ids.offsets.take(text_offsets), ids.values)
            for ids in segment_ids
        )
        valid = pc.and_(
            _round_trips(ids_a, self.bytes_a, inputs),
            _round_trips(ids_b, self.bytes_b, inputs),
        )
        if not valid.false_count:
            return ids_a, ids_b
        return tuple(
            pc.if_else(valid, ids, pa.scalar([], ids.type)) for ids in (ids_a, ids_b)
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of segments and return it with each text's offset in it."""
        data, offsets = arrays.flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        decoded = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(False).tolist()
        ]
        ids_b = _pack_token_ids(
            self._b.encode(decoded, num_threads=1), len(self.bytes_b)
        )
        return pa.StructArray.from_arrays([self._encode_a(decoded), ids_b], ["a", "b"])

    def _encode_a(self, segments: list[str]) -> pa.Array:
        """Encode with A, joining segments at safe split points to amortize per-call overhead."""
        data, offsets = arrays.flatten_text_bytes(pa.array(segments, pa.large_string()))
        is_boundary = np.ones(len(segments) + 1, bool)
        is_boundary[1:-1] = ~self._cuts[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        is_boundary[::_PARTS_PER_CALL] = True
        boundaries = np.flatnonzero(is_boundary).tolist()
        chunks = (
            "".join(segments[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        )
        encoded = (
            self._a.encode_batch_fast([chunk], add_special_tokens=False)
            for chunk in chunks
        )
        ids = _pack_token_ids(
            [encoding.ids for (encoding,) in encoded], len(self.bytes_a)
        )
        if len(ids) == len(segments):
            return ids
        token_offsets = arrays.lengths_to_offsets(
            self._lengths_a[ids.values.to_numpy()]
        )
        return _to_list_array(np.searchsorted(token_offsets, offsets), ids.values)


def _byte_level_vocab(tokenizer: Tokenizer) -> pa.Array:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    vocab = {
        token_id: token.translate(to_latin).encode("latin-1", errors="replace")
        for token, token_id in tokenizer.get_vocab().items()
    }
    vocab |= {
        i: token.content.encode()
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [vocab.get(i, b"") for i in range(max(vocab) + 1)], pa.large_binary()
    )


def _sentencepiece_vocab(model: SentencePieceProcessor) -> pa.Array:
    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(SPACE_MARK, " ").encode()

    return pa.array(map(id_to_bytes, range(model.get_piece_size())), pa.large_binary())


def _is_standard_byte_level(config: dict) -> bool:
    """Check that A can encode any text and preprocesses only with the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
    )


def _build_safe_split_table(pieces: pa.Array) -> np.ndarray:
    """Build a lookup table of byte pairs that the byte-level regex splits and no piece contains."""
    can_split = np.zeros((256, 256), bool)
    can_split[0x21:0x7F, list(b" \n")] = True
    letters = [byte for byte in range(128) if chr(byte).isalpha()]
    can_split[np.ix_(letters, list(b".,;:!?"))] = True
    data, offsets = arrays.flatten_text_bytes(pieces)
    pair_starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - 1)
    can_split[data[pair_starts], data[pair_starts + 1]] = False
    return can_split


def _to_list_array(
    offsets: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def _pack_token_ids(ids: list[list[int]], vocab_size: int) -> pa.Array:
    values = np.fromiter(chain.from_iterable(ids), np.min_scalar_type(vocab_size))
    return _to_list_array(arrays.lengths_to_offsets(list(map(len, ids))), values)


def _round_trips(ids: pa.Array, vocab: pa.Array, texts: pa.Array) -> pa.Array:
    tokens = _to_list_array(ids.offsets, vocab.take(ids.values))
    return pc.equal(pc.binary_join(tokens, pa.scalar(b"", vocab.type)), texts)
