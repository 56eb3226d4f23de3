"""Batch tokenization with sentence boundary detection.

Token ids always match the result of encoding each text in full. If the tokenizer discards
whitespace, words can be encoded independently, so each distinct word is encoded only once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keyloom.llm import arrays
from keyloom.llm.vocabulary import WordCache
from keyloom.llm.words import Words

_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_WORDS_PER_CALL = 64
# Latin-1 letters, none of which has a context-dependent form.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


@dataclass(frozen=True, eq=False)
class Tokens:
    """Concatenated token ``ids`` for a batch, with the offsets of text starts and sentence ends."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


def batch_tokenizer(definition: str) -> Callable[[list[bytes]], Tokens]:
    """Build a function that tokenizes valid UTF-8 texts from a tokenizer's JSON definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    probe = "One line,  two\tspaces.\n\nAnother line"
    per_word_ids = [
        token
        for part in re.findall(r"\w+|[.,]", probe)
        for token in _ids(tokenizer, part)
    ]
    if _ids(tokenizer, probe) == per_word_ids:
        return partial(_tokenize_by_word, _build_word_encoder(tokenizer))
    return partial(_tokenize_by_text, tokenizer)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _tokenize_by_text(tokenizer: Tokenizer, texts: list[bytes]) -> Tokens:
    words = Words(pa.array(texts, pa.large_binary()))
    ids, starts, counts = array("q"), array("q"), []
    for text in texts:
        encoded = tokenizer.encode(text.decode(), add_special_tokens=False)
        ids.extend(encoded.ids)
        starts.extend(start for start, _ in encoded.offsets)
        counts.append(len(encoded))
    # Tokenizer offsets are in characters, while word offsets are in bytes.
    byte_to_char = arrays.lengths_to_offsets(words.data & 0xC0 != 0x80)
    starts = np.asarray(starts) + np.repeat(
        byte_to_char[words.text_offsets[:-1]], counts
    )
    sentence_ends = np.searchsorted(
        starts, byte_to_char[words.ends[_find_sentence_end_words(words)]]
    )
    return Tokens(np.asarray(ids), arrays.lengths_to_offsets(counts), sentence_ends)


def _tokenize_by_word(encoder: WordCache, texts: list[bytes]) -> Tokens:
    words = Words(pa.array(texts, pa.large_binary()))
    parts, part_offsets = _split_trailing_punctuation(words)
    encoded = encoder.ids_of(parts)
    token_offsets = encoded.offsets.to_numpy().astype(np.int64)[part_offsets]
    return Tokens(
        encoded.values.to_numpy(),
        token_offsets[words.offsets],
        token_offsets[_find_sentence_end_words(words) + 1],
    )


def _find_sentence_end_words(words: Words) -> np.ndarray:
    """Return the indices of words that end a sentence or a line."""
    next_byte = np.append(words.data, np.uint8(0))[words.ends]
    is_end = np.isin(words.data[words.ends - 1], _SENTENCE_ENDS) | (
        next_byte - ord("\n") < 4
    )
    return np.flatnonzero(is_end)


def _split_trailing_punctuation(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return independently encodable word parts and the index of each word's first part.

    A trailing period or comma after a letter becomes a separate part. Otherwise most words would
    be encoded three times: bare, with a period and with a comma.
    """
    data, offsets = arrays.flatten_text_bytes(words.to_arrow())
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[offsets[1:] - 2]
    follows_letter = (np.diff(offsets) > 1) & ((prev_byte | 32) - ord("a") < 26)
    should_split = follows_letter & ((last_byte == ord(".")) | (last_byte == ord(",")))
    insert_indices = np.flatnonzero(should_split) + 1
    split_offsets = np.insert(offsets, insert_indices, offsets[insert_indices] - 1)
    return arrays.binary_array(data, split_offsets), arrays.lengths_to_offsets(
        should_split + 1
    )


def _build_word_encoder(tokenizer: Tokenizer) -> WordCache:
    """Build a caching word encoder.

    Words made only of Latin-1 letters go directly to the model, since pre-tokenizing them costs
    more than the model call itself.
    """
    translation = _build_letter_translation(tokenizer)
    tokenize = tokenizer.model.tokenize
    # Words never contain a newline, so a newline token can separate many words in a single call.
    tokenizer.add_special_tokens(["\n"])
    separator_id = tokenizer.token_to_id("\n")
    dtype = np.min_scalar_type(tokenizer.get_vocab_size())

    def encode(words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        id_buffer = array("q")
        fast_path = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
            False
        ) & bool(translation)
        word_strings = words.to_numpy(False)
        for word in word_strings[fast_path].tolist():
            id_buffer.fromlist(
                [token.id for token in tokenize(word.translate(translation))]
            )
            id_buffer.append(separator_id)
        fallback_words = word_strings[~fast_path].tolist()
        for start in range(0, len(fallback_words), _WORDS_PER_CALL):
            lines = "\n".join(fallback_words[start : start + _WORDS_PER_CALL]) + "\n"
            id_buffer.fromlist(_ids(tokenizer, lines))
        ids = np.asarray(id_buffer)
        ends = np.flatnonzero(ids == separator_id)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        id_lists = pa.ListArray.from_arrays(
            offsets, ids[ids != separator_id].astype(dtype)
        )
        return id_lists.take(
            np.where(
                fast_path, np.cumsum(fast_path), fast_path.sum() + np.cumsum(~fast_path)
            )
            - 1
        )

    return WordCache(encode)


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter to its preprocessed form, or return ``{}`` if that depends on context."""

    def preprocess(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    translation = {ord(letter): "".join(preprocess(letter)) for letter in _LETTERS}
    all_pairs = "".join(left + right for left in _LETTERS for right in _LETTERS)
    return (
        translation
        if preprocess(all_pairs) == [all_pairs.translate(translation)]
        else {}
    )
