"""Vectorized word splitting and hashing for text batches, with no Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from keyloom.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_text_bytes,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Approximate size of a word in prose, including the trailing space.
BYTES_PER_WORD = 8


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``offsets[t]``
    to ``offsets[t + 1]`` (exclusive).
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False
    ) -> None:
        data, self.text_offsets = flatten_text_bytes(texts)
        self.data = (
            np.where(data - ord("A") < 26, data + 32, data) if fold_case else data
        )
        self._in_word = (data != ord(" ")) & (data - ord("\t") > 4)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[self.text_offsets] = True
        prev_in_word = np.append(False, self._in_word)
        next_in_word = np.append(self._in_word, False)
        self.starts = np.flatnonzero(next_in_word & (is_text_boundary | ~prev_in_word))
        self.ends = np.flatnonzero(prev_in_word & (is_text_boundary | ~next_in_word))
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        n_chunks = (self.ends - self.starts + 7) // 8
        chunk_starts = concat_ranges(self.starts, n_chunks, step=8)
        n_remaining = (np.repeat(self.ends, n_chunks) - chunk_starts).view(np.uint64)
        chunks = sliding_uint64(self.data)[chunk_starts] << (
            64 - 8 * np.minimum(n_remaining, 8)
        )
        return np.add.reduceat(
            mix64(chunks + n_remaining * GOLDEN_GAMMA),
            lengths_to_offsets(n_chunks)[:-1],
        )

    def windows(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each sliding window of ``size`` words and the window count per text.

        With ``keep_short``, a text with at least one word but fewer than ``size`` produces a single
        hash of all its words.
        """
        n_words = np.diff(self.offsets)
        n_windows = np.maximum(n_words - size + 1, (n_words > 0) & keep_short)
        # Zero-pad each text so that a short text's window does not extend into the next text.
        text_starts = self.offsets[:-1] + size * np.arange(len(n_words))
        padded = np.zeros(len(self.starts) + size * (len(n_words) + 1), np.uint64)
        padded[concat_ranges(text_starts, n_words)] = self.hashes()
        window_hashes = np.zeros(len(padded) - size, np.uint64)
        for shift in range(size):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift - size]
        return mix64(window_hashes[concat_ranges(text_starts, n_windows)]), n_windows
