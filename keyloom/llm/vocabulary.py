"""Helpers for distributed tokenization: per-worker vocabularies and a cache of encoded words."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def read_vocabulary(name: str) -> bytes:
    """Read a tokenizer file from an absolute path or a path relative to ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def cache_per_worker(
    spark: SparkSession, data: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Return a getter for use in tasks that evaluates ``build(data)`` once per Python worker.

    ``data`` is broadcast, so its size must not depend on the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


class WordCache:
    """Encodes each distinct word once, caching up to ``max_bytes`` of words and token ids.

    Nearly all words in a batch are cache hits, and a lookup is many times faster than encoding.
    Once the cache is full, uncached words are re-encoded in every batch that contains them.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._encode, self._room = encode, max_bytes
        self._words = pa.chunked_array([], pa.binary())
        self._ids: list[pa.Array] = []

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word in a binary array."""
        dict_array = pc.dictionary_encode(words.cast(pa.binary()))
        positions = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        hit_masks = np.split(
            positions >= 0, np.cumsum([len(ids) for ids in self._ids], dtype=int)
        )
        cached_ids = [ids.filter(mask) for ids, mask in zip(self._ids, hit_masks)]

        hit_positions = positions[positions >= 0]
        row_indices = np.full(len(dict_array.dictionary), -1)
        row_indices[hit_positions] = np.arange(len(hit_positions))
        new_words = dict_array.dictionary.filter(row_indices < 0)
        row_indices[row_indices < 0] = np.arange(len(hit_positions), len(row_indices))
        new_ids = self._encode(new_words)
        if len(new_words) and (size := new_words.nbytes + new_ids.nbytes) <= self._room:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids.append(new_ids)
            self._room -= size
        return pa.concat_arrays([*cached_ids, new_ids]).take(
            row_indices[dict_array.indices.to_numpy()]
        )
