"""Collocation mining: find phrases whose words co-occur far more often than they occur separately.

Each word starts a suffix, keyed by its language and the next few words up to a delimiter. Spark
partitions the suffixes into buckets by their leading keys, and :mod:`keyloom.llm.multikey` counts
each bucket's frequent phrases using the actual words, so hash collisions cannot affect the counts.

A prefix is hot if it would skew its bucket. Its suffixes are partitioned by one more word, or
salted with the partition id if no words remain. Buckets emit partial counts for hot prefixes even
below the threshold, and Spark sums them. Hot prefixes are detected by sampling and affect only
partitioning, not results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import integer_divide
from keyloom.llm import arrays
from keyloom.llm.blocks import Records, block_bytes, get_block_count, send_from_texts
from keyloom.llm.columns import let, text_or_empty
from keyloom.llm.multikey import frequent_prefixes
from keyloom.llm.scratch import ScratchSpace, materialize_table
from keyloom.llm.vocabulary import cache_per_worker
from keyloom.llm.words import Words
from keyloom.operators.joins import splittable_join
from keyloom.operators.slots import top_per_group

# Phrases never span any of these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

_COUNTS_SCHEMA = "lang string, phrase binary, n_words int, count bigint"
_TO_LINE_BREAKS = np.frombuffer(
    bytes.maketrans(PHRASE_DELIMITERS, b"\n" * len(PHRASE_DELIMITERS)), np.uint8
)
# A prefix is hot if it occurs once per this many bytes of a block, about a tenth of a bucket.
_BYTES_PER_HOT_SUFFIX = 64
_SAMPLES_PER_HOT_PREFIX = 256
# Caps the number of broadcast hashes. Hitting the cap only makes some buckets larger.
_MAX_HOT_PREFIXES = 1 << 22
# Scores are binned on a log scale, with this many bins per factor of e.
_BINS_PER_LOG_UNIT = 64


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    per_language: int = 2000,
    nested_percent: int = 50,
) -> DataFrame:
    """Return the top phrases of two to ``max_words`` words per ``lang``, with a 1-based ``rank``.

    A candidate occurs ``a >= min_count`` times. A split into two parts that occur ``l`` and ``r``
    times scores ``floor(1000000 * a * a / (l * r))``, and ``score`` is the minimum over all splits.
    A candidate is dropped if a longer one contains it and has at least ``nested_percent`` percent
    of its count. ``n`` is the language's total word count.

    Ties between splits go to the earliest. Ties between phrases are broken by descending count,
    then byte order. Nulls, empty and long texts, duplicate rows, extra columns and empty inputs are
    handled as in `count_phrases`.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words")
    with ScratchSpace(docs.sparkSession) as scratch:
        counts = scratch.table(count_phrases(docs, max_words, min_count), "phrases")
        candidates = counts.where("n_words > 1").withColumnRenamed("count", "a")
        scored = scratch.table(
            _score_candidates(_drop_nested_phrases(candidates, nested_percent), counts),
            "scores",
        )
        order_by = [F.desc("score"), F.desc("a"), "phrase"]
        pruned = _prune_candidates(scored, per_language)
        top_phrases = top_per_group(pruned, ["lang"], order_by, per_language, "rank")
        totals = counts.where("n_words = 0").select("lang", F.col("count").alias("n"))
        ranking = splittable_join(top_phrases, totals, ["lang"]).select(
            "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
        )
        return materialize_table(ranking, "collocations")


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10
) -> DataFrame:
    """Return the ``count`` of each ``phrase`` occurring at least ``min_count`` times in a ``lang``.

    A phrase is up to ``max_words`` consecutive words that span none of the `PHRASE_DELIMITERS`.
    Words are split on spaces and tabs, and A-Z is lowercased. Occurrences may overlap. Each
    language with any words also gets a row for the empty phrase, holding its total word count.

    A null language becomes ``und``. Null or empty texts have no words. Duplicate rows are each
    counted, ids and other columns are ignored, and empty input gives an empty result. Long texts
    are processed whole, which takes about forty times their size in memory.
    """
    if max_words < 1 or not 0 < min_count < 2**31:
        raise ValueError("A phrase has at least one word and occurs at least once")
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.alias("lang"), text_or_empty().cast("binary").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_block_count(spark, n_bytes), spark.sparkContext.defaultParallelism
    )
    get_hot_prefixes = cache_per_worker(
        spark, _find_hot_prefixes(texts, max_words), pd.Index
    )
    buckets = send_from_texts(
        texts,
        partial(_route_suffixes, max_words, get_hot_prefixes, n_buckets),
        n_buckets,
    )
    counts = buckets.rows(partial(_count_bucket, max_words, min_count), _COUNTS_SCHEMA)
    phrase = F.col("phrase").cast("string").alias("phrase")
    counts = counts.groupBy("lang", phrase, "n_words").agg(
        F.sum("count").alias("count")
    )
    return counts.where((F.col("count") >= min_count) | (F.col("n_words") == 0))


class _Suffixes:
    """Distinct suffixes of a batch of texts, truncated to ``max_words``, with counts in ``weights``.

    ``keys`` has one array for the language and one per word position. Their values index into the
    ``langs`` and ``words`` dictionaries. The last entry of ``words`` is an empty sentinel that pads
    a suffix after a delimiter or the end of a text.
    """

    def __init__(self, texts: pa.Table, max_words: int) -> None:
        data, offsets = arrays.flatten_text_bytes(texts["text"])
        words = Words(
            arrays.binary_array(_TO_LINE_BREAKS[data], offsets), fold_case=True
        )
        boundaries = np.append(np.flatnonzero(words.data == ord("\n")), offsets)
        is_segment_start = np.zeros(len(words.starts) + 1, bool)
        is_segment_start[np.searchsorted(words.starts, boundaries)] = True

        encoded_words = pc.dictionary_encode(words.to_arrow())
        langs = pc.dictionary_encode(arrays.to_contiguous_array(texts["lang"]))
        self.langs = langs.dictionary
        self.words = pa.concat_arrays(
            [encoded_words.dictionary, pa.array([b""], encoded_words.dictionary.type)]
        )
        keys = [
            np.repeat(langs.indices, np.diff(words.offsets)),
            encoded_words.indices.to_numpy(),
        ]
        for _ in range(1, max_words):
            keys.append(
                np.where(
                    is_segment_start[1:], len(self.words) - 1, np.roll(keys[-1], -1)
                )
            )

        suffix_ids = keys[0].astype(np.int64)
        for key in keys[1:]:
            if int(suffix_ids.max(initial=0)) * len(self.words) >> 62:
                suffix_ids = arrays.factorize(suffix_ids)
            suffix_ids = suffix_ids * len(self.words) + key
        suffix_ids = arrays.factorize(suffix_ids)
        first_indices = arrays.run_offsets(np.maximum.accumulate(suffix_ids))[:-1]
        self.keys = [key[first_indices] for key in keys]
        self.weights = np.bincount(suffix_ids)

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield hashes of each suffix's language and first word, first two words, and so on."""
        hashes = _hash_phrases(self.langs)[self.keys[0]]
        word_hashes = _hash_phrases(self.words)
        for key in self.keys[1:]:
            hashes = arrays.mix64(hashes * arrays.GOLDEN_GAMMA + word_hashes[key])
            yield hashes.view(np.int64)


def _hash_phrases(phrases: pa.Array) -> np.ndarray:
    """Hash each phrase by summing the hashes of its words."""
    words = Words(phrases)
    return np.diff(np.append(np.uint64(0), np.cumsum(words.hashes()))[words.offsets])


def _find_hot_prefixes(texts: DataFrame, max_words: int) -> np.ndarray:
    """Sample the texts and return the hashes of the hot prefixes."""
    block_size = block_bytes(texts.sparkSession)
    hot_threshold = max(block_size // _BYTES_PER_HOT_SUFFIX, 1)
    fraction = min(_SAMPLES_PER_HOT_PREFIX / hot_threshold, 1.0)

    def emit_prefix_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches, "text", block_size):
            suffixes = _Suffixes(batch, max_words)
            for hashes in suffixes.prefix_hashes():
                yield pa.record_batch({"prefix": hashes, "weight": suffixes.weights})

    sample = texts.sample(fraction, seed=0).mapInArrow(
        emit_prefix_weights, "prefix bigint, weight bigint"
    )
    weights = sample.groupBy("prefix").agg(F.sum("weight").alias("weight"))
    hot_prefixes = weights.where(F.col("weight") >= hot_threshold * fraction).orderBy(
        F.desc("weight")
    )
    return (
        hot_prefixes.limit(_MAX_HOT_PREFIXES)
        .select("prefix")
        .toArrow()["prefix"]
        .to_numpy()
    )


def _route_suffixes(
    max_words: int,
    hot: Callable[[], pd.Index],
    n_buckets: int,
    sender: int,
    texts: pa.Table,
) -> tuple[Records, np.ndarray]:
    """Assign each distinct suffix to a bucket by its shortest prefix that is not hot."""
    suffixes = _Suffixes(texts, max_words)
    pending = np.arange(len(suffixes.weights))
    partition_keys = np.empty(len(pending), np.int64)
    n_hot = np.zeros(len(pending), np.int32)
    for hashes in suffixes.prefix_hashes():
        partition_keys[pending] = hashes[pending]
        pending = pending[hot().get_indexer(hashes[pending]) >= 0]
        n_hot[pending] += 1
    partition_keys[pending] ^= TaskContext.get().partitionId()
    lang_key, *word_keys = suffixes.keys
    records = {
        "lang": suffixes.langs.take(lang_key),
        **{f"word_{i}": suffixes.words.take(key) for i, key in enumerate(word_keys)},
        "weight": suffixes.weights.astype(np.int32),
        "n_hot": n_hot,
    }
    return records, partition_keys % n_buckets


def _count_bucket(
    max_words: int, min_count: int, bucket: int, suffixes: pa.Table
) -> Records:
    """Count one bucket's hot or frequent phrases, plus the empty phrase."""
    langs = pc.dictionary_encode(arrays.to_contiguous_array(suffixes["lang"]))
    word_columns = [
        arrays.to_contiguous_array(suffixes[f"word_{i}"]) for i in range(max_words)
    ]
    words = pc.dictionary_encode(
        pa.concat_arrays([pa.array([b""], word_columns[0].type), *word_columns])
    )
    # The empty word is encoded first, so it gets the negative key that terminates a suffix.
    keys = words.indices.to_numpy()[1:].reshape(max_words, -1) - 1
    keys = np.vstack((langs.indices, keys)).T.ravel()
    pointers = np.arange(0, len(keys), max_words + 1)
    weights, n_hot = arrays.numbers(suffixes, "weight", "n_hot")

    count_tables = []
    separator = pa.scalar(b" ", words.dictionary.type)
    prefixes = frequent_prefixes(
        keys, pointers, weights, n_hot + 1, min_count, max_words + 1
    )
    for n_words, (prefix_starts, counts) in enumerate(prefixes):
        lengths = np.full(len(prefix_starts), n_words)
        phrase_words = words.dictionary.take(
            keys[arrays.concat_ranges(prefix_starts + 1, lengths)] + 1
        )
        phrases = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(lengths), phrase_words
        )
        text_columns = langs.dictionary.take(keys[prefix_starts]), pc.binary_join(
            phrases, separator
        )
        count_tables.append(
            pa.table(
                [*text_columns, lengths, counts], ["lang", "phrase", "n_words", "count"]
            )
        )
    return pa.concat_tables(count_tables)


def _slice_phrase(start: Column | int, n_words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, n_words), " ")


def _drop_nested_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer one with at least ``percent`` percent of their count."""
    longer_counts = (
        candidates.where("n_words > 2")
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
        .withColumn("first", F.explode(F.expr("sequence(1, n_words - length + 1)")))
        .groupBy("lang", _slice_phrase(F.col("first"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    is_nested = 100 * F.col("longer") >= percent * F.col("a")
    return candidates.join(longer_counts, ["lang", "phrase"], "left").where(
        ~is_nested.eqNullSafe(True)
    )


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    Both parts are at least as frequent as the candidate, so they are always present in ``counts``.
    """
    split_pos = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    for name, part in {
        "l": _slice_phrase(1, split_pos),
        "r": _slice_phrase(split_pos + 1, F.col("n_words")),
    }.items():
        part_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", "part", name
        )
        splits = splittable_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"]
        )
    # The products fit in 38 digits for counts of up to 16 digits.
    phrase_count, left_count, right_count = (
        F.col(name).cast("decimal(16,0)") for name in "alr"
    )
    score = integer_divide(
        phrase_count * phrase_count * SCORE_SCALE, left_count * right_count
    ).alias("score")
    min_split = F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "lowest.*")
    )


def _prune_candidates(scored: DataFrame, n_best: int) -> DataFrame:
    """Use per-language score histograms to drop phrases that cannot be in the top ``n_best``.

    The number of rows ranked in a single task then depends on ``n_best``, not on the corpus size.
    """
    binned = scored.withColumn("grade", F.floor(_BINS_PER_LOG_UNIT * F.log1p("score")))
    histograms = binned.groupBy("lang", "grade").count().groupBy("lang")
    bins_desc = F.sort_array(F.collect_list(F.struct("grade", "count")), asc=False)

    def accumulate_to_limit(acc: Column, score_bin: Column) -> Column:
        updated = score_bin.withField("count", acc["count"] + score_bin["count"])
        return F.when(acc["count"] < n_best, updated).otherwise(acc)

    def find_cutoff_bin(bins: Column) -> Column:
        return F.aggregate(
            F.slice(bins, 2, F.size(bins)), bins[0], accumulate_to_limit
        )["grade"]

    cutoffs = histograms.agg(let(bins_desc, find_cutoff_bin).alias("lowest"))
    pruned = splittable_join(binned, cutoffs, ["lang"]).where("grade >= lowest")
    return pruned.select(*scored.columns)
