"""Exact substring deduplication: remove long repeated byte strings using suffix ranking.

1. A cheap prefilter proves most suffixes unique. Equal strings have the same anchor (minimizer),
   their substring with the smallest hash, so only regions around repeated anchors can contain
   duplicates. Suffixes deep inside a short-period run are known duplicates and also skip ranking.
2. Every suffix in the candidate regions is ranked by its first few bytes (its seed).
3. Prefix doubling refines the ranks until they are unique or reach the target length. Suffixes
   that are still tied at that length start a repeated string.

The initial ranks compare 48-bit fingerprints. A false match requires a collision on every seed
where two strings differ, which has a probability below 2^-48 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import arrays
from keyloom.llm import texts as corpus
from keyloom.llm.blocks import Blocks, Records, get_block_count
from keyloom.llm.columns import let, text_or_empty
from keyloom.llm.count_min import CountMin
from keyloom.llm.doubling import RUNS_SCHEMA, double_prefixes, merge_adjacent_runs
from keyloom.llm.scratch import ScratchSpace, materialize_table

_SEED_BYTES = 25
_FINGERPRINT_BITS = 48
# A seed record uses about three times as much memory as one byte of a block does.
_SEED_WEIGHT = 3
# Number of strings per anchor selection chunk, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 16
_REGION_INDEX_SCHEMA = (
    "first_id bigint, digest binary, origin bigint, n_known bigint, position bigint"
)
# Periods up to this many bytes would produce rank runs too short to justify a row each.
_MAX_PERIOD = 32


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``length`` UTF-8 bytes.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross documents, and all are detected on the original input. Adds ``removed_spans``
    (sorted maximal spans with ``start`` and ``end``), ``kept_bytes`` (the exact remaining bytes)
    and ``clean_text`` (the remainder as valid text, without any characters split by a span).

    Nothing is removed from texts that are null, empty or shorter than ``length``. Ids do not affect
    the result and may be null or duplicated; duplicate rows count as separate occurrences. Other
    columns are preserved unless an output column has the same name, and empty input gives empty
    output. Long texts are ranked in chunks across tasks, so only the JVM holds them in full.
    """
    if length < 1:
        raise ValueError("A repeated string has at least one byte")
    spark = docs.sparkSession
    seed = min(length, _SEED_BYTES)
    texts = materialize_table(corpus.distinct_texts(docs), "texts")
    with ScratchSpace(spark) as scratch:
        regions = _find_candidate_regions(
            corpus.text_blocks(docs, texts, length - 1), length, scratch
        )
        tied_runs = double_prefixes(
            _find_tied_seed_runs(regions, seed), seed, length, regions.count, scratch
        )
        spans = materialize_table(
            _find_covered_spans(regions, tied_runs, length), "spans"
        )

    def build_removed_spans(first_copy: Column) -> dict[str, Column]:
        duplicate_spans = corpus.whole_span_if(
            F.octet_length(text_or_empty()) >= length
        )
        is_unique = first_copy["n_copies"] == 1
        return {
            "removed_spans": F.when(is_unique, first_copy["spans"]).otherwise(
                duplicate_spans
            )
        }

    removed_spans = F.col("removed_spans")
    output_columns = {
        "kept_bytes": corpus.remove_spans(removed_spans),
        "clean_text": corpus.remove_spans(
            _expand_to_char_boundaries(removed_spans)
        ).cast("string"),
    }
    return corpus.with_spans(docs, texts, spans, build_removed_spans).withColumns(
        output_columns
    )


def _find_candidate_regions(
    blocks: Blocks, length: int, scratch: ScratchSpace
) -> Blocks:
    """Return the text regions that may contain duplicates, each with its ``origin`` offset.

    Known duplicates are returned as regions with empty text and their size in ``n_known``.
    """
    # The anchor changes about twice per ``window_size`` strings.
    window_size = length // 4 + 1
    sketch = CountMin.for_blocks(blocks, bytes_per_key=window_size / 2)

    def extract_regions(
        block: int, texts: pa.Table, repeats: pa.Table | None
    ) -> Records:
        anchors, starts, ends = _select_anchors(texts, length, window_size)
        is_repeated = sketch.estimates(anchors, repeats) > 1
        base = block << corpus.OFFSET_BITS
        spans = corpus.positions_to_spans(
            block, texts, base + starts[is_repeated], base + ends[is_repeated]
        )
        data, offsets = arrays.flatten_text_bytes(texts["text"])
        starts, ends = _find_periodic_ranges(data, offsets, length)
        periodic_rows = np.searchsorted(offsets, starts, side="right") - 1
        rows = np.append(spans["row"], periodic_rows)
        sizes = spans["end"] - spans["start"]
        data = data[arrays.concat_ranges(offsets[spans["row"]] + spans["start"], sizes)]
        region_starts = np.append(spans["start"], starts - offsets[periodic_rows])
        return {
            "first_id": texts["first_id"].take(rows),
            "digest": texts["digest"].take(rows),
            "origin": texts["origin"].to_numpy()[rows] + region_starts,
            "n_known": np.append(0 * sizes, ends - starts + length - 1),
            "text": arrays.binary_array(
                data, arrays.lengths_to_offsets(np.append(sizes, 0 * starts))
            ),
        }

    with ScratchSpace(blocks.parcels.sparkSession) as prefilter_scratch:
        blocks = blocks.saved(prefilter_scratch, "blocks")
        repeats = sketch.repeats(
            blocks, lambda texts: _select_anchors(texts, length, window_size)[0]
        )
        return blocks.map(extract_regions, repeats).saved(scratch, "regions")


def _find_periodic_ranges(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Find long offset ranges whose strings also occur one and two short periods earlier.

    The first two occurrences of a string are never included, so all other ties are still found.
    The search is limited to areas around two adjacent samples that repeat one period later.
    """
    empty = np.empty(0, np.int64)
    if len(data) <= _MAX_PERIOD:
        return empty, empty
    samples = np.arange(0, len(data) - _MAX_PERIOD, length)
    ranges = [(empty, empty)]
    lookahead = sliding_window_view(arrays.sliding_uint64(data)[:-1], _MAX_PERIOD + 1)[
        ::length
    ]
    matches = lookahead == lookahead[:, :1]
    uncovered = np.ones(len(samples), bool)
    for period in range(1, _MAX_PERIOD + 1):
        has_period = matches[:, period] & uncovered
        candidates = samples[:-1][has_period[1:] & has_period[:-1]]
        if not len(candidates):
            continue
        bounds = np.clip(
            [candidates - length, candidates + 2 * length + 8], 0, len(data) - period
        )
        starts, ends = _find_runs_with_period(
            data, offsets, period, *arrays.merge_intervals(*bounds)
        )
        is_long = ends - starts >= period + 2 * length
        starts = starts[is_long] + 2 * period
        ends = ends[is_long] + period - length + 1
        ranges.append((starts, ends))
        uncovered &= np.searchsorted(starts, samples) == np.searchsorted(ends, samples)
    return arrays.merge_intervals(*map(np.concatenate, zip(*ranges)))


def _find_runs_with_period(
    data: np.ndarray,
    offsets: np.ndarray,
    period: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the starts and ends of byte runs in the given ranges that repeat one period later."""
    edges = []
    for start, end in zip(starts, ends):
        matches = np.zeros(end - start + 2, bool)
        matches[1:-1] = data[start:end] == data[start + period : end + period]
        boundaries = (
            offsets[slice(*np.searchsorted(offsets, [start, end + period]))] - start
        )
        matches[
            np.clip(boundaries[:, None] - np.arange(period), 0, len(matches) - 1)
        ] = False
        edges.append(start + np.flatnonzero(matches[1:] != matches[:-1]))
    return np.concatenate(edges).reshape(-1, 2).T


def _select_anchors(texts: pa.Table, length: int, window_size: int) -> list[np.ndarray]:
    """Return each anchor's hash and the start and end offsets of its strings within the block."""
    data, offsets = arrays.flatten_text_bytes(texts["text"])
    results = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    periodic_bounds = np.column_stack(
        _find_periodic_ranges(data, offsets, length)
    ).ravel()
    all_bounds = np.sort(
        np.concatenate((offsets, offsets - length + 1, periodic_bounds))
    )
    for base, hashes in _rolling_hashes(
        data, length - window_size + 1, window_size - 1
    ):
        min_indices = _sliding_argmin(hashes, window_size)
        # Also split runs that share an anchor at text and periodic range boundaries.
        bounds = all_bounds[
            slice(*np.searchsorted(all_bounds, [base, base + len(min_indices)]))
        ]
        edges = np.union1d(arrays.run_offsets(min_indices), bounds - base)
        starts = base + edges[:-1]
        ends = base + edges[1:] - 1 + length
        rows = np.searchsorted(offsets, starts, side="right") - 1
        is_valid = (ends <= offsets[rows + 1]) & (
            np.searchsorted(periodic_bounds, starts, "right") % 2 == 0
        )
        anchors = hashes[min_indices[edges[:-1]]]
        results.append(
            (anchors[is_valid], (starts + rows)[is_valid], (ends + rows)[is_valid])
        )
    anchors, starts, ends = map(np.concatenate, zip(*results))
    return [arrays.mix64(anchors), starts, ends]


def _rolling_hashes(
    data: np.ndarray, width: int, overlap: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the hash of every ``width``-byte window, in chunks that share ``overlap`` hashes."""
    size = _CHUNK_SIZE + overlap + width - 1
    powers = np.cumprod(np.full(size, arrays.GOLDEN_GAMMA))
    inverses = np.cumprod(
        np.full(size, pow(int(arrays.GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    for start in range(0, len(data) - width - overlap + 1, _CHUNK_SIZE):
        chunk = data[start : start + size]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=sums[1:])
        yield start, (sums[width:] - sums[:-width]) * inverses[: len(sums) - width]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, by upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _find_tied_seed_runs(regions: Blocks, seed: int) -> DataFrame:
    """Return the runs of suffixes that tie on their first ``seed`` bytes.

    Seeds are deduplicated within each block before the shuffle to avoid hot keys.
    """
    n_groups = get_block_count(
        regions.parcels.sparkSession, regions.total("n_bytes") * _SEED_WEIGHT
    )

    def partition_seeds(block: int, texts: pa.Table) -> tuple[Records, np.ndarray]:
        positions, hashes, codes = _extract_seeds(block, texts, seed)
        first_indices = arrays.run_offsets(np.maximum.accumulate(codes))[:-1]
        records = {
            "position": positions[first_indices],
            "fingerprint": (hashes[first_indices] >> (64 - _FINGERPRINT_BITS)).view(
                np.int64
            ),
            "recurs": np.bincount(codes) > 1,
        }
        return records, hashes[first_indices] % np.uint64(n_groups)

    seed_ranks = regions.send(partition_seeds, n_groups).send(
        _rank_seeds, regions.count
    )
    return regions.rows(partial(_build_seed_runs, seed), RUNS_SCHEMA, seed_ranks)


def _extract_seeds(
    block: int, texts: pa.Table, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, hash and factorized hash code of every ``seed``-byte substring."""
    data, offsets = arrays.flatten_text_bytes(texts["text"])
    words = arrays.sliding_uint64(data)
    count = max(len(data) - seed + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, seed, 8):
        hashes = arrays.mix64(
            hashes + (words[offset : offset + count] << 8 * max(offset + 8 - seed, 0))
        )
    n_seeds = np.maximum(np.diff(offsets) - seed + 1, 0)
    hashes = hashes[arrays.concat_ranges(offsets[:-1], n_seeds)]
    positions = arrays.concat_ranges(corpus.text_positions(block, texts), n_seeds)
    return positions, hashes, arrays.factorize(hashes)


def _rank_seeds(group: int, seeds: pa.Table) -> tuple[Records, np.ndarray]:
    """Compute the distance from each repeated seed back to its first occurrence."""
    positions, repeats_in_block = arrays.numbers(seeds, "position", "recurs")
    codes = arrays.factorize(seeds["fingerprint"].to_numpy())
    is_tied = repeats_in_block | (np.bincount(codes) > 1)[codes]
    positions = positions[is_tied]
    distances = positions - arrays.group_minimum(codes[is_tied], positions)
    return {"position": positions, "behind": distances}, positions >> corpus.OFFSET_BITS


def _build_seed_runs(
    seed: int, block: int, texts: pa.Table, answers: pa.Table | None
) -> Records:
    if answers is None:
        return {"position": [], "length": [], "rank": []}
    positions, _, codes = _extract_seeds(block, texts, seed)
    tied_positions, distances = arrays.numbers(answers, "position", "behind")
    ranks = np.full(len(codes), -1)
    ranks[codes[np.searchsorted(positions, tied_positions)]] = (
        tied_positions - distances
    )
    ranks = ranks[codes]
    positions = positions[ranks >= 0]
    ranks = ranks[ranks >= 0]
    runs = merge_adjacent_runs(positions, np.ones(len(positions), np.int8), ranks)
    return dict(zip(("position", "length", "rank"), runs))


def _find_covered_spans(
    regions: Blocks, tied_runs: DataFrame, length: int
) -> DataFrame:
    """Return the text spans covered by the strings that start at the tied positions."""
    schema = arrays.arrow_schema(corpus.SPAN_ROWS_SCHEMA)

    def build_index(block: int, texts: pa.Table) -> Records:
        return texts.append_column("position", [corpus.text_positions(block, texts)])

    def runs_to_spans(index: pa.Table, runs: pa.Table) -> pa.Table:
        starts, n_strings = arrays.numbers(runs, "position", "length")
        starts, ends = arrays.merge_intervals(starts, starts + n_strings - 1 + length)
        known_repeats = index.filter(pc.field("n_known") > 0)
        index = index.sort_by("position")
        index = index.take(
            np.searchsorted(index["position"].to_numpy(), starts, "right") - 1
        )
        shifts = np.subtract(*arrays.numbers(index, "origin", "position"))
        origins, sizes = arrays.numbers(known_repeats, "origin", "n_known")
        bounds = np.append(starts + shifts, origins), np.append(
            ends + shifts, origins + sizes
        )
        keys = pa.concat_tables([index, known_repeats]).select(["first_id", "digest"])
        return arrays.table_of(pa.table([*keys.columns, *bounds], schema.names), schema)

    runs = corpus.group_by_position_block(
        tied_runs.select("position", "length"), regions.count
    )
    index = corpus.group_by_position_block(
        regions.rows(build_index, _REGION_INDEX_SCHEMA), regions.count
    )
    return index.cogroup(runs).applyInArrow(runs_to_spans, corpus.SPAN_ROWS_SCHEMA)


def _expand_to_char_boundaries(spans: Column) -> Column:
    """Expand byte spans of a document's text to UTF-8 character boundaries."""

    def find_boundary(data: Column, offset: Column, step: int) -> Column:
        boundary = offset + 3 * step
        for distance in (2, 1, 0):
            candidate = offset + distance * step
            is_continuation = data.substr(candidate + 1, F.lit(1)).between(
                b"\x80", b"\xbf"
            )
            boundary = F.when(is_continuation, boundary).otherwise(candidate)
        return boundary

    def expand_span(data: Column, span: Column) -> Column:
        start = find_boundary(data, span["start"], -1)
        end = find_boundary(data, span["end"], 1)
        return F.struct(start.alias("start"), end.alias("end"))

    data = text_or_empty().cast("binary")
    return let(
        data, lambda data: F.transform(spans, lambda span: expand_span(data, span))
    )
