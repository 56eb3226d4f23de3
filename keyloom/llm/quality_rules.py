"""Quality rules based on text statistics and per-host boilerplate detection.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.columns import (
    WORD_PATTERN,
    annotate,
    count_matches,
    let,
    id_or_max,
    temp_column_name,
    text_or_empty,
    split_words,
)
from keyloom.llm.scratch import materialize_table
from keyloom.operators.joins import splittable_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Markup and decoration characters, as opposed to punctuation.
SYMBOL_PATTERN = "[#*$%&|<>]"

_BASE_STAT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate and flagging documents left too short by its removal.

    A line is removed if it occurs in more than ``max_docs`` and more than ``max_share`` of a host's
    documents. A document that loses lines is marked ``depleted`` unless it retains at least
    ``min_words_left`` words and ``min_share_left`` of its words. Documents are counted by distinct
    id, so a text with enough duplicates is treated as boilerplate. With ``copies_count_once`` they
    are counted by distinct text, and duplicates are left to deduplication.
    """

    max_docs: int = 5
    max_share: float = 0.01
    min_words_left: int = 20
    min_share_left: float = 0.5
    copies_count_once: bool = False


def apply_quality_rules(
    docs: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Remove each host's boilerplate lines and evaluate the quality rules on every document.

    Adds the fields of `base_statistics`, ``n_lines_removed``, ``n_words_left``, ``clean_text``,
    ``depleted``, and ``kept``, which is true unless ``base_failed`` or ``depleted`` is.

    Lines are compared after lowercasing, replacing numbers with 0 and normalising whitespace. Blank
    lines are preserved.

    Null or empty text has no words and is not kept. Null hosts form their own group. Rows that share
    an id, including duplicates and rows with a null id, count as one document towards a line's
    frequency, but each is evaluated on its own text. Other columns pass through unless an output
    column overwrites them, and empty input returns an empty DataFrame.
    """
    join_keys = {
        "id": id_or_max(),
        "host": F.xxhash64(host_col),
        "content": F.xxhash64(text_or_empty()),
    }
    lines = materialize_table(_hash_lines(docs, join_keys), "lines")
    boilerplate_by_doc = (
        splittable_join(
            lines,
            _find_boilerplate_lines(lines, thresholds),
            ["host", "line"],
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(F.collect_set(F.struct("line_no", "n_words")).alias("lines"))
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        removed_lines = F.coalesce(match["lines"], F.array())
        n_words_left = F.aggregate(
            removed_lines["n_words"], F.col("n_words"), lambda acc, n: acc - n
        )
        min_words = F.greatest(
            F.lit(thresholds.min_words_left),
            thresholds.min_share_left * F.col("n_words"),
        )
        depleted = match.isNotNull() & (n_words_left < min_words)
        clean_text = _remove_lines(text_or_empty(), removed_lines["line_no"])
        return {
            "n_lines_removed": F.size(removed_lines).cast("bigint"),
            "n_words_left": n_words_left,
            "clean_text": F.when(match.isNull(), text_or_empty()).otherwise(clean_text),
            "depleted": depleted,
            # A single expression keeps filters on this column above the join and avoids recomputation.
            "kept": ~F.greatest(F.col("base_failed"), depleted),
        }

    stats_col = temp_column_name()
    with_stats = docs.withColumn(stats_col, base_statistics(text_or_empty()))
    with_stats = with_stats.withColumns(
        {name: F.col(stats_col)[name] for name in _BASE_STAT_FIELDS}
    ).drop(stats_col)
    return annotate(with_stats, join_keys, boilerplate_by_doc, build_output_columns)


def base_statistics(text: Column) -> Column:
    """Return a struct of the statistics that depend only on the text itself.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    repeated trigram). ``base_failed`` flags short or repetitive texts.
    """

    def compute_counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = (
            F.size(words),
            F.char_length(F.array_join(words, "")),
            count_matches(text, SYMBOL_PATTERN),
            let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
            _count_repeat_words(words),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(_BASE_STAT_FIELDS, values)
            )
        )

    def add_failure_flag(counts: Column) -> Column:
        n_words = counts["n_words"]
        is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        return counts.withField("base_failed", (n_words < MIN_WORDS) | is_repetitive)

    return let(let(split_words(text), compute_counts), add_failure_flag)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting integers is far cheaper than sorting strings, so trigrams are first sorted by a packed
    (hash, position) key. Only those that share a hash are then sorted by their words.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(3)]

    def pack_key(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos

    def resolve_key(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        covered = F.flatten(
            F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
        )
        return F.size(F.array_distinct(covered))

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_key)
    candidates = F.transform(
        _find_duplicate_elements(keys, lambda key: F.shiftright(key, 32)), resolve_key
    )
    duplicates = _find_duplicate_elements(
        candidates, lambda candidate: candidate["words"]
    )
    return F.when(F.size(words) < 3, 0).otherwise(count_covered_words(duplicates["at"]))


def _find_duplicate_elements(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all elements with a duplicate key. ``key_fn`` must extract the leading sort key."""

    def is_duplicate(sorted_values: Column, value: Column, i: Column) -> Column:
        prev_value = F.get(sorted_values, i - 1)
        next_value = F.get(sorted_values, i + 1)
        return (key_fn(value) == key_fn(prev_value)) | (
            key_fn(value) == key_fn(next_value)
        )

    return let(
        F.sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values, lambda value, i: is_duplicate(sorted_values, value, i)
        ),
    )


def _hash_lines(docs: DataFrame, join_keys: dict[str, Column]) -> DataFrame:
    """Return one row per non-blank line, with its document key, ``line_no``, hash and ``n_words``."""
    text = F.regexp_replace(F.lower(text_or_empty()), "[0-9]+", "0")
    text = F.regexp_replace(text, r"[ \t\x0B-\r]{2,}|[\t\x0B-\r]", " ")
    keyed = docs.select(
        *(value.alias(name) for name, value in join_keys.items()), text.alias("text")
    )
    lines = keyed.select(
        *join_keys, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line = F.trim("line")
    n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    return lines.where(line != "").select(
        *join_keys, "line_no", n_words.alias("n_words"), F.xxhash64(line).alias("line")
    )


def _find_boilerplate_lines(
    lines: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    """Return the ``host`` and ``line`` of every boilerplate line.

    Counting is distributed by document rather than by host, which avoids skew.
    """
    n_docs = F.count_distinct("content" if thresholds.copies_count_once else "id")
    host_counts = lines.groupBy("host").agg(n_docs.alias("host_docs"))
    line_counts = lines.groupBy("host", "line").agg(n_docs.alias("n_docs"))
    line_counts = splittable_join(
        line_counts.where(F.col("n_docs") > thresholds.max_docs), host_counts, ["host"]
    )
    frequent = line_counts.where(
        F.col("n_docs") > thresholds.max_share * F.col("host_docs")
    )
    return frequent.select("host", "line")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
