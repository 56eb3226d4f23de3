"""Document quality scoring with a rule ensemble over text statistics.

Only training runs in Python, on a bounded sample. Statistics and rules are column expressions, so
scoring a corpus takes one scan and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.columns import integer_divide
from keyloom.llm.columns import count_matches, let, text_or_empty, split_words
from keyloom.llm.quality_rules import SYMBOL_PATTERN
from keyloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

# Count distinct words per chunk of this many words; otherwise every long text would look repetitive.
_CHUNK_SIZE = 100
# Character classes whose share of the text is used as a feature.
_CHARACTER_CLASSES = {
    "upper_share": r"\p{Lu}",
    "digit_share": r"\p{Nd}",
    "symbol_share": SYMBOL_PATTERN,
    "exclamation_share": "[!?]",
    "stop_share": "[.]",
    "comma_share": "[,;:]",
}


def text_statistics(text: Column) -> Column:
    """Return a struct of finite numeric features of the full text. All are zero for empty text."""

    def build_features(words: Column, stripped_text: Column, n_chars: Column) -> Column:
        word_hashes = F.transform(
            words, lambda word, i: F.xxhash64(word, integer_divide(i, _CHUNK_SIZE))
        )
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        counts = {
            "chars_per_word": n_chars,
            "distinct_word_share": F.size(F.array_distinct(word_hashes)),
            "stutter_share": F.size(consecutive_repeats),
            "line_breaks_per_word": count_matches(stripped_text, "\n"),
        }
        features = {"n_words": F.size(words).cast("double")}
        for name, count in counts.items():
            features[name] = count / F.greatest(F.size(words), F.lit(1))
        for name, pattern in _CHARACTER_CLASSES.items():
            features[name] = count_matches(stripped_text, pattern) / F.greatest(
                n_chars, F.lit(1)
            )
        return F.struct(*(value.alias(name) for name, value in features.items()))

    # Strip lowercase letters and spaces so that the repeated regex scans run on a short string.
    stripped_text = F.regexp_replace(text, r"[a-z \p{Ll}]+", "")
    fields = {
        "words": split_words(text),
        "marks": stripped_text,
        "n_chars": F.char_length(text),
    }
    parsed = F.struct(*(field.alias(name) for name, field in fields.items()))
    return let(
        parsed, lambda struct: build_features(*(struct[name] for name in fields))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
) -> RuleEnsemble:
    """Train a classifier on the 0/1 ``label_col`` of ``labels``, joined to the texts on ``doc_id``.

    Samples up to ``max_examples`` labelled documents with the lowest id hashes, so training is
    deterministic. Rows with a null id or any other label value are ignored. Duplicate rows count
    once, and conflicting labels resolve to the lower value. With fewer than two classes, the model
    gives every text the same score.
    """
    valid_labels = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min(label_col).alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sort_keys = (F.xxhash64(F.col("doc_id").cast("bigint")), "doc_id")
    sample = valid_labels.orderBy(*sort_keys).limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", text_statistics(text_or_empty()).alias("statistics"))
        .distinct()
        .orderBy(*sort_keys, "statistics")
        .limit(max_examples)
        .select("label", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names}
    return fit_rule_ensemble(features, features.pop("label"))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full text, so ids may be null or duplicated and duplicate rows get
    the same score. Null text is scored as empty. Other columns pass through unless an output column
    overwrites them, and empty input returns an empty DataFrame.
    """
    scored = docs.withColumn(
        "score", let(text_statistics(text_or_empty()), model.probability)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
