"""Tests for the rule ensemble, its compiled Spark expression, and the quality classifier."""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.llm.columns import text_or_empty
from keyloom.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    text_statistics,
)
from keyloom.llm.rule_ensemble import (
    RuleEnsemble,
    fit_rule_ensemble,
    holds,
    lasso_logistic,
)
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import (
    create_df,
    count_shuffles,
    roundtrip_parquet,
    get_physical_plan,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labelled_corpus(start, stop):
    """Return documents and labels, with every fourth text corrupted by symbols or repetition."""
    corruptions = {
        0: lambda text: text.replace(" ", "### "),
        4: lambda text: f"{text[:6]} " * 70,
    }
    docs = [
        (n, corruptions.get(n % 8, str)(generate_text(n, 40 + n % 50)))
        for n in range(start, stop)
    ]
    return docs, [(n, int(n % 4 > 0)) for n in range(start, stop)]


def test_sparse_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(0).random((4, 3000))))
    labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    train_features = {name: values[:2000] for name, values in features.items()}
    model = fit_rule_ensemble(train_features, labels[:2000])
    assert 0 < len(model.rules) < 15
    assert RuleEnsemble.from_json(model.to_json()) == model
    assert " and " in str(model)

    log_odds = model.intercept + np.dot(
        model.weights, [holds(r, features) for r in model.rules]
    )
    assert np.mean((log_odds > 0)[2000:] == labels[2000:]) > 0.98
    scores_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(F.struct("*"))
    )
    assert np.allclose(scores_df.toArrow()[0], 1 / (1 + np.exp(-log_odds)))


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((30, 2000)) < 0.4
    labels = (rng.random(2000) < 0.2 + 0.4 * matrix[0] + 0.3 * matrix[1]).astype(float)
    intercept, weights = lasso_logistic(matrix, labels, penalty=0.02)
    gradient = (
        matrix @ (labels - 1 / (1 + np.exp(-intercept - weights @ matrix))) / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx(0.02, abs=1e-3)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_classifies_held_out_docs_without_shuffles_or_python_udfs(spark, tmp_path):
    (docs, labels), (test_docs, test_labels) = make_labelled_corpus(
        0, 400
    ), make_labelled_corpus(400, 600)
    docs = create_docs_df(spark, docs)
    labels = create_df(spark, LABELS_SCHEMA, labels)
    model = fit_quality_model(docs, labels, max_examples=200)
    assert model == fit_quality_model(
        docs.union(docs), labels.repartition(5), max_examples=200
    )

    # The long text starts out clean; only its tail is corrupted.
    test_docs.append((600, generate_text(1, 2000) + " x###" * 100_000))
    scored_df = score_quality(
        roundtrip_parquet(create_docs_df(spark, test_docs), tmp_path / "unseen"), model
    )
    assert sorted(collect_sorted_rows(scored_df.select("doc_id", "predicted"))) == [
        *test_labels,
        (600, 0),
    ]
    assert count_shuffles(scored_df) == 0 and "Python" not in get_physical_plan(
        scored_df
    )


def compute_reference_statistics(text):
    words = split_words(text)
    categories = [unicodedata.category(char) for char in text]
    per_word = {
        "chars_per_word": len(text),
        "distinct_word_share": len(
            {(word, pos // 100) for pos, word in enumerate(words)}
        ),
        "stutter_share": sum(left == right for left, right in pairwise(words)),
        "line_breaks_per_word": text.count("\n"),
    }
    char_classes = {
        "symbol": "#*$%&|<>",
        "exclamation": "!?",
        "stop": ".",
        "comma": ",;:",
    }
    per_char = {
        f"{name}_share": sum(map(text.count, chars))
        for name, chars in char_classes.items()
    }
    per_char |= {
        "upper_share": categories.count("Lu"),
        "digit_share": categories.count("Nd"),
    }
    return {
        "n_words": len(words),
        **{name: count / max(len(words), 1) for name, count in per_word.items()},
        **{name: count / max(len(text), 1) for name, count in per_char.items()},
    }


def plain_score(model, text):
    features = compute_reference_statistics(text or "")
    log_odds = model.intercept
    for rule, weight in zip(model.rules, model.weights):
        log_odds += weight * all(
            (features[name] > threshold) == (op == ">") for name, op, threshold in rule
        )
    return 1 / (1 + np.exp(-log_odds))


def test_text_statistics_match_reference_implementation(spark):
    docs = [
        *make_labelled_corpus(0, 9)[0],
        *make_edge_case_docs(),
        (20, "É Ω ٣7 a a a!?\n\n;: " + generate_text(1, 900)),
    ]
    actual_df = create_docs_df(spark, docs).select(
        text_or_empty(), text_statistics(text_or_empty())
    )
    for text, statistics in actual_df.collect():
        assert statistics.asDict() == compute_reference_statistics(text)


def test_handles_edge_case_docs_invalid_labels_and_column_name_collisions(spark):
    docs, labels = make_labelled_corpus(0, 40)
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (900, 0),
        (905, 1),
        (905, 0),
        (12345, 1),
    ]
    docs_df = create_docs_df(
        spark, docs + make_edge_case_docs(), ["label", "statistics", "quality", "Score"]
    )
    scored_rows = score_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert len(scored_rows) == len(docs + make_edge_case_docs())
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.3) for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert {(row.label, row.statistics, row.quality) for row in scored_rows} == {
        ("x",) * 3
    }


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(903, 1), (904, 1)], 0.75)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_docs_df(spark, make_edge_case_docs())
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert collect_sorted_rows(scored_df.select("score").distinct()) == [
        (pytest.approx(score),)
    ]


def test_handles_empty_input(spark):
    docs_df = create_docs_df(spark, [])
    assert score_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
    ).isEmpty()
