"""Test rule ensemble fitting, the compiled Spark expression, and accuracy on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows_equal, make_df
from tillworks.llm import quality_rules, queries, rule_fitting
from tillworks.llm.fitting import sigmoid
from tillworks.llm.inputs import sanitize_text
from tillworks.llm.text_statistics import STATISTICS, statistics


def generate_document_text(doc_id: int) -> str:
    """Generate text, corrupting every fourth document with uppercase, symbols or repeated words."""
    text = generate_text(doc_id, 20 + doc_id % 90)
    if doc_id % 4:
        return text
    repetitive_text = " ".join(word for word in text.split() for _ in range(5))
    return (text.upper(), text.replace(" ", "### "), repetitive_text)[doc_id % 3]


def make_quality_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model(spark) -> quality_rules.RuleEnsemble:
    docs_df = make_documents_df(
        spark,
        [*((i, generate_document_text(i)) for i in range(400)), *EDGE_CASE_ROWS],
        "quality draw",
    )
    labels = [
        *((i, int(i % 4 > 0)) for i in range(400)),
        (None, 1),
        (1, None),
        (2, 7),
        (8000, 0),
    ]
    return quality_rules.train(
        docs_df, make_quality_labels_df(spark, labels), max_examples=300
    )


def test_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(spark, [(1, "Go go go!\n#1 ok.\n#1 ok."), (2, None)])
    text_row, null_row = (
        docs_df.orderBy("doc_id").select(statistics(sanitize_text())).collect()
    )
    expected = [
        7,
        17 / 7,
        7 / 3,
        10 / 17,
        0.1,
        2 / 17,
        2 / 17,
        2 / 7,
        2 / 7,
        1 / 7,
        2 / 7,
        0,
        2 / 7,
    ]
    assert list(text_row[0]) == pytest.approx([*expected, 1 / 3, 1])
    assert set(null_row[0]) == {0.0}


def test_tree_rules_recover_conjunction():
    features = np.random.default_rng(1).uniform(size=(2000, 4))
    labels = ((features[:, 0] > 0.6) & (features[:, 2] <= 0.5)).astype(float)
    rules = rule_fitting.tree_rules(features, labels, trees=30, depth=2)
    assert (
        max(
            (rule_fitting.evaluate_rule(rule, features) == labels).mean()
            for rule in rules
        )
        > 0.99
    )


def test_lasso_converges_to_sparse_optimum():
    rng, penalty = np.random.default_rng(1), 0.01
    terms = rng.uniform(size=(3000, 40)) < 0.4
    labels = (
        rng.uniform(size=3000) < sigmoid(3.0 * terms[:, 5] - 2.0 * terms[:, 9])
    ).astype(float)
    intercept, weights = rule_fitting.lasso_logistic(terms, labels, penalty)
    residuals = sigmoid(intercept + terms @ weights) - labels
    gradient = residuals @ terms / len(labels)
    assert np.flatnonzero(weights).tolist() == [5, 9] and abs(residuals.mean()) < 1e-4
    assert gradient[[5, 9]] == pytest.approx([-penalty, penalty], abs=1e-4)
    assert np.abs(gradient).max() < penalty + 1e-4


def test_classifies_unseen_documents_with_few_rules(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            *((i, generate_document_text(i)) for i in range(400, 600)),
            (601, generate_text(1, 200_000)),
        ],
    )
    scored_rows = quality_rules.score(docs_df, model).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 4 > 0) for row in scored_rows]) > 0.98
    )
    assert 0 < len(model.rules) < 15 and " if " in str(model)


def test_spark_expression_matches_fitted_model_including_edge_cases(spark, model):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *((i, generate_document_text(i)) for i in range(24))],
        "score row",
    )
    scored_df = quality_rules.score(docs_df, model)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "row",
        "with.dot",
        "score",
        "predicted",
    ]
    rows = scored_df.select(
        "score", statistics(sanitize_text()).alias("measured")
    ).collect()
    features = np.array([[row.measured[name] for name in STATISTICS] for row in rows])
    terms = [
        weight * rule_fitting.evaluate_rule(rule, features)
        for rule, weight in model.rules
    ]
    assert [row.score for row in rows] == pytest.approx(
        sigmoid(model.intercept + sum(terms))
    )
    assert len(rows) == docs_df.count()

    filtered_df = quality_rules.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        scored_df.filter("predicted = 1").select("doc_id", "text"),
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(1, 1), (2, 1)], 0.75),
        ([(1, 1), (1, 0)], 1 / 3),
        ([(1, 1), (2, 0)], 0.5),
    ],
)
def test_score_falls_back_to_smoothed_base_rate_without_signal(spark, labels, expected):
    docs_df = make_documents_df(spark, [(1, "alike"), (2, "alike")])
    scored_df = quality_rules.score(
        docs_df, quality_rules.train(docs_df, make_quality_labels_df(spark, labels))
    )
    assert_rows_equal(scored_df.select("score"), [(expected,)] * 2)


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        quality_rules.score(
            empty_df, quality_rules.train(empty_df, make_quality_labels_df(spark, []))
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, year):
    labels_df = spark.read.parquet(f"{year}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, year).filter("held_out").join(labels_df, "doc_id")
    )
    assert held_out_df.agg(avg(expr("int(predicted = quality)"))).first()[0] >= 0.97
