"""A quality classifier built from a few interpretable rules over text statistics.

The rules are fitted on a bounded sample of labelled documents (see ``rule_fitting``) and compiled
into one Spark column expression. Scoring a corpus is then a single scan without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, struct, xxhash64

from tillworks.llm import saved
from tillworks.llm.inputs import hash_sample, sanitize_text
from tillworks.llm.rule_fitting import (
    Condition,
    Rule,
    evaluate_rule,
    lasso_logistic,
    tree_rules,
    with_jitter,
)
from tillworks.llm.text_statistics import STATISTICS, statistics
from tillworks.scratch import temporarily

_MODEL_KIND = "rule ensemble"


def _rule_to_sql(rule: Rule, prefix: str = "") -> str:
    return " AND ".join(
        f"{prefix}{STATISTICS[feature]} {'>' if above else '<='} {threshold!r}D"
        for feature, above, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {_rule_to_sql(rule)}" for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def probability(self, stats_col: str) -> Column:
        """Build a probability expression over the ``statistics`` struct in ``stats_col``."""
        terms = [
            f"IF({_rule_to_sql(rule, f'{stats_col}.')}, {weight!r}D, 0D)"
            for rule, weight in self.rules
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def save(spark: SparkSession, model: RuleEnsemble, path: str) -> None:
    """Save the model as JSON in a new directory for ``load``, referencing statistics by name."""
    rules = [
        {
            "weight": weight,
            "if": [[STATISTICS[feature], *comparison] for feature, *comparison in rule],
        }
        for rule, weight in model.rules
    ]
    saved.write(
        spark, path, _MODEL_KIND, {"intercept": model.intercept, "rules": rules}
    )


def load(spark: SparkSession, path: str) -> RuleEnsemble:
    """Load a model written by ``save``."""

    def parse_rule(conditions: list) -> Rule:
        return tuple(
            Condition(STATISTICS.index(name), *comparison)
            for name, *comparison in conditions
        )

    metadata = saved.read_metadata(spark, path, _MODEL_KIND)
    rules = tuple(
        (parse_rule(term["if"]), term["weight"]) for term in metadata["rules"]
    )
    return RuleEnsemble(metadata["intercept"], rules)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 3e-4,
) -> RuleEnsemble:
    """Train a rule ensemble on the ``text`` of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with a null id or any
    other label are ignored, and an id with conflicting labels counts as bad. A higher ``penalty``
    selects fewer rules. If either class is missing, the model has no rules and scores every text
    with the smoothed fraction of good examples, which is 0.5 for an empty training set.
    """
    valid_labels = labels.filter(col("quality").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.min(col("quality").cast("int")).alias("quality"))
    sample_hash = xxhash64("doc_id")
    with temporarily(
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    ) as matched_labels:
        sampled_labels = hash_sample(
            matched_labels, sample_hash, max_examples, matched_labels.count()
        )
        # The join can only return more rows than the sampled labels if doc ids are duplicated.
        examples = (
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                sample_hash.alias("draw"),
                "quality",
                statistics(sanitize_text()).alias("measured"),
            )
            .orderBy("draw", "measured")
            .limit(max_examples)
            .select("quality", "measured.*")
            .toArrow()
        )
    targets = examples["quality"].to_numpy().astype(float)
    if targets.all() or not targets.any():
        return RuleEnsemble(math.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))

    features = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
    features, targets = with_jitter(features, targets)
    rules = tree_rules(features, targets, trees, depth)
    terms = (
        np.array([evaluate_rule(rule, features) for rule in rules], bool)
        .reshape(-1, len(targets))
        .T
    )
    intercept, weights = lasso_logistic(terms, targets, penalty)
    selected_rules = [
        (rule, weight)
        for rule, weight in zip(rules, weights.tolist())
        if abs(weight) > 1e-6
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(selected_rules, key=lambda term: -abs(term[1])))
    )


def score(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add a quality ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    The full ``text`` is the only input. Null text is scored as an empty string, whose statistics
    are all 0. All rows, including duplicates, and all columns are preserved, except that existing
    ``score`` and ``predicted`` columns are replaced. Empty input returns an empty DataFrame.
    """
    scored = _score_documents(documents.drop("score", "predicted"), model)
    return scored.select(
        "row.*", "score", (col("score") >= threshold).cast("int").alias("predicted")
    )


def filter_by_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return (
        _score_documents(documents, model)
        .filter(col("score") >= threshold)
        .select("row.*")
    )


def _score_documents(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    stats_df = documents.select(
        struct("*").alias("row"), statistics(sanitize_text()).alias("text")
    )
    return stats_df.select("row", model.probability("text").alias("score"))
