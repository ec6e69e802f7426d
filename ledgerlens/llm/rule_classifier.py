"""Quality classifier: a sparse set of readable rules with weights.

Paths of small boosted trees become rules such as "few symbols and long
lines".  A logistic regression with an L1 penalty gives most of them the
weight zero; what is left is one Spark expression over text statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .quality_rules import sampled_features, unused_name
from .statistics import FEATURES, feature_columns, text_statistics
from .tables import labelled_sample, read, remainder
from .trees import fit_trees

Rule = tuple[tuple[int, bool, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """``intercept`` plus the weight of each rule that holds gives the log-odds of label 1."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self, statistics: Column) -> Column:
        """The probability of label 1, as an expression on a struct of statistics."""
        features = list(feature_columns(statistics).values())
        holds = lambda rule: reduce(and_, (features[f] <= t if below else features[f] > t for f, below, t in rule))
        terms = [F.when(holds(rule), F.lit(weight)).otherwise(0.0) for weight, rule in self.rules]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        names = list(FEATURES)
        return [
            f"{weight:+.2f} if " + " and ".join(f"{names[f]} {'<=' if below else '>'} {t:.4g}" for f, below, t in rule)
            for weight, rule in self.rules
        ]


def fit_lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 500) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty.

    Accelerated proximal gradient steps; the intercept isn't penalised.
    """
    x = np.column_stack([np.ones(len(x)), x])
    size = 4 / max(np.linalg.norm(x, 2) ** 2 / len(x), 1e-9)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        step = ahead - size * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - y)) / len(y)
        shrunk = np.sign(step) * np.maximum(np.abs(step) - size * penalty, 0)
        shrunk[0] = step[0]
        w, ahead = shrunk, shrunk + k / (k + 3) * (shrunk - w)
    return float(w[0]), w[1:]


def fit_rules(sample: DataFrame, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from a bounded sample with ``text`` and ``label`` (0 or 1).

    With one label only, or no rows, there are no rules and the score is that
    label's rate.
    """
    x, y = sampled_features(sample)
    trees = fit_trees(x, y, n_trees=12, depth=2)
    rules = list(dict.fromkeys(trees.paths()))
    if not rules:
        return RuleEnsemble(trees.base, ())
    holds = np.column_stack(
        [np.all([x[:, f] <= t if below else x[:, f] > t for f, below, t in rule], axis=0) for rule in rules]
    )
    intercept, weights = fit_lasso(holds.astype(float), y, penalty)
    return RuleEnsemble(intercept, tuple((float(w), r) for w, r in zip(weights, rules, strict=True) if abs(w) > 1e-6))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> RuleEnsemble:
    """Learn quality from at most ``max_rows`` labelled documents outside the held-out third."""
    return fit_rules(labelled_sample(docs, labels, "quality", max_rows, remainder("doc_id", 3) != 1))


def classify(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    NULL and empty texts have zero statistics and are scored by them.
    Repeated rows each get the same score; other columns are ignored.
    """
    rows = docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
    return rows.select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), model.score(F.col("s")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_predicted(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns."""
    mark = unused_name(docs)
    marked = docs.withColumn(mark, text_statistics(F.col("text")))
    return marked.where(model.score(F.col(mark)) >= threshold).drop(mark)


def quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read(spark, source_dir, "documents")
    return classify(docs, fit_quality_rules(docs, read(spark, source_dir, "labels")))
