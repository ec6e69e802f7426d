"""Quality rules: which documents are worth keeping, from their statistics.

Fixed rules reject very short and very repetitive texts.  Of the others,
boosted trees decide that learned from labelled documents how junk looks; they
may only lower their verdict as symbols and repetition grow, so that no
training sample can teach them to reward spam.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .statistics import FEATURES, STATISTICS, feature_matrix, measure, text_statistics
from .tables import labelled_sample, read
from .trees import Trees, fit_trees

#: The probability of good quality may only fall as these grow.
FALLING = ("symbols_per_char", "repeated_lines", "repeated_words")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def sampled_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded sample, brought to the driver."""
    rows = sample.select("doc_id", "label", text_statistics(F.col("text")).alias("s")).select("doc_id", "label", "s.*")
    rows = rows.toPandas().sort_values(["doc_id", *STATISTICS])
    return feature_matrix({name: rows[name].to_numpy() for name in STATISTICS}), rows["label"].to_numpy(float)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Trees:
    """Learn from at most ``max_rows`` labelled documents (label 1: good)."""
    x, y = sampled_features(labelled_sample(docs, labels, "quality", max_rows))
    return fit_trees(x, y, np.array([-(name in FALLING) for name in FEATURES]))


def judge(text: Column, model: Trees) -> Column:
    """A struct of the text's statistics, ``quality`` (0 to 1), ``base_failed`` and ``kept``."""

    @F.arrow_udf("struct<" + "".join(f"{name}: long, " for name in STATISTICS) + "quality: double>")
    def measured(texts: pa.Array) -> pa.Array:
        found = measure(texts)
        found["quality"] = model.probability(feature_matrix(found)) if len(texts) else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(x) for x in found.values()], names=list(found))

    return measured(text)


def apply_quality_rules(docs: DataFrame, model: Trees, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, statistics, ``quality``, ``base_failed`` and ``kept`` of every row of ``docs``.

    A text fails at once with fewer than 50 words, or when more than half of
    its words lie in 3-word windows that it has twice.  NULL and empty texts
    have no words, so they fail.  Repeated rows each get their own result;
    other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", judge(F.col("text"), model).alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def keep_good(docs: DataFrame, model: Trees, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns."""
    mark = unused_name(docs)
    s = F.col(mark)
    passed = (
        (s["n_words"] >= MIN_WORDS)
        & (100 * s["n_repeat_words"] <= MAX_REPEATED_PERCENT * s["n_words"])
        & (s["quality"] >= threshold)
    )
    return docs.withColumn(mark, judge(F.col("text"), model)).where(passed).drop(mark)


def unused_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "_" * (1 + max(map(len, docs.columns), default=0))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    docs = read(spark, source_dir, "documents")
    return apply_quality_rules(docs, fit_quality(docs, read(spark, source_dir, "labels")))
