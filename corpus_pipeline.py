"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
in between: a stage that fails or is changed can be run again alone, and no
plan grows longer than its stage.  All but the last return documents with their
columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, piece_codec, quality_rules, rule_classifier, shingle_join
from ledgerlens.llm.tables import read
from ledgerlens.llm.tokenizer_files import tokenizer_path
from ledgerlens.session import checkpoint_root


def pass_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop short, repetitive and junk texts, by rules learned from all labelled documents."""
    model = quality_rules.fit_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
    return quality_rules.keep_good(docs, model)


def pass_classifier(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that the rule ensemble scores as poor."""
    labels = read(spark, source_dir, "labels")
    model = rule_classifier.fit_quality_rules(read(spark, source_dir, "documents"), labels)
    return rule_classifier.keep_predicted(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, source_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return piece_codec.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_classifier),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; returns ids per kept document."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
