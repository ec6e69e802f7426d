"""Reading the corpus tables and drawing bounded training samples from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def remainder(doc_id: str, of: int) -> Column:
    """crc32 of the id written as text, modulo ``of``: a fixed split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, where: Column | None = None
) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``max_rows`` labelled documents.

    The documents with the lowest hashes of their ids are taken, so every run
    takes the same.  A document labelled twice has its lower label.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).dropna()
    known = (known if where is None else known.where(where)).groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows rows
