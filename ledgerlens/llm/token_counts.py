"""Token counts of documents, kept in a cache by content and tokenizer.

Counting is costly and corpora overlap from one version to the next, so counts
are stored under a digest of the text and one of the tokenizer file.  Only
texts that the cache lacks are encoded, each once however often it occurs.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root, store
from ledgerlens.sources.tables import read_or_empty

from .tables import read
from .tokenizer_files import encoder, share_file, tokenizer_path

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
SLICE = 64


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``tokenizer`` is a ``.model`` file of sentencepiece or a ``.json`` file of
    tokenizers; no begin, end or other special tokens are added.  ``cache`` is
    a folder on shared storage that need not exist yet; new counts are appended
    to it.  NULL texts count as empty.  Repeated rows each get their count, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    data, version = share_file(spark, tokenizer)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        encode, counts = encoder(tokenizer, data.value), []
        for i in range(0, len(texts), SLICE):
            some = texts[i : i + SLICE].to_pylist()
            once = list(dict.fromkeys(some))  # repeated rows come together
            n = dict(zip(once, map(len, encode(once)), strict=True))
            counts += [n[text] for text in some]
        return pa.array(counts, pa.int64())

    def stored() -> DataFrame:
        found = read_or_empty(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer") == version)
        return found.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have added one text

    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    known = docs.select("doc_id", content, F.octet_length(text).cast("long").alias("n_bytes"))
    misses = known.join(stored(), "content", "left_anti").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    # One document stands for each missing text.  Joined by id, texts spread evenly even if a third are copies.
    texts = docs.select("doc_id", text.alias("text"), content).alias("d")
    chosen = misses.alias("m").hint("shuffle_hash")
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.content") == F.col("m.content"))
    counted = texts.join(chosen, same, "left_semi").select("content", n_tokens("text").alias("n_tokens"))
    counted = counted.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    # Read back as a table, so that the copies of one text can be spread over tasks.
    return known.join(store(stored()), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, starting from an empty cache."""
    cache = f"{checkpoint_root(spark)}/token-counts-{uuid.uuid4().hex}"
    return count_tokens(read(spark, source_dir, "documents"), tokenizer_path("piece_bpe_32k.model", tokenizer_dir), cache)
