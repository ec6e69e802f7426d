"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: NULL, empty, blank, without letters, one endless word, very long, other scripts, ties and control characters.
ODD = [
    None, "", " \n\t\r\x0b\x0c ", "12 %% !!", "x" * 30_000, "so on and on " * 5_000, "日本語 текст émigré",
    "same text twice", "same text twice", "a\x00b \x1c c d e", "one\n\none\none  \n", "# * $ % & | < >",
]


def prose(rng: random.Random, n_words: int, syllables: str = "ba ko ri tu ne sa mi lo") -> str:
    parts = syllables.split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w + ("." if rng.random() < 0.1 else "") for w in words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Texts with ids from 0, and columns named as the operators name theirs."""
    rows = [(i, t, "extra", 1, 1.0, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, digest string, n_words int, score double, kept boolean"
    ).repartition(3)
