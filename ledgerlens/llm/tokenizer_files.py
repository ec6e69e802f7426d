"""Tokenizer files, sent to the tasks and opened once per Python worker."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> tuple[Broadcast, str]:
    """The file's bytes (a few megabytes at most) for the tasks, and their digest."""
    data = Path(path).read_bytes()
    return spark.sparkContext.broadcast(data), hashlib.sha256(data).hexdigest()


@lru_cache(2)
def open_sentencepiece(data: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=data)


@lru_cache(2)
def open_tokenizer(data: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(data)


def encoder(path: str, data: bytes) -> Callable[[list[str]], Sequence[Sequence[int]]]:
    """The encode function of the library that ``path``'s suffix stands for."""
    if path.endswith(".model"):
        model = open_sentencepiece(data)
        return lambda texts: model.encode(texts, num_threads=1)
    tokenizer = open_tokenizer(data)
    return lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
