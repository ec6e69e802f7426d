"""Language identification by cross-parsing.

A text is cut into phrases, each the longest that occurs in a sample of a
language, one phrase after another.  In its own language a text needs few, long
phrases.  A suffix automaton of each sample follows a phrase byte by byte, and
all texts of a batch are followed together by array look-ups.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, remainder
from .words import LOWER, text_blocks

#: Lower case; ASCII characters other than letters become blanks.
LETTERS = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)
#: Texts are followed in pieces of so many bytes; a phrase ends at a piece's end.
PIECE = 256


def automaton(sample: bytes, symbol: np.ndarray, n_symbols: int) -> np.ndarray:
    """The suffix automaton of ``sample``: the next state by state and symbol.

    State 0 is the start, and no step leads to it, so 0 also means that the
    phrase doesn't occur in the sample.
    """
    step: list[list[int]] = [[0] * n_symbols]
    link, length, last = [-1], [0], 0
    for c in symbol[np.frombuffer(sample, np.uint8)].tolist():
        new, p = len(step), last
        step.append([0] * n_symbols)
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and not step[p][c]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] > length[p] + 1:  # q also ends longer phrases: split off the shorter ones
                copy = len(step)
                step.append(step[q][:])
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p][c] == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        last = new
    return np.array(step, np.int32)


@lru_cache(2)
def automata(samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbol of each byte, the automata of all samples in one table, and where each starts."""
    known = sorted(set(b"".join(samples)))
    symbol = np.zeros(256, np.int64)  # symbol 0: in no sample
    symbol[known] = np.arange(1, len(known) + 1)
    tables = [automaton(s, symbol, len(known) + 1) for s in samples]
    starts = np.cumsum([0, *map(len, tables[:-1])])
    return symbol, np.concatenate(tables), starts


def count_phrases(texts: pa.Array, samples: tuple[bytes, ...]) -> np.ndarray:
    """The phrases that each text needs in each language: one row per text."""
    symbol, table, starts = automata(samples)
    out = np.zeros((len(texts), len(samples)))
    for first, data, offsets in text_blocks(texts):
        data = symbol[LETTERS[data]]
        n_pieces = -(-np.diff(offsets) // PIECE)
        text = np.repeat(np.arange(len(n_pieces)), n_pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        begins = offsets[text] + PIECE * number
        size = np.minimum(PIECE, offsets[text + 1] - begins)
        order = np.argsort(-size, kind="stable")
        text, begins, size = text[order], begins[order], size[order]
        live = np.searchsorted(-size, -np.arange(PIECE), "left")  # pieces longer than 0, 1, ...
        for k, start in enumerate(starts):
            state = np.zeros(len(text), np.int64)
            phrases = np.ones(len(text), np.int64)
            root = table[start]
            for at in range(int(size[0]) if len(size) else 0):
                n = live[at]
                seen = data[begins[:n] + at]
                after = table[start + state[:n], seen]
                ended = after == 0
                phrases[:n] += ended
                state[:n] = np.where(ended, root[seen], after)
            out[first : first + len(n_pieces), k] = np.bincount(text, phrases, len(n_pieces))
    return out


def language_samples(docs: DataFrame, n_texts: int = 40, n_chars: int = 600) -> dict[str, bytes]:
    """For each ``lang`` of ``docs``, excerpts of its documents, at most ``n_chars`` long each.

    A sample has up to ``n_texts * n_chars`` bytes, from as many texts as that
    takes, however short they are; a language with less text has a shorter one.
    Texts are taken in the order of a hash.  The zeros at its end halve the
    texts again and again, so a sum per number of zeros tells which to fetch.
    """
    size = n_texts * n_chars
    excerpt = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{n_chars - 1}}}", 0)
    order = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1)
    zeros = F.bit_count(order.bitwiseXOR(order - 1)) - 1
    known = docs.where("lang is not null").select("lang", excerpt.alias("text"), order.alias("order"), zeros.alias("zeros"))
    known = known.where("text != ''")
    lengths = known.select("lang", "order", "zeros", (F.octet_length("text") + 1).alias("n")).distinct()
    total: dict[str, int] = defaultdict(int)
    least: dict[str, int] = {}
    for row in sorted(lengths.groupBy("lang", "zeros").agg(F.sum("n").alias("n")).collect(), key=lambda r: -r.zeros):
        if total[row.lang] <= size:
            least[row.lang] = row.zeros
        total[row.lang] += row.n
    if not least:
        return {}
    chosen = docs.sparkSession.createDataFrame(list(least.items()), "lang string, least int")
    rows = known.join(F.broadcast(chosen), "lang").where("zeros >= least").select("lang", "order", "text").distinct().collect()
    found: dict[str, list[str]] = defaultdict(list)
    for row in sorted(rows):
        found[row.lang].append(row.text)
    return {k: LETTERS[np.frombuffer(" ".join(v).encode(), np.uint8)].tobytes()[:size] for k, v in sorted(found.items())}


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    A phrase costs the bits that point into the sample, at least those of a
    byte, so that short samples, whose phrases are shorter, compare with long
    ones.  The language with the lowest cost wins; on a tie, the first by name.
    ``score`` (0 to 1) is the winner's share of probability at those costs.
    NULL texts and texts without a letter, and all texts if there are no
    samples, are ``und`` with score 0.
    """
    names, parts = list(samples), tuple(samples.values())
    phrase_cost = np.log([max(256, len(x)) for x in parts])

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        costs = count_phrases(texts, parts) * phrase_cost
        best = costs.argmin(axis=1)
        score = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(names, object)[best], pa.string()), pa.array(score)], names=["lang_pred", "score"]
        )

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = predicted(F.col("text")) if names else F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select("doc_id", readable.alias("readable"), found.alias("p"))
    return rows.select(
        "doc_id",
        F.when(F.col("readable"), F.col("p.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("readable"), F.col("p.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned without a held-out quarter of them."""
    docs = read(spark, source_dir, "documents")
    samples = language_samples(docs.where(remainder("doc_id", 4) != 2))
    found = identify(docs, samples)
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
