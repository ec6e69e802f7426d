"""Finding benchmark items in training documents.

The test items are indexed by word with BM25 weights, and every passage of every
document is a query against them.  An item's weights are shares of its own
score, so a passage that holds the whole item scores 1 and one threshold suits
all items.  As in block-max WAND, items are only scored where upper bounds allow
the threshold: words that together can't lift an item by much are set aside, and
for the others the largest weight within a block of items is added up first.
What scores high enough must then share word runs with both the item's question
and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import store

from .quality_rules import unused_name
from .tables import read
from .words import LOWER, find_words, hash_windows, hash_words, text_blocks

#: Lower case; ASCII characters other than letters and digits separate words.
PLAIN = np.where((np.arange(256) >= 128) | np.char.isalnum([chr(i) for i in range(256)]), LOWER, 32).astype(np.uint8)
LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
K1, B = 1.2, 0.75
MAX_BLOCKS = 64
ASIDE = 0.15  # what words set aside may add to any item's score
RUN = 3


def without_case(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts with Unicode's case folding, by which STRASSE is straße; other bytes stay."""
    if (data < 128).all():  # PLAIN does the same for ASCII
        return data, offsets
    whole, ends = data.tobytes(), offsets.tolist()
    texts = [whole[a:b].decode("utf-8", "surrogateescape").casefold() for a, b in pairwise(ends)]
    parts = [t.encode("utf-8", "surrogateescape") for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def plain_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    data = PLAIN[without_case(data, np.array([0, len(data)]))[0]]
    starts, ends, _ = find_words(data, np.array([0, len(data)]))
    return hash_words(data, starts, ends)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; of a single sentence, the second half."""
    sentences = re.findall(r"[^.!?\n]*[^.!?\s][^.!?\n]*[.!?\n]*", text)
    if len(sentences) > 1:
        return "".join(sentences[:-1]), sentences[-1]
    words = text.split()
    return " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])


def runs(hashes: np.ndarray) -> np.ndarray:
    """The distinct 3-word runs, or those of all words if there are fewer."""
    return np.unique(hash_windows(hashes, min(RUN, max(1, len(hashes)))))


@dataclass(frozen=True)
class ItemIndex:
    ids: np.ndarray
    longest: int  # words
    terms: list[np.ndarray]  # of each item: distinct words
    weights: list[np.ndarray]  # and their shares of the item's own score
    parts: list[tuple[np.ndarray, np.ndarray, int, int]]  # runs of question and answer, and the words of each
    leading: np.ndarray  # words that aren't set aside, sorted
    block: np.ndarray  # the block of each item
    block_max: np.ndarray  # largest weight of each leading word in each block of items
    held: tuple[np.ndarray, np.ndarray, np.ndarray]  # for each leading word: where its items start; items; weights
    maybe: np.ndarray  # whether any leading word's hash ends in these 16 bits


@dataclass(frozen=True)
class ItemStatistics:
    """What word weights and passages depend on, taken over all items."""

    n: int
    mean: float  # words
    longest: int
    holders: dict[int, int]  # how many items have each word


def build_index(items: list[tuple[int, str]], every: ItemStatistics) -> ItemIndex:
    """Index (id, text) items; those without a word can't be found and are left out."""
    known = [(i, h, text) for i, text in sorted(items) if len(h := plain_hashes(text))]
    counted = [np.unique(h, return_counts=True) for _, h, _ in known]
    vocabulary, df = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in counted)]), return_counts=True)
    holders = np.array([every.holders[t] for t in vocabulary.tolist()], float)
    idf = np.log(1 + (every.n - holders + 0.5) / (holders + 0.5))
    weights = []
    for (terms, n), (_, h, _) in zip(counted, known, strict=True):
        w = idf[np.searchsorted(vocabulary, terms)] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(h) / every.mean))
        weights.append(w / w.sum())
    block = np.arange(len(known)) // max(16, -(-len(known) // MAX_BLOCKS))
    item = np.repeat(np.arange(len(known)), [len(t) for t, _ in counted])
    term = np.searchsorted(vocabulary, np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in counted)]))
    weight = np.concatenate([np.zeros(0), *weights])
    block_max = np.zeros((len(vocabulary), block.max(initial=0) + 1), np.float32)
    np.maximum.at(block_max, (term, block[item]), weight)
    order = np.argsort(term, kind="stable")
    term, item, weight = term[order], item[order], weight[order]
    start = np.concatenate([[0], np.cumsum(df)])
    aside, room = np.zeros(len(vocabulary), bool), np.full(len(known), ASIDE)
    for t in np.argsort(-df, kind="stable"):  # the commonest first, as long as every item has room
        holders, shares = item[start[t] : start[t + 1]], weight[start[t] : start[t + 1]]
        if (shares <= room[holders]).all():
            aside[t] = True
            room[holders] -= shares
    leading = vocabulary[~aside]
    maybe = np.zeros(1 << 16, bool)
    maybe[leading & np.uint64(0xFFFF)] = True
    stays = ~np.repeat(aside, df)
    held = np.concatenate([[0], np.cumsum(df[~aside])]), item[stays], weight[stays]
    parts = []
    for _, _, text in known:
        question, answer = map(plain_hashes, question_and_answer(text))
        parts.append((runs(question), runs(answer), len(question), len(answer)))
    return ItemIndex(
        np.array([i for i, _, _ in known], np.int64), every.longest,
        [t for t, _ in counted], weights, parts, leading, block, block_max[~aside], held, maybe,
    )


def overlap(part: np.ndarray, n_words: int, passage: np.ndarray) -> float:
    """The share of a part's runs that the passage has; a part without words is no hindrance."""
    return float(np.isin(part, hash_windows(passage, min(RUN, n_words))).mean()) if n_words else 1.0


def _score(
    index: ItemIndex, passage: np.ndarray, term: np.ndarray, possible: np.ndarray, least: float
) -> list[tuple[int, int]]:
    """The (passage, item) pairs whose leading words add up to ``least``, in blocks where that is possible."""
    starts, items, weights = index.held
    n = starts[term + 1] - starts[term]
    at = np.repeat(starts[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
    passage, item, weight = np.repeat(passage, n), items[at], weights[at]
    stays = possible[passage, index.block[item]]
    pair, which = np.unique(passage[stays] * len(index.ids) + item[stays], return_inverse=True)
    pair = pair[np.bincount(which, weight[stays], len(pair)) >= least]
    return list(zip(*(x.tolist() for x in np.divmod(pair, len(index.ids))), strict=True))


def find_items(texts: pa.Array, index: ItemIndex, threshold: float, min_overlap: float) -> list[list[dict]]:
    """For each text, the items that one of its passages holds.

    Passages are twice as long as the longest item and start every half, so
    each occurrence of an item lies whole in one of them.
    """
    found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
    half, least = index.longest, threshold - ASIDE - 1e-4
    for first, data, offsets in text_blocks(texts) if len(index.ids) else ():
        data, offsets = without_case(data, offsets)
        data = PLAIN[data]
        starts, ends, text = find_words(data, offsets)
        hashes = hash_words(data, starts, ends)
        n_words = np.bincount(text, minlength=len(offsets) - 1)
        begin = np.cumsum(n_words) - n_words  # each text's first word
        n_halves = -(-n_words // half)
        halves = np.cumsum(n_halves) - n_halves
        hit = np.flatnonzero(index.maybe[hashes & np.uint64(0xFFFF)])
        term = np.minimum(np.searchsorted(index.leading, hashes[hit]), len(index.leading) - 1)
        same = index.leading[term] == hashes[hit]
        hit, term = hit[same], term[same]
        if not len(hit):
            continue
        nth = (hit - begin[text[hit]]) // half
        passage = halves[text[hit]] + nth  # a passage has the number of its first half
        earlier = nth > 0  # and the half before it also starts a passage that holds the word
        key = np.unique(np.concatenate([passage, passage[earlier] - 1]) * len(index.leading) + np.concatenate([term, term[earlier]]))
        passage, term = np.divmod(key, len(index.leading))
        edge = np.flatnonzero(np.diff(passage, prepend=-1))
        possible = np.add.reduceat(index.block_max[term], edge, axis=0) >= least
        row = np.repeat(np.arange(len(edge)), np.diff(edge, append=len(passage)))
        stays = possible.any(axis=1)[row]
        for number, k in _score(index, row[stays], term[stays], possible, least):
            number = passage[edge[number]]
            at = int(np.searchsorted(halves, number, "right")) - 1
            low = begin[at] + (number - halves[at]) * half
            words = hashes[low : min(low + 2 * half, begin[at] + n_words[at])]
            score = float(index.weights[k][np.isin(index.terms[k], words)].sum())
            if score < threshold:
                continue
            question, answer, n_question, n_answer = index.parts[k]
            shares = overlap(question, n_question, words), overlap(answer, n_answer, words)
            if min(shares) >= min_overlap and score > found[first + at].get(k, {"score": 0})["score"]:
                names = ("item_id", "score", "question_overlap", "answer_overlap")
                found[first + at][k] = dict(zip(names, (int(index.ids[k]), score, *shares), strict=True))
    return [list(x.values()) for x in found]


def leaks_column(text: Column, index: ItemIndex, threshold: float = 0.6, min_overlap: float = 0.6) -> Column:
    """The items found in a text, as an array; NULL and empty texts have none."""

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        kinds = [("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]
        return pa.array(find_items(texts, index, threshold, min_overlap), pa.list_(pa.struct(kinds)))

    return leaks(text)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _item_words(texts: pa.Array) -> pa.Array:
    return pa.array([plain_hashes(t).view(np.int64).tolist() for t in texts.to_pylist()], pa.list_(pa.int64()))


def item_indexes(items: DataFrame, max_items: int = 10_000) -> Iterator[ItemIndex]:
    """Indexes of all items, one after the other, each of about ``max_items``.

    That bounds what the driver and a task must hold.  Weights and passages are
    the same however many indexes there are.
    """
    known = items.select("item_id", "text").dropna().distinct().withColumn("words", _item_words("text"))
    known = store(known.where(F.size("words") > 0))
    size = F.size("words")
    n, mean, longest = known.agg(F.count("*"), F.avg(size), F.max(size)).first()
    n_parts = max(1, -(-n // max_items))
    known = known.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)).cast("int"))
    words = known.select("part", F.explode(F.array_distinct("words")).alias("word"))
    holders = words.groupBy("word").count()
    for part in range(n_parts):
        own = holders if n_parts == 1 else holders.join(words.where(F.col("part") == part).select("word").distinct(), "word")
        counts = {word % (1 << 64): count for word, count in own.collect()}
        rows = known.where(F.col("part") == part).select("item_id", "text").collect()
        yield build_index([tuple(r) for r in rows], ItemStatistics(n, mean or 1, longest or 1, counts))


def find_leaks(docs: DataFrame, items: DataFrame, max_items: int = 10_000) -> DataFrame:
    """A row for each document and test item it holds, with score and overlaps.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Case and punctuation don't matter.
    NULL texts hold nothing, items without an id or a word aren't looked for,
    and repeated documents are each reported.  Documents are read once for
    every ``max_items`` items.
    """
    parts = [
        store(docs.select("doc_id", F.explode(leaks_column(F.col("text"), index)).alias("leak")).select("doc_id", "leak.*"))
        for index in item_indexes(items, max_items)
    ]
    return reduce(DataFrame.unionByName, parts)


def drop_leaks(docs: DataFrame, items: DataFrame, max_items: int = 10_000) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with their columns."""
    for number, index in enumerate(item_indexes(items, max_items)):
        docs = docs if number == 0 else store(docs)
        mark = unused_name(docs)
        docs = docs.withColumn(mark, leaks_column(F.col("text"), index)).where(F.size(mark) == 0).drop(mark)
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
