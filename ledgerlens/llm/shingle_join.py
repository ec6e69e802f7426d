"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two sets that are similar enough share one of the first few shingles in any
common order.  The order here puts rare shingles first, so those of passages
that many documents quote hardly ever count.  Where a document has too few rare
ones, its prefix is extended and runs of three neighbouring frequent shingles
are indexed instead of single ones.  Texts put together from the same few
passages then seldom meet, as their shingles mix differently.

Documents that meet under a key are first compared with one of them only.  What
that connects needs no further comparison, so a large group of copies costs as
many comparisons as it has members; after that, only documents that are still
apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.components import connected_components
from ledgerlens.session import store

from .tables import read
from .words import LOWER, find_words, hash_windows, hash_words, mix, text_blocks

WIDTH = 5
#: Documents are linked if 100 * shared shingles >= PERCENT * all shingles of both.
PERCENT = 80
#: Similar sets lack at most one in so many of their shingles in each other: (1 + 0.8) / (1 - 0.8).
LACK = (100 + PERCENT) // (100 - PERCENT)
#: A shingle is frequent if more documents than this have it.
FREQUENT = 32
#: Only shingles with hashes below this, two fifths of all, are counted; the others pass for frequent.
#: A set that is mostly rare still has enough rare ones among the counted to be found by.
COUNTED = np.uint64(2 * (1 << 64) // 5)
#: Tables that mark shingles or documents have at most 2 to this power bits (128 MB).
MAX_BITS = 30
#: Documents whose sets a task holds at a time.
SETS_TOGETHER = 1000
#: Numbers in the sketch of a set, of 64 bits each.
SKETCH = 16


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct 5-word shingles as sorted hashes.

    Shorter texts are one shingle; texts without words have none.
    """
    for _, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, text = find_words(data, offsets)
        hashes = hash_words(data, starts, ends)
        windows = hash_windows(hashes, WIDTH)
        edges = np.searchsorted(text, np.arange(len(offsets)))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            yield np.unique(windows[a : b - WIDTH + 1] if b - a >= WIDTH else hash_windows(hashes[a:b], max(1, b - a)))


def set_digest(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set, which all copies share."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def n_single(n: int) -> int:
    """How many of ``n`` ordered shingles must be looked at to meet every similar set."""
    return n - -(-PERCENT * n // 100) + 1


def parity_sketch(shingles: np.ndarray) -> list[int]:
    """For each of 1024 classes of shingles, whether the set has an odd number of them.

    Every class in which two sets differ holds a shingle that only one of them
    has, so differing bits are never more than such shingles.
    """
    odd = np.bincount((shingles >> np.uint64(40)).astype(int) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def is_marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values & np.uint64(64 * len(marks) - 1)
    return (marks[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def mark_table(values: DataFrame) -> np.ndarray:
    """A bit for each value of the only column, by its last bits.

    The table has room for 16 times as many marks, within ``MAX_BITS``, so it
    can be sent to every task.  Values that share their last bits with a marked
    one count as marked too; all uses allow that.
    """
    values = store(values)
    bits = min(MAX_BITS, max(16, (16 * values.count()).bit_length()))
    at = F.col(values.columns[0]).bitwiseAND((1 << bits) - 1)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    found = values.groupBy((at / 64).cast("int").alias("part")).agg(F.bit_or(one).alias("bits")).toPandas()
    marks = np.zeros(1 << (bits - 6), np.uint64)
    marks[found["part"].to_numpy(int)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def index_keys(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """The keys under which a set is indexed, and how many of them are single shingles.

    Any two similar sets share a key.  With rare shingles first, the first one that
    they share is among the first ``n_single`` of both.  If it is frequent, so
    are all that they share.  At most a fifth of a set is missing from the other;
    however those lie, three shared shingles are neighbours in both sets within
    the first three fifths and three more.  Only sets of five and four may have
    two such neighbours and no third.
    """
    common = is_marked(frequent, shingles) | (shingles >= COUNTED)
    rare, common, n = shingles[~common], shingles[common], len(shingles)
    if len(rare) >= n_single(n):
        return rare[: n_single(n)], n_single(n)
    runs = [hash_windows(common[: max(0, 3 * n // 5 + 3 - len(rare))], 3)]
    if n <= 5:
        runs.append(hash_windows(common, 2))
    return np.concatenate([rare, *runs]), len(rare)


def _scan(docs: DataFrame, rows: Callable, schema: str) -> DataFrame:
    """Run ``rows`` on (doc_id, shingle set) of every document of a partition."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: set[int] = set()  # digests of the sets that this task has met
        for batch in batches:
            for first in range(0, batch.num_rows, SETS_TOGETHER):
                part = batch.slice(first, SETS_TOGETHER)
                yield rows(part["doc_id"], shingle_sets(part["text"]), state)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)))


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Mark the shingles that many documents have; copies within a task count once."""

    def counted(_, sets, seen):
        parts = [np.zeros(0, np.uint64)]
        for s in sets:
            if len(s) and (digest := set_digest(s)) not in seen:
                seen.add(digest)
                parts.append(s[: np.searchsorted(s, COUNTED)].copy())  # a view would keep the whole set
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64))], ["shingle"])

    counts = _scan(docs, counted, "shingle long").groupBy("shingle").count()
    return mark_table(counts.where(F.col("count") > FREQUENT).select("shingle"))


def index_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, its index ``keys``, how many are ``single``, and its ``sketch``.

    Of copies within a task only one has keys and a sketch.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def indexed(doc_ids, sets, seen):
        n, digests, keys, single, sketches = [], [], [], [], []
        for s in sets:
            digest = set_digest(s)
            own = (np.zeros(0, np.uint64), 0) if digest in seen else index_keys(s, frequent.value)
            sketch = None if digest in seen else parity_sketch(s)
            seen.add(digest)
            for column, value in zip((n, digests, keys, single, sketches), (len(s), digest, *own, sketch), strict=True):
                column.append(value)
        columns = [doc_ids, *(pa.array(c, pa.int64()) for c in (n, digests, single))]
        columns += [_lists(keys), pa.array(sketches, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "single", "keys", "sketch"])

    schema = "doc_id long, n_shingles long, digest long, single long, keys array<long>, sketch array<long>"
    return _scan(docs, indexed, schema)


def sets_of(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents in ``doc_ids``, and of a few more."""
    wanted = docs.sparkSession.sparkContext.broadcast(mark_table(doc_ids))

    def chosen(doc_ids, sets, seen):
        keep = is_marked(wanted.value, np.array(doc_ids.fill_null(0)).view(np.uint64))
        found = [s for s, kept in zip(sets, keep.tolist(), strict=True) if kept]
        return pa.RecordBatch.from_arrays([doc_ids.filter(pa.array(keep)), _lists(found)], ["doc_id", "shingles"])

    return _scan(docs, chosen, "doc_id long, shingles array<long>")


def may_be_similar(n_a: Column, room_a: Column, n_b: Column, room_b: Column) -> Column:
    """Whether two sets that meet under their first shared key allow a link.

    Similar sets are of similar size, and at most one in ``LACK`` of their
    shingles is missing from the other.  ``room`` is the size ``n`` less
    ``LACK`` times the shingles before the key, none of which is shared.
    """
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & (room_a + room_b >= 0)


def meetings(documents: DataFrame) -> DataFrame:
    """``key``, ``digest``, ``n`` and ``room`` of sets that meet others under a key.

    ``first``, ``first_n`` and ``first_room`` are the set of each key with the
    most room, which is the likeliest to be similar to others; they are
    compared with it first.  Sets without a possible partner under a key are
    left out.
    """
    keys = documents.select("digest", F.col("n_shingles").alias("n"), "single", F.posexplode("keys").alias("at", "key"))
    # Size and place in one number: this is the largest shuffle of the job.
    keys = keys.select("key", "digest", (F.col("n") * (1 << 31) + F.least("at", "single")).alias("size"))
    together = Window.partitionBy("key")
    both = keys.withColumn("low", F.min("digest").over(together)).withColumn("high", F.max("digest").over(together))
    met = both.where("low < high").groupBy("key", "digest").agg(F.min("size").alias("size"))
    n = F.shiftright("size", 31)
    met = met.select("key", "digest", n.alias("n"), (n - LACK * (F.col("size") % (1 << 31))).alias("room"))
    by_size = together.orderBy("n", "digest")
    near = met.select("*", F.lag("n").over(by_size).alias("less"), F.lead("n").over(by_size).alias("more"))
    near = near.where((PERCENT * F.col("n") <= 100 * F.col("less")) | (PERCENT * F.col("more") <= 100 * F.col("n")))
    most = near.withColumn("most", F.max(F.struct("room", "digest", "n")).over(together))
    return most.where(F.col("room") + F.col("most.room") >= 0).select(
        "key", "digest", "n", "room", *(F.col(f"most.{c}").alias(name) for c, name in FIRST.items())
    )


FIRST = {"digest": "first", "n": "first_n", "room": "first_room"}


def differ_little(a: str, b: str) -> Column:
    """Whether the sketches in the columns of both sides allow a link."""
    n_unlike = sum((F.bit_count(F.col(f"{a}_{k}").bitwiseXOR(F.col(f"{b}_{k}"))) for k in range(SKETCH)), F.lit(0))
    return LACK * n_unlike <= F.col(f"{a}_n") + F.col(f"{b}_n")


def similar(docs: DataFrame, copies: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``a``, ``b`` pairs of digests whose sets are similar enough.

    ``copies`` names a document for each digest, whose text is read again.
    """
    named = lambda side: copies.select(F.col("digest").alias(side), F.col("doc_id").alias(f"doc_{side}"))
    pairs = store(pairs.join(named("a"), "a").join(named("b"), "b"))
    wanted = pairs.select(F.col("doc_a").alias("doc_id")).union(pairs.select("doc_b")).distinct()
    sets = sets_of(docs, wanted)
    with_b = pairs.join(sets, F.col("doc_b") == F.col("doc_id")).select("a", "b", "doc_a", F.col("shingles").alias("set_b"))
    both = with_b.join(sets, F.col("doc_a") == F.col("doc_id"))
    n_a, n_b, shared = F.size("shingles"), F.size("set_b"), F.size(F.array_intersect("shingles", "set_b"))
    return both.where(100 * shared >= PERCENT * (n_a + n_b - shared)).select("a", "b")


def mark_outsiders(placed: DataFrame) -> DataFrame:
    """The rows under keys where groups meet, and whether each is ``outside`` the largest group of its key.

    Any two rows of different groups include an outsider, so only outsiders
    have to be joined with all rows: a large group isn't paired with itself.
    """
    sizes = placed.groupBy("key", "group").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "group")).alias("largest"), F.count("*").alias("n_groups"))
    largest = largest.where("n_groups > 1").select("key", F.col("largest.group").alias("main"))
    return placed.join(largest, "key").withColumn("outside", F.expr("group != main")).drop("main")


def pairs_across(apart: DataFrame, columns: Callable[[str], list[Column]]) -> DataFrame:
    """All pairs ``a``, ``b`` that share a key but no group, each once a key; ``columns`` names those of either side."""
    side = lambda rows, x: rows.select("key", *columns(x), *(F.col(c).alias(f"{x}_{c}") for c in ("room", "group", "outside")))
    pairs = side(apart.where("outside"), "a").join(side(apart, "b"), "key")
    return pairs.where("a_group != b_group and (a < b or not b_outside)")


def cluster(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their sets of 5-word shingles have a Jaccard
    similarity of at least 0.8; ``component_id`` is the smallest id that links
    lead to, the document's own included.  Case of ASCII letters and kind of
    white space don't matter.  NULL texts and texts without words have no
    shingles and no links.  Repeated rows are copies of each other, and other
    columns are ignored.
    """
    documents = store(index_documents(docs))
    copies = documents.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    met = store(meetings(documents))
    sketches = documents.where("sketch is not null").dropDuplicates(["digest"]).join(met.select("digest").distinct(), "digest")
    sketches = store(sketches.select("digest", "n_shingles", "sketch"))

    def sketched(name: str) -> list[Column]:
        parts = [F.col("sketch")[k].alias(f"{name}_{k}") for k in range(SKETCH)]
        return [F.col("digest").alias(name), F.col("n_shingles").alias(f"{name}_n"), *parts]

    possible = may_be_similar(*(F.col(c) for c in ("n", "room", "first_n", "first_room")))
    tried = met.where((F.col("digest") != F.col("first")) & possible)
    tried = tried.select(F.col("digest").alias("a"), F.col("first").alias("b")).distinct()
    tried = tried.join(sketches.select(sketched("a")), "a").join(sketches.select(sketched("b")), "b")
    links = store(similar(docs, copies, tried.where(differ_little("a", "b")).select("a", "b")))

    groups = connected_components(links).withColumnsRenamed({"node": "digest", "component": "group"})
    placed = met.join(groups, "digest", "left").select("key", "digest", "room", F.coalesce("group", "digest").alias("group"))
    rest = pairs_across(mark_outsiders(placed).join(sketches, "digest"), sketched).where(
        may_be_similar(*(F.col(c) for c in ("a_n", "a_room", "b_n", "b_room"))) & differ_little("a", "b")
    )
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.union(similar(docs, copies, rest))

    groups = connected_components(links).withColumnsRenamed({"node": "digest", "component": "group"})
    named = copies.join(groups, "digest", "left").select("digest", "doc_id", F.coalesce("group", "digest").alias("group"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = documents.select("doc_id", "n_shingles", "digest").join(
        named.join(least, "group").select("digest", "component_id"), "digest", "left"
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Of repeated rows, with the same id and text, one stays.  Documents without
    words stay, and so do different texts under one id.
    """
    found = cluster(docs)
    others = found.where("component_id != doc_id").select("doc_id")
    kept = docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
    repeated = store(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    same = kept.doc_id.eqNullSafe(repeated.doc_id)
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return cluster(read(spark, source_dir, "documents"))
