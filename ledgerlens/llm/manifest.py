"""A manifest of a dataset whose one root digest stands for every document in it.

The digests of a source's documents, in order of id, are the leaves of a tree:
every ``FANOUT`` neighbouring nodes are hashed into one, until one is left.  The
digests of all sources, in order of source, form a tree above.  Its root stands
for the whole dataset; a document is proven by the nodes beside its path.

Proofs are made by blocks of neighbouring leaves.  A block works out which nodes
all of its proofs need together and it can't derive from its own leaves, gets
each of those once, hashes the nodes in between itself and writes out the single
proofs.  A source of any size is many blocks, so no task gets a whole source.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import store

FANOUT = 16
BLOCK = FANOUT**3
HEX = 64  # characters of a digest
TOP = -1  # the number of the tree over the sources


def record_digest(*values: Column) -> Column:
    """Hex sha256 of a record: each value as its length in bytes, a colon and itself, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def with_position(df: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, the place of each row in ``order`` from 0, without one task seeing all rows."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = store(ordered.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    before, offsets = 0, []
    for part_id, n in sorted(placed.groupBy(part).count().collect()):  # one row per partition
        offsets.append((part_id, before - (part_id << 33)))
        before += n
    shift = df.sparkSession.createDataFrame(offsets, "_part long, _shift long")
    moved = placed.withColumn("_part", part).join(F.broadcast(shift), "_part")
    return moved.withColumn("position", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def levels_above(leaves: DataFrame, most: int) -> DataFrame:
    """All nodes over ``leaves``: ``tree``, ``level``, ``index``, ``digest`` and ``last``.

    ``leaves`` has the same columns but ``level``; ``last`` is the greatest index
    of the tree's level, and ``most`` the number of leaves of the largest tree.
    """
    level = leaves.select("tree", F.lit(0).alias("level"), "index", "digest", "last")
    nodes = level
    parent = lambda name: F.shiftright(name, FANOUT.bit_length() - 1).alias(name)
    while most > 1:
        children = F.array_sort(F.collect_list(F.struct("child", "digest")))  # at most FANOUT
        digest = F.sha2(F.array_join(children["digest"], ""), 256)
        below = level.where("last > 0").select(
            "tree", (F.col("level") + 1).alias("level"), F.col("index").alias("child"), "digest", parent("index"), parent("last")
        )
        grouped = below.groupBy("tree", "level", "index", "last").agg(digest.alias("digest"))
        level = store(grouped.select(*nodes.columns))
        nodes, most = nodes.unionByName(level), -(-most // FANOUT)
    return nodes


def _run(first: int, end: int, n: int) -> tuple[int, int]:
    """Where the groups of siblings begin and end that the nodes ``first:end`` of ``n`` lie in."""
    return first // FANOUT * FANOUT, min(-(-end // FANOUT) * FANOUT, n)


def missing_nodes(first: int, end: int, n: int) -> Iterator[tuple[int, int]]:
    """Level and index of all nodes that the proofs of leaves ``first:end`` need besides these leaves.

    ``n`` is the number of leaves of the tree.  What can be hashed from the
    leaves and other needed nodes isn't among them.
    """
    level = 0
    while n > 1:
        low, high = _run(first, end, n)
        yield from ((level, i) for i in (*range(low, first), *range(end, high)))
        first, end, n, level = low // FANOUT, -(-end // FANOUT), -(-n // FANOUT), level + 1


def expand(leaves: list[str], first: int, n: int, fetched: dict[tuple[int, int], str]) -> tuple[list[list[tuple[str, str]]], str]:
    """The proof of each of the neighbouring ``leaves``, and the root of their tree.

    ``fetched`` has the digests of ``missing_nodes``.  A proof holds, for each
    level, the joined digests of the siblings before and after the node.
    """
    starts, sides, nodes, level = [], [], leaves, 0
    begin = first
    while n > 1:
        end = begin + len(nodes)
        low, high = _run(begin, end, n)
        row = [fetched[level, i] for i in range(low, begin)] + nodes + [fetched[level, i] for i in range(end, high)]
        groups = ["".join(row[k : k + FANOUT]) for k in range(0, len(row), FANOUT)]
        cuts = [(groups[(i - low) // FANOUT], i % FANOUT * HEX) for i in range(begin, end)]
        starts.append(begin)
        sides.append([(group[:at], group[at + HEX :]) for group, at in cuts])
        nodes = [sha256(group.encode()).hexdigest() for group in groups]
        begin, n, level = low // FANOUT, -(-n // FANOUT), level + 1
    proofs = [
        [side[i // FANOUT**k - start] for k, (start, side) in enumerate(zip(starts, sides, strict=True))]
        for i in range(first, first + len(leaves))
    ]
    return proofs, nodes[0]


@F.arrow_udf(T.ArrayType(T.StructType().add("level", "integer").add("index", "long")))
def _missing(first: pa.Array, end: pa.Array, n: pa.Array) -> pa.Array:
    found = [[{"level": k, "index": i} for k, i in missing_nodes(*x)] for x in zip(*(c.to_pylist() for c in (first, end, n)))]
    return pa.array(found, pa.list_(pa.struct({"level": pa.int32(), "index": pa.int64()})))


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows of ``source``, ``doc_id`` and ``leaf``.

    Sources are ordered with NULL first and then by their bytes, documents by id
    and those with equal ids by digest.  ``proof`` lists, from the leaf's level
    to the root's, the siblings before and after the node on its path; a level
    at which it has none counts too.  Other columns are kept.
    """
    placed = with_position(leaves, "source", "doc_id", "leaf")
    sources = placed.groupBy("source").agg(F.min("position").alias("_first"), F.count("*").alias("_n"))
    sources = with_position(sources, "source").withColumnsRenamed({"position": "_tree", "source": "_source"})
    n_sources, most = sources.agg(F.count("*"), F.coalesce(F.max("_n"), F.lit(0))).first()
    index = (F.col("position") - F.col("_first")).alias("_index")
    indexed = placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        *leaves.columns, "_tree", "_n", index, F.floor(index / BLOCK).alias("_block")
    )

    tree = F.col("_tree").alias("tree")
    last = (F.col("_n") - 1).alias("last")
    nodes = levels_above(indexed.select(tree, F.col("_index").alias("index"), F.col("leaf").alias("digest"), last), most)
    subroots = nodes.where("last = 0").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), "digest", F.lit(n_sources - 1).alias("last")
    )
    top = levels_above(store(subroots), n_sources)
    root = top.where("last = 0").first()

    first = F.col("_block") * BLOCK
    blocks = sources.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / BLOCK))))
    own = _missing(first, F.least(first + BLOCK, "_n"), "_n")
    above = _missing("_tree", F.col("_tree") + 1, F.lit(n_sources))
    asked = blocks.select("_tree", "_block", tree, F.inline(own)).unionByName(
        blocks.select("_tree", "_block", F.lit(TOP).cast("long").alias("tree"), F.inline(above))
    )
    # Blocks are whole subtrees, so they lack nothing below their own height.
    high = nodes.where(FANOUT ** F.col("level") >= BLOCK).unionByName(top)
    fetched = asked.join(high, ["tree", "level", "index"]).select(
        F.col("_tree").alias("_for_tree"), F.col("_block").alias("_for_block"), "tree", "level", "index", "digest"
    )

    kept = leaves.columns

    def prove(key: tuple, rows: pa.Table, nodes: pa.Table) -> pa.Table:
        rows = rows.sort_by("_index")
        number, block = (k.as_py() for k in key)
        found = {(n["tree"] == TOP, n["level"], n["index"]): n["digest"] for n in nodes.to_pylist()}
        below = {k[1:]: v for k, v in found.items() if not k[0]}
        beyond = {k[1:]: v for k, v in found.items() if k[0]}
        proofs, subroot = expand(rows["leaf"].to_pylist(), block * BLOCK, rows["_n"][0].as_py(), below)
        (rest,), _ = expand([subroot], number, n_sources, beyond)
        steps = [step for proof in proofs for step in (*proof, *rest)]
        ends = pa.array(range(0, len(steps) + 1, len(steps) // len(proofs)) if steps else [0] * (len(proofs) + 1), pa.int32())
        before, after = (pa.array([step[k] for step in steps], pa.string()) for k in (0, 1))
        sides = pa.StructArray.from_arrays([before, after], ["before", "after"])
        rows = rows.select(kept).append_column("subroot", pa.array([subroot] * len(rows), pa.string()))
        return rows.append_column("proof", pa.ListArray.from_arrays(ends, sides))

    step = T.StructType().add("before", "string").add("after", "string")
    schema = T.StructType([*leaves.schema.fields]).add("subroot", "string").add("proof", T.ArrayType(step))
    proven = indexed.groupBy("_tree", "_block").cogroup(fetched.groupBy("_for_tree", "_for_block")).applyInArrow(prove, schema)
    return proven.withColumn("root", F.lit(root and root.digest))


def siblings_digest(proof: Column) -> Column:
    """Hex sha256 of all digests in a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def check_copies(docs: DataFrame) -> DataFrame:
    """Prove every document, and check a copy of its text against the proof.

    ``docs`` has the columns of documents and ``copy``, the text as someone else
    holds it.  ``folded_root`` is the root that follows from the copy; where the
    copy differs from the text, it isn't ``root`` and ``verified`` is false.
    """
    digest = lambda text: record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    leaves = docs.select("doc_id", "source", digest("text").alias("leaf"), digest("copy").alias("copy_leaf"))
    proven = with_proofs(store(leaves)).withColumn("folded_root", folded(F.col("copy_leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
