"""Proofs of documents, against a plain version that builds every tree in full."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import BLOCK, FANOUT, check_copies, expand, missing_nodes

from .texts import ODD

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, leaf int, _tree string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, per leaf, the siblings before and after it at each level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            low = i - i % FANOUT
            path.append(("".join(nodes[low:i]), "".join(nodes[i + 1 : low + FANOUT])))
        nodes = [digest(*nodes[k : k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
        at = [i // FANOUT for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 2, 16, 17, 300, 4100])
def test_blocks_need_few_nodes_and_give_every_proof(n):
    rng = random.Random(n)
    leaves = [digest(str(i)) for i in range(n)]
    root, paths = tree(leaves)
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + FANOUT]) for k in range(0, len(levels[-1]), FANOUT)])
    for _ in range(20):
        first = rng.randrange(n)
        end = rng.randint(first + 1, n)
        asked = list(missing_nodes(first, end, n))
        assert len(asked) == len(set(asked)) <= 2 * (FANOUT - 1) * len(levels)
        proofs, found = expand(leaves[first:end], first, n, {(k, i): levels[k][i] for k, i in asked})
        assert found == root and proofs == paths[first:end]


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    found = sorted(check_copies(docs).collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.leaf))
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r[1], []).append((r[0] is not None, r[0], leaf(*r[:5]), leaf(*r[:4], r[5])))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(by_source[s])]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    want = []
    for s, top in zip(names, tops, strict=True):
        for (_, doc_id, mine, copy), path in zip(sorted(by_source[s]), trees[s][1], strict=True):
            node, path = copy, [*path, *top]
            for before, after in path:
                node = digest(before, node, after)
            want.append((doc_id, mine, trees[s][0], root, digest(*(b + a for b, a in path)), node, node == root))
    assert [tuple(r) for r in found] == sorted(want, key=lambda r: (r[0] is not None, r[0], r[1]))
    return found


def test_documents_are_proven_and_changed_copies_are_not(spark):
    sources = [None, "", "b", "é", "Z", *map(str, range(30))]
    rows = [(i, sources[i % len(sources)], "en", len(t or ""), t, t) for i, t in enumerate([*ODD, *map(str, range(80))])]
    rows += [(1000, "b", None, None, "Text", "text"), (1001, "b", None, None, "Text", None), (7, "b", None, 1, "x", "x"), (7, "b", None, 1, "x", "x")]
    found = check(spark, rows)
    assert [r.doc_id for r in found if not r.verified] == [1000, 1001]


def test_a_source_of_many_blocks(spark):
    rows = [(i, "big" if i % 50 else "small", "en", 1, str(i), str(i)) for i in range(2 * BLOCK + 900)]
    assert all(r.verified for r in check(spark, rows))


def test_one_document_and_none(spark):
    (only,) = check(spark, [(5, "a", "en", 3, "one", "one")])
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == digest("")
    docs = spark.createDataFrame([], SCHEMA)
    assert check_copies(docs).count() == 0
    assert check_copies(docs.withColumn("n_words", F.lit(1))).columns[0] == "doc_id"
