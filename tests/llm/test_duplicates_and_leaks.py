"""The near-duplicate join and benchmark decontamination against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerlens.llm.decontamination import drop_leaks, find_leaks
from ledgerlens.llm.shingle_join import cluster, index_documents, index_keys, keep_one, mark_outsiders, pairs_across, parity_sketch

from .texts import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_components(texts: list[str | None]) -> list[int]:
    sets, found = [plain_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and found[i] != found[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(found[i], found[j]), min(found[i], found[j])
                found = [new if x == old else x for x in found]
    return found


def edited(rng: random.Random, text: str, n: int) -> str:
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def near_copies() -> list[str | None]:
    """A large group of loose copies, small groups, and texts that share a passage."""
    rng = random.Random(4)
    base, passage = prose(rng, 150), prose(rng, 60)
    texts = [edited(rng, base, rng.randint(0, 5)) for _ in range(150)] + [base.upper()] * 20
    for _ in range(20):
        own = prose(rng, rng.randint(3, 200))
        texts += [own, edited(rng, own, 1), edited(rng, own, 3), f"{own} {prose(rng, 20)}"]
    texts += [f"{passage} {prose(rng, rng.randint(2, 80))}" for _ in range(60)]
    texts += ["one two three four", "one  two\tthree four", "one two three", *ODD]
    rng.shuffle(texts)
    return texts


def test_components_match_all_pairs(spark):
    texts = near_copies()
    rows = {r.doc_id: r for r in cluster(documents(spark, texts)).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(plain_set(t)) for t in texts]
    want = plain_components(texts)
    assert [rows[i].component_id for i in range(len(texts))] == want
    docs = documents(spark, texts)
    kept = keep_one(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == set(want)
    assert cluster(docs.limit(0)).count() == 0


def test_similar_sets_share_a_key_whatever_is_frequent():
    rng = np.random.default_rng(5)
    for _ in range(4000):
        n = int(rng.integers(1, 40))
        union = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        apart = rng.random(len(union)) < rng.choice([0.05, 0.2])
        side = rng.random(len(union)) < rng.random()
        a, b = union[~(apart & side)], union[~(apart & ~side)]
        marks = rng.integers(0, 2**64, 1024, dtype=np.uint64) | (rng.random(1024) < 0.5) * np.uint64(2**64 - 1)
        if len(np.intersect1d(a, b)) * 100 < 80 * len(union) or len(np.setxor1d(a, b)) == 0:
            continue
        assert np.isin(index_keys(a, marks)[0], index_keys(b, marks)[0]).any()
        unlike = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(parity_sketch(a), parity_sketch(b), strict=True))
        assert unlike <= len(np.setxor1d(a, b))


def test_a_large_group_is_not_paired_with_itself(spark):
    groups = {7: [1] * 300 + [2, 3, 3], 8: [1] * 50, 9: [4, 5]}
    rows = [(key, 1000 * key - i, 0, group) for key, found in groups.items() for i, group in enumerate(found)]
    placed = mark_outsiders(spark.createDataFrame(rows, "key long, digest long, room long, group long"))
    assert placed.where("outside").groupBy("key").count().orderBy("key").collect() == [(7, 3), (9, 1)]
    pairs = pairs_across(placed, lambda side: [placed.digest.alias(side)]).select("a", "b").collect()
    want = {frozenset((a, b)) for k, a, _, g in rows for j, b, _, h in rows if k == j and g != h}
    assert {frozenset(p) for p in pairs} == want and len(pairs) == len(want)


def test_items_are_found_wherever_they_stand(spark):
    rng = random.Random(6)
    items = [f"{prose(rng, rng.randint(8, 40))}? {prose(rng, 5)}." for _ in range(80)]
    table = [(i, t, 0) for i, t in enumerate(items)] + [(None, "no id here", 0), (90, None, 0), (91, " ?! ", 0), (92, items[0], 0)]
    items_table = spark.createDataFrame(table, "item_id long, text string, doc_id int")
    texts, want = [*ODD], set()
    for i, item in enumerate(items):
        holder = f"{prose(rng, rng.randint(0, 300))} {item.upper().replace('.', ' ;')} {prose(rng, rng.randint(0, 300))}"
        want |= {(len(texts), i)} | ({(len(texts), 92)} if i == 0 else set())
        texts += [holder, prose(rng, 200), item.split("?")[0], " ".join(rng.sample(item.split(), len(item.split())))]
    docs = documents(spark, texts)
    rows = find_leaks(docs, items_table).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert all(r.score > 0.99 for r in rows)
    clean = drop_leaks(docs, items_table)
    assert clean.columns == docs.columns and clean.count() == len(texts) - len(items)
    assert find_leaks(docs.limit(0), items_table).count() == 0
    assert find_leaks(docs, items_table.limit(0)).count() == 0


def test_scores_do_not_depend_on_how_many_items_share_an_index(spark):
    rng = random.Random(7)
    items = [f"{prose(rng, rng.randint(8, 40))}? {prose(rng, 5)}." for _ in range(60)]
    texts = [f"{prose(rng, 50)} {edited(rng, rng.choice(items), rng.randint(0, 12))} {prose(rng, 50)}" for _ in range(300)]
    docs, table = documents(spark, texts), spark.createDataFrame(enumerate(items), "item_id long, text string")
    whole = sorted(tuple(r) for r in find_leaks(docs, table).collect())
    assert len(whole) > 50 and sorted(tuple(r) for r in find_leaks(docs, table, max_items=7).collect()) == whole
    kept = {r.doc_id for r in drop_leaks(docs, table, max_items=7).collect()}
    assert kept == set(range(len(texts))) - {r[0] for r in whole}


def test_every_passage_scored_plainly_gives_the_same_items(spark):
    rng = random.Random(8)
    items = [f"{prose(rng, rng.randint(6, 20), 'ba ko ri')}? {prose(rng, 4, 'ba ko')}".replace(".", "") for _ in range(40)]
    texts = [f"{prose(rng, 20, 'ba ko ri')} {edited(rng, rng.choice(items), rng.randint(0, 8))} {prose(rng, 30)}" for _ in range(200)]
    words = [re.findall("[a-z]+", t) for t in items]
    holders = Counter(w for t in words for w in set(t))
    mean, longest = sum(map(len, words)) / len(words), max(map(len, words))
    idf = {w: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for w, n in holders.items()}
    runs = lambda t: {tuple(t[i : i + 3]) for i in range(len(t) - 2)}
    want = set()
    for i, text in enumerate(re.findall("[a-z]+", t) for t in texts):
        for start in range(0, len(text), longest):
            passage = text[start : start + 2 * longest]
            for k, item in enumerate(words):
                weight = {w: idf[w] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean)) for w, n in Counter(item).items()}
                score = sum(v for w, v in weight.items() if w in passage) / sum(weight.values())
                parts = [runs(re.findall("[a-z]+", x)) for x in re.split(r"(?<=[?])", items[k], maxsplit=1)]
                if score >= 0.6 and all(len(x & runs(passage)) >= 0.6 * len(x) for x in parts):
                    want.add((i, k))
    table = spark.createDataFrame(enumerate(items), "item_id long, text string")
    assert len(want) > 30 and {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), table).collect()} == want


def test_texts_of_shared_passages_seldom_meet(spark):
    rng = random.Random(9)
    passages = [prose(rng, 60) for _ in range(40)]
    texts = [" ".join(rng.sample(passages, 5)) for _ in range(600)]
    indexed = index_documents(documents(spark, texts)).selectExpr("doc_id", "explode(keys) key")
    pairs = indexed.join(indexed.withColumnRenamed("doc_id", "other"), "key").where("doc_id < other")
    assert pairs.count() < 600 * 599 / 2  # with single shingles as keys, a pair shares six on average
    assert {r.doc_id: r.component_id for r in cluster(documents(spark, texts[:150])).collect()} == dict(enumerate(plain_components(texts[:150])))


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a b c", "x")] * 50 + [(1, "other text", "x"), (2, "a b c", "x"), (None, "d e", None)], "doc_id long, text string, source string")
    assert sorted(tuple(r)[1] for r in keep_one(docs).collect()) == ["a b c", "d e", "other text"]


def test_items_are_found_in_capitals_with_accents(spark):
    item = "¿Qué añadió el señor Ibáñez al último catálogo según él? Añadió más páginas técnicas en español."
    texts = [f"Otra cosa. {item.upper()} Fin.", item, "DIE STRASSE ENDET AM GROSSEN FLUSS", "Otra cosa."]
    items = spark.createDataFrame([(1, item.upper()), (2, "die Straße endet am großen Fluss")], "item_id long, text string")
    rows = find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 1), (1, 1), (2, 2)}
    assert all(min(r.score, r.question_overlap, r.answer_overlap) > 0.99 for r in rows)
