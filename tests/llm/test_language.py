from __future__ import annotations

import random

import pyarrow as pa

from ledgerlens.llm.language_id import LETTERS, PIECE, count_phrases, identify, language_samples

from .texts import ODD, documents, prose

SYLLABLES = {"aa": "ba ko ri tu ne", "bb": "sch ung ein ver", "cc": "ção é lh que"}


def plain_phrases(text: str, sample: bytes) -> int:
    """Cut each piece of the text into longest matches, one after another."""
    data, n = bytes(LETTERS[list(text.encode())].tolist()), 0
    for piece in (data[i : i + PIECE] for i in range(0, len(data), PIECE)):
        at, n = 0, n + 1
        while at < len(piece):
            size = 0
            while at + size < len(piece) and piece[at : at + size + 1] in sample:
                size += 1
            ended = at + size < len(piece)
            at += size
            if ended and piece[at : at + 1] not in sample:
                at += 1  # a byte that the sample lacks ends a phrase by itself
            n += ended
    return n


def test_phrases_match_a_plain_search():
    rng = random.Random(1)
    samples = tuple(LETTERS[list(prose(rng, 80, s).encode())].tobytes() for s in SYLLABLES.values())
    texts = [prose(rng, rng.randint(1, 150), rng.choice(list(SYLLABLES.values()))) for _ in range(40)]
    found = count_phrases(pa.array([None, "", *texts]), samples)
    assert found[:2].tolist() == [[0, 0, 0]] * 2
    assert found[2:].tolist() == [[plain_phrases(t, s) for s in samples] for t in texts]


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    names = [list(SYLLABLES)[i % 3] for i in range(240)]
    texts = [prose(rng, 60, SYLLABLES[name]) for name in names]
    labels = spark.createDataFrame([(i, n if i % 5 else None) for i, n in enumerate(names)], "doc_id long, lang string")
    docs = documents(spark, texts)
    samples = language_samples(docs.join(labels, "doc_id").where("doc_id < 120"), n_texts=10, n_chars=300)
    assert list(samples) == list(SYLLABLES) and len({len(x) for x in samples.values()}) == 1
    rows = identify(docs, samples).collect()
    assert sum(r.lang_pred == names[r.doc_id] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: r.lang_pred for r in identify(documents(spark, ODD), samples).collect()}
    assert [i for i, name in odd.items() if name == "und"] and all(odd[i] == "und" for i in (0, 1, 2, 3, 11))
    assert odd[5] in SYLLABLES
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    assert identify(docs.limit(0), samples).count() == 0


def test_a_language_of_short_texts_is_learned(spark):
    rng = random.Random(3)
    names = [list(SYLLABLES)[i % 3] for i in range(240)]
    texts = [prose(rng, 5 if name == "bb" else 60, SYLLABLES[name]) for name in names]
    labels = spark.createDataFrame(list(enumerate(names)), "doc_id long, lang string")
    docs = documents(spark, [*texts, "12 %%"]).join(labels.union(spark.createDataFrame([(240, "dd")], labels.schema)), "doc_id")
    samples = language_samples(docs.where("doc_id < 120 or doc_id = 240"), n_texts=2, n_chars=300)
    assert {k: len(v) for k, v in samples.items()} == dict.fromkeys(SYLLABLES, 600)
    rows = identify(docs.where("doc_id between 120 and 239"), samples).collect()
    assert sum(r.lang_pred == names[r.doc_id] for r in rows) >= 0.98 * len(rows)


def test_a_rare_language_does_not_shorten_the_others(spark):
    rng = random.Random(5)
    names = ["bb" if i == 60 else "aa" if i % 2 else "cc" for i in range(120)]
    texts = [prose(rng, 12 if name == "bb" else 60, SYLLABLES[name]) for name in names]
    labels = spark.createDataFrame(list(enumerate(names)), "doc_id long, lang string")
    samples = language_samples(documents(spark, texts).join(labels, "doc_id"), n_texts=10, n_chars=300)
    assert len(samples["aa"]) == len(samples["cc"]) == 3000 > 10 * len(samples["bb"]) > 0
    names = [list(SYLLABLES)[i % 3] for i in range(120)]
    rows = identify(documents(spark, [prose(rng, 20, SYLLABLES[name]) for name in names]), samples).collect()
    assert sum(r.lang_pred == names[r.doc_id] for r in rows) >= 0.98 * len(rows)
