"""Statistics, boosted trees, quality rules and the rule ensemble."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm.quality_rules import apply_quality_rules, fit_quality, keep_good
from ledgerlens.llm.rule_classifier import classify, fit_quality_rules, keep_predicted
from ledgerlens.llm.statistics import measure
from ledgerlens.llm.trees import fit_trees

from .texts import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_python():
    rng = random.Random(1)
    texts = [*ODD, *(prose(rng, rng.randint(0, 300), "a b") for _ in range(50)), "", *ODD[::-1]]
    found = measure(pa.array(texts, pa.string()).slice(1))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(found[n].tolist() for n in names))) == [plain_statistics(t) for t in texts[1:]]


def test_trees_keep_to_the_given_direction_and_learn():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = ((x[:, 0] < 0.5) ^ (rng.random(2000) < 0.1) | (x[:, 1] > 0.9)).astype(float)
    free, bound = fit_trees(x, y), fit_trees(x, y, np.array([0, -1, 0]))
    assert np.mean((free.probability(x) > 0.5) == y) > 0.9
    grid = np.tile(rng.random((50, 3)), (20, 1))
    grid[:, 1] = np.repeat(np.linspace(0, 1, 20), 50)
    change = lambda trees: np.diff(trees.probability(grid).reshape(20, 50), axis=0).max()
    assert change(free) > 0.1 and change(bound) <= 1e-12
    for none in (np.zeros(0), np.ones(5)):
        assert (fit_trees(np.zeros((len(none), 3)), none).probability(np.zeros((2, 3))) > 0.9).all()


def labelled(spark, rng):
    """Good prose and junk in turns, both labelled."""
    texts = [prose(rng, 120) if i % 2 else " | ".join(prose(rng, 120).upper().split()) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    return documents(spark, texts), labels


def test_quality_rules(spark):
    docs, labels = labelled(spark, random.Random(2))
    model = fit_quality(docs, labels)
    rows = apply_quality_rules(docs, model).collect()
    assert len(rows) == 300 and all(r.kept == bool(r.doc_id % 2) for r in rows)
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id % 2 for r in kept.collect()} == {1}
    odd = {r.doc_id: r for r in apply_quality_rules(documents(spark, [*ODD, "again and again. " * 30]), model).collect()}
    assert len(odd) == len(ODD) + 1 and all(r.base_failed and not r.kept for r in odd.values())
    assert apply_quality_rules(docs.limit(0), model).count() == 0
    unlabelled = apply_quality_rules(docs, fit_quality(docs, labels.limit(0)))
    assert unlabelled.where("kept != base_failed").count() == 300  # only the fixed rules decide


def test_rule_ensemble_scores_held_out_documents(spark):
    docs, labels = labelled(spark, random.Random(3))
    model = fit_quality_rules(docs, labels)
    assert 0 < len(model.rules) < 30 and len(model.describe()) == len(model.rules)
    rows = classify(docs, model).collect()
    held_out = [r for r in rows if r.held_out]
    assert 60 < len(held_out) < 140 and all(r.predicted == r.doc_id % 2 for r in held_out)
    assert keep_predicted(docs, model).columns == docs.columns
    assert keep_predicted(docs, model).count() == sum(r.predicted for r in rows)
    odd = classify(documents(spark, ODD), model)
    assert odd.where(F.col("score").between(0, 1)).count() == len(ODD)
    assert classify(docs.limit(0), model).count() == 0
    one_sided = fit_quality_rules(docs, labels.where("quality = 1"))
    assert classify(docs, one_sided).where("predicted = 1").count() == 300
