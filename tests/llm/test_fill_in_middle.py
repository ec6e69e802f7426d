"""Moved middles, against a version that joins strings, and back."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.fill_in_middle import exchange, fill_in_middle, restored

from .texts import ODD, documents


def test_blocks_change_places():
    rng = random.Random(1)
    for _ in range(200):
        data = bytes(rng.randrange(256) for _ in range(rng.randint(0, 30)))
        a, b, c = sorted(rng.randint(0, len(data)) for _ in range(3))
        buffer = bytearray(data)
        exchange(buffer, a, b, c)
        assert bytes(buffer) == data[:a] + data[b:c] + data[a:b] + data[c:]


@pytest.mark.parametrize(("rate", "suffix_first"), [(100, 50), (40, 0), (0, 50)])
def test_middles_move_and_come_back(spark, rate, suffix_first):
    rng = random.Random(2)
    signs = ["a", "é", "\n", "\n\n", "日本 ", "<", "<P", ">", "M>", "word ", "\r\n"]
    texts = [*ODD, "has <S> inside", *("".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(300))]
    made = fill_in_middle(documents(spark, texts), rate, suffix_first)
    rows = {r.doc_id: r for r in made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()}
    forms = set()
    for i, text in enumerate(t or "" for t in texts):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(sha256(f"7:{i}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
            want = ("plain", None, None, text)
        elif h[3] % 100 < suffix_first:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        r = rows[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(lines), *want, text)
        forms.add(r.form)
    assert len(forms) == {100: 3, 40: 2, 0: 1}[rate]


def test_odd_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, "a\nb"), (1, "a\nb")], "doc_id long, text string")
    made = [tuple(r) for r in fill_in_middle(docs).collect()]
    assert len(made) == 4 and len(set(made)) == 2
    assert fill_in_middle(docs.limit(0)).count() == 0
