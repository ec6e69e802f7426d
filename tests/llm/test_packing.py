"""Packed sequences hold every token once, with little padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import ID, Piece, Windows, pack_documents
from ledgerlens.llm.tokenizer_files import tokenizer_path

from .texts import ODD, documents, prose


def test_a_document_goes_where_the_sum_of_squares_grows_least():
    rng = random.Random(3)
    windows = Windows(size=64, step=4)
    for _ in range(500):
        length = rng.randint(1, 63)
        counts, up = list(windows.counts), -(-length // 4)
        outcomes = {}
        for level in range(0, 17 - up):
            if level == 0 or counts[level]:
                after = counts.copy()
                after[level] -= level > 0
                after[level + up] += level + up < 16
                outcomes[level] = sum(x * x for x in after)
        assert outcomes[windows.best_level(length)] == min(outcomes.values())
        list(windows.add(Piece(0, 0, bytes(4 * length), length)))


@pytest.mark.parametrize("lengths", [[40] * 400, [1] * 400, [64, 63, 65, 128, 129] * 40, [700]])
def test_no_token_is_lost_whatever_the_lengths(lengths):
    windows, out = Windows(size=64, step=4, max_open=20), []
    for i, n in enumerate(lengths):
        ids = np.arange(n, dtype=ID).tobytes()
        out += windows.add(Piece(i, 0, ids, n))
        assert windows.counts.sum() <= 20
    out += windows.join()
    found = defaultdict(dict)
    for pieces in out:
        assert 0 < sum(p.length for p in pieces) <= 64
        for p in pieces:
            assert p.length and p.start not in found[p.doc_id]
            found[p.doc_id][p.start] = p.ids
    for i, n in enumerate(lengths):
        assert b"".join(found[i][k] for k in sorted(found[i])) == np.arange(n, dtype=ID).tobytes()
    assert sum(lengths) > 0.9 * 64 * (len(out) - 1)


def test_documents_are_packed_whole(spark):
    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(4)
    texts = [*ODD, *(prose(rng, rng.randint(1, 900)) for _ in range(300))]
    rows = pack_documents(documents(spark, texts), path, end_id=1, size=512).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(by_doc[i])
        assert np.frombuffer(b"".join(p[1] for p in pieces), ID).tolist() == want
        assert {p[2] for p in pieces} == {len(want)}
    for runs in by_sequence.values():
        ends = np.cumsum([0, *(n for _, n in sorted(runs))])
        assert [k for k, _ in sorted(runs)] == ends[:-1].tolist() and ends[-1] <= 512
    assert sum(r.length for r in rows) > 0.98 * 512 * len(by_sequence) - 3 * 512  # a window for each of three tasks


def test_repeated_rows_odd_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, None), (7, "c"), (7, "c")], "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1).collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in rows) == [(0, 3), (7, 1), (7, 2), (7, 2)]
    assert pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json"), end_id=1).count() == 0
