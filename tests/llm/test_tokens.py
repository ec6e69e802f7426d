"""Token files, piece encoding and cached token counts, against the tokenizer libraries."""

from __future__ import annotations

import io
import random
import uuid
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm.part_memo import PartMemo
from ledgerlens.llm.piece_codec import BLANK, ID, PieceCodec, decode_column, encode_documents
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import read_corpus, read_tokens, write_corpus, write_tokens
from ledgerlens.llm.tokenizer_files import tokenizer_path

from .texts import ODD, documents, prose

BYTES, PIECES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def random_texts(n: int) -> list[str]:
    """Mixtures of letters, marks, scripts, all kinds of white space, special tokens and characters new in Unicode."""
    rng = random.Random(4)
    signs = ["the ", "In", "er", "A", "é", "e\u0301", "É", "日本", "😀", " ", "  ", "\n", "\t", " \n ", "\xa0", "\u2028", "\x1c", "\x85"]
    signs += ["'s", "'LL", "'ſ", "12", "½", "²", "_", ".", "<|", "<|endoftext|>", "▁", "İ", "ΑΣ", "ß", "ǅ", "\u0558", "\ua7ce", "\u088f"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_by_part_are_those_of_whole_texts(name):
    with open(tokenizer_path(name), "rb") as file:
        data = file.read()
    texts = [*random_texts(5000), *(t or "" for t in ODD), "x<|endoftext|>y"]
    whole = [x.ids for x in Tokenizer.from_buffer(data).encode_batch(texts, add_special_tokens=False)]
    memo = PartMemo(data, limit=500)
    assert memo.pattern and [np.frombuffer(x, ID).tolist() for k in range(0, len(texts), 100) for x in memo.pack(texts[k : k + 100])] == whole


@pytest.mark.parametrize("top", [1, 50_000, 2**32])
def test_blocks_round_trip(top):
    rng = np.random.default_rng(5)
    docs = [(i, rng.integers(0, top, n).astype(ID)) for i, n in enumerate([0, 1, 127, 128, 129, 0, 700_000, 5])]
    docs += [(None, np.where(rng.random(1000) < 0.05, top - 1, 3).astype(ID))]
    file = io.BytesIO()
    written = write_tokens(file, [([i], [x.tobytes()]) for i, x in docs])
    assert written == {"n_docs": 9, "n_tokens": sum(len(x) for _, x in docs)}
    back = list(read_tokens(file, len(file.getvalue()), at_once=1000))
    assert [(i, x.tolist()) for i, x in back] == [(i, x.tolist()) for i, x in docs]
    with pytest.raises(ValueError):
        list(read_tokens(file, len(file.getvalue()) - 1))


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    texts = [*ODD, *random_texts(50)]
    docs = documents(spark, texts)
    files = write_corpus(docs, BYTES, str(tmp_path / "ids"), end_id=2)
    rows = [tuple(r) for r in read_corpus(files, str(tmp_path / "ids")).orderBy("doc_id").collect()]
    tokenizer, want, start = Tokenizer.from_file(BYTES), [], 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID)
        want.append((i, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert rows == want
    assert not list((tmp_path / "ids").glob(".*-*"))
    none = write_corpus(docs.limit(0), BYTES, str(tmp_path / "none"), end_id=2)
    assert read_corpus(none, str(tmp_path / "none")).count() == 0


def test_pieces_are_those_of_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [*ODD, *random_texts(500), prose(random.Random(6), 2000).replace(" ", "")]
    found = encode_documents(documents(spark, texts), PIECES)
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].token_ids for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    assert all(r.n_tokens == len(r.token_ids) for r in rows.values())
    back = {r.doc_id: r.text for r in found.select("doc_id", decode_column(spark, found.token_ids, PIECES).alias("text")).collect()}
    assert [back[i] for i in range(len(texts))] == [(t or "").replace(BLANK, " ") for t in texts]
    assert encode_documents(found.selectExpr("doc_id", "'' text").limit(0), PIECES).count() == 0


def test_ids_are_given_out_while_a_text_is_read():
    with open(PIECES, "rb") as file:
        codec = PieceCodec(file.read())
    parts = list(codec.stream(BLANK + prose(random.Random(7), 3000).replace(" ", "")))
    assert len(parts) > 100 and max(map(len, parts)) < 200


def test_ordinary_texts_pass_through_the_stream(monkeypatch):
    with open(PIECES, "rb") as file:
        codec = PieceCodec(file.read())
    seen, stream = [], codec.stream
    monkeypatch.setattr(codec, "stream", lambda text, back=None: seen.append(text) or stream(text, back))
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [prose(random.Random(8), 300), "y" * 100 + " yyy " + "y" * 99]
    assert [np.frombuffer(x, ID).tolist() for x in codec.encode(texts)] == library.encode(texts)
    assert set(seen) >= {BLANK + w for w in texts[0].split()}


def test_equal_rows_are_counted_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text")] * 50, "doc_id long, text string")
    assert count_tokens(docs, PIECES, str(tmp_path / "cache")).count() == 50
    assert spark.read.parquet(str(tmp_path / "cache")).count() == 1


def test_counts_come_from_the_cache_the_second_time(spark, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    cache, texts = str(tmp_path / uuid.uuid4().hex), [*ODD, *ODD]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in count_tokens(docs, PIECES, cache, limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 100)
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in texts})
    again = count_tokens(docs.union(documents(spark, ["new"])), PIECES, cache)
    assert again.count() == len(texts) + 1 and spark.read.parquet(cache).count() == stored.count() + 1
    assert count_tokens(docs, BYTES, cache).count() == len(texts)
    assert spark.read.parquet(cache).select("tokenizer").distinct().count() == 2
    assert count_tokens(docs.limit(0), PIECES, cache).count() == 0
