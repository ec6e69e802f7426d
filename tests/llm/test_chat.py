"""Chat formatting, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.chat_format import (
    END, TEXT, TURN, encode_rendered, escape, format_conversations, mask_tokens, parse, read_back, render, unescape,
)
from ledgerlens.llm.tokenizer_files import tokenizer_path

TOKENIZER = tokenizer_path("byte_bpe_50k.json")
MARKS = [TURN, TEXT, END, "<|", "<\\|", "<\\\\|", "|>", "<", "\\", "|", "é日😀", " ", "\n", "ok", "<|endoftext|>", "</s>[INST]"]


def test_any_text_survives_the_template():
    rng = random.Random(1)
    text = lambda: "".join(rng.choices(MARKS, k=rng.randint(0, 12)))
    for _ in range(2000):
        turns = [(text(), text()) for _ in range(3)]
        assert all(unescape(escape(x)) == x and "<|" not in escape(x) for turn in turns for x in turn)
        assert parse(render(turns)[0]) == turns


def test_mask_matches_a_plain_search():
    rng = np.random.default_rng(2)
    edges = np.sort(rng.integers(0, 500, 200))
    offsets = np.column_stack([edges[:-1], edges[1:]])
    cuts = np.unique(rng.choice(edges, 20))
    spans = cuts[: len(cuts) // 2 * 2].reshape(-1, 2)
    plain = [any(a <= start < b for a, b in spans) for start, _ in offsets]
    assert mask_tokens(offsets, spans).tolist() == plain
    assert mask_tokens(np.zeros((0, 2), int), spans).tolist() == []


def test_tokens_are_those_of_the_whole_string():
    rng, data = random.Random(4), Path(TOKENIZER).read_bytes()
    library = Tokenizer.from_file(TOKENIZER)
    library.add_special_tokens([TURN, TEXT, END])
    for _ in range(50):
        text, spans = render([(rng.choice(["user", "assistant"]), "".join(rng.choices(MARKS, k=9))) for _ in range(4)])
        whole = library.encode(text, add_special_tokens=False)
        ids, offsets = encode_rendered(text, data)
        assert ids.tolist() == whole.ids
        assert mask_tokens(offsets, spans).tolist() == mask_tokens(np.array(whole.offsets), spans).tolist()


def test_a_conversation_of_many_turns_takes_little_memory():
    text, _ = render([("user", "What is it?"), ("assistant", "It is what it is. " * 10)] * 10_000)
    data = Path(TOKENIZER).read_bytes()
    encode_rendered("", data)  # opens the tokenizer
    tracemalloc.start()
    ids, _ = encode_rendered(text, data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * len(ids)


def test_output_decodes_to_the_conversation(spark):
    rng = random.Random(3)
    rows = [
        (c, t, rng.choice(["user", "assistant", "system", None, TURN]), rng.choice([None, "".join(rng.choices(MARKS, k=9))]), "x")
        for c in (1, 2, 3, None)
        for t in (*range(6), 2)
    ]
    rows.append((4, 0, "assistant", "long " * 20_000, "x"))
    conversations = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    found = {r.conv_id: r for r in read_back(format_conversations(conversations, TOKENIZER), TOKENIZER).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conv_id, row in found.items():
        turns = sorted((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv_id)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
    assert format_conversations(conversations.limit(0), TOKENIZER).count() == 0
