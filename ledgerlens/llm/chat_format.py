"""Chat conversations as training text, with a mask of what to learn from.

A conversation is rendered as one string.  The template's marks are control
tokens of their own, so no token reaches across the edge of a turn: what lies
between marks is encoded by itself, and a conversation of very many turns takes
little more memory than its text.  The tokens of each assistant text are found
by binary search of the turn's span among their offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .part_memo import ID, part_memo
from .tokenizer_files import open_tokenizer, share_file

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_MARKS = re.compile(r"(<\|turn\|>|<\|text\|>|<\|end\|>)")
FORMATTED = "formatted string, token_ids array<int>, loss_mask array<boolean>"
SUMMARY = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
#: Conversations that a task holds at a time, besides those Spark hands over.
TOGETHER = 64


def escape(text: str) -> str:
    r"""Break up control strings: ``<|`` becomes ``<\|``, and ``<\|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Sequence[tuple[str, str]], learned: str = "assistant") -> tuple[str, np.ndarray]:
    """The conversation as one string, and the spans in it of texts whose role is ``learned``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        at += len(head)
        if role == learned:
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
        parts += head, body, END
    return "".join(parts), np.array(spans, int).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the spans; both are (start, end) rows in rising order."""
    edges = np.zeros(len(offsets) + 1, int)
    np.add.at(edges, np.searchsorted(offsets[:, 0], spans[:, 0], "left"), 1)
    np.add.at(edges, np.searchsorted(offsets[:, 0], spans[:, 1], "left"), -1)
    return np.cumsum(edges[:-1]) > 0


@lru_cache(2)
def mark_ids(data: bytes) -> dict[str, bytes]:
    """The packed ids of the template's marks, which follow the tokenizer's own ids."""
    first = max(open_tokenizer(data).get_vocab().values()) + 1
    return {mark: np.array([first + k], ID).tobytes() for k, mark in enumerate((TURN, TEXT, END))}


def encode_rendered(text: str, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a rendered conversation, and for each the (start, end) of the mark or text it belongs to."""
    parts, marks = _MARKS.split(text), mark_ids(data)
    packed = [b""] * len(parts)
    packed[::2] = part_memo(data).pack(parts[::2])
    packed[1::2] = map(marks.__getitem__, parts[1::2])
    ends = np.cumsum([0, *map(len, parts)])
    n_ids = np.array([len(x) // ID.itemsize for x in packed])
    return np.frombuffer(b"".join(packed), ID), np.repeat(np.column_stack([ends[:-1], ends[1:]]), n_ids, axis=0)


def _lists(parts: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).astype(kind)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(k, TOGETHER) for b in batches for k in range(0, b.num_rows, TOGETHER))


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id``, ``formatted``, ``token_ids`` and ``loss_mask`` of each conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, in any
    order; rows with the same turn number are all kept, ordered by role and
    text.  NULL roles and texts count as empty, and rows with a NULL
    ``conv_id`` form one conversation.  A conversation is one row of the
    result, so its text and ids must fit into a task's memory.  ``loss_mask``
    marks the tokens of assistant texts, without the template around them.
    """
    data, _ = share_file(conversations.sparkSession, tokenizer)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            texts, ids, masks = [], [], []
            for turns in part["turns"]:
                text, spans = render([(t["role"], t["text"]) for t in turns.as_py()])
                found, offsets = encode_rendered(text, data.value)
                for column, value in zip((texts, ids, masks), (text, found, mask_tokens(offsets, spans)), strict=True):
                    column.append(value)
            columns = [part["conv_id"], pa.array(texts, pa.string()), _lists(ids, np.int32), _lists(masks, bool)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "token_ids", "loss_mask"])

    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(formatted, _with_id(whole, FORMATTED))


def _with_id(conversations: DataFrame, columns: str) -> T.StructType:
    return T.StructType([conversations.schema["conv_id"], *T.StructType.fromDDL(columns)])


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What the output of ``format_conversations`` says, decoded from it.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text, line feed for
    each turn) come from the formatted string; ``loss_chars`` and
    ``loss_sha256`` from the masked token ids, decoded and unescaped.
    """
    import hashlib

    data, _ = share_file(formatted.sparkSession, tokenizer)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def summary(text: str, tokens: np.ndarray, mask: np.ndarray) -> tuple:
        turns, edges = parse(text), np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        decode = open_tokenizer(data.value).decode
        learned = "".join(unescape(decode(tokens[a:b].tolist(), skip_special_tokens=False)) for a, b in edges.reshape(-1, 2))
        return len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned), len(text)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            flat = lambda x: x.values.to_numpy(zero_copy_only=False)
            columns = (part[c] for c in ("formatted", "token_ids", "loss_mask"))
            rows = [summary(text.as_py(), flat(ids), flat(mask)) for text, ids, mask in zip(*columns, strict=True)]
            found = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([part["conv_id"], *found], schema.names)

    schema = _with_id(formatted, SUMMARY)
    return formatted.select("conv_id", "formatted", "token_ids", "loss_mask").mapInArrow(summaries, schema)
