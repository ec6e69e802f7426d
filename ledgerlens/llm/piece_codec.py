"""Encoding and decoding by the pieces of a SentencePiece model.

Texts are read as a stream.  For every position the encoder keeps one
back-pointer, to where the last piece of the text so far begins, and only for
as many positions as the longest piece has characters.  As soon as the paths
from all these positions run through one boundary, nothing that follows can
change what lies before it, and the ids up to there are given out.

The model merges pairs of pieces in order of score.  Such an encoding is the one
path on which each two neighbouring pieces stay two when merged on their own,
so a step looks only at the piece before it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .tokenizer_files import open_sentencepiece, share_file, tokenizer_path
from .word_memo import ID, WordMemo

BLANK = "▁"
_WORDS = re.compile(f"{BLANK}+[^{BLANK}]*")
SLICE = 256


class PieceCodec:
    """The pieces and scores of one model, with what has been learned about pairs."""

    def __init__(self, data: bytes, max_pairs: int = 1_000_000):
        model = open_sentencepiece(data)
        every = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in every]
        self.byte = {int(self.text[i][3:5], 16): i for i in every if model.is_byte(i)}
        self.special = {i for i in every if model.is_control(i) or model.is_unknown(i)}
        plain = [i for i in every if not model.is_byte(i) and i not in self.special and not model.is_unused(i)]
        if any(BLANK in self.text[i].lstrip(BLANK) for i in plain) or len(self.byte) < 256:
            raise ValueError("the model needs byte pieces, and blanks only at the start of pieces")
        self.score = {self.text[i]: model.get_score(i) for i in plain}
        self.longest = max(map(len, self.score))
        # Some pieces can't come about by merging, so no text has them.
        whole = {self.text[i]: i for i in plain if self.merge(self.text[i]) == [self.text[i]]}
        #: The id of each piece, and -1 for what is only the end of one.
        self.id = {p[k:]: -1 for p in whole for k in range(1, len(p))} | whole
        self.bytes = [b"" if i in self.special else self.text[i].replace(BLANK, " ").encode() for i in every]
        for b, i in self.byte.items():
            self.bytes[i] = bytes([b])
        self.pairs: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self.n_pairs, self.max_pairs = 0, max_pairs
        self.memo = WordMemo(self.encode_words)
        # Models of another kind, or ones that rewrite texts first, give other ids.
        probes = ["ﬁ Ⅳ e\u0301  two blanks ", " ".join(sorted(self.score, key=len)[-200:]).replace(BLANK, " ")]
        if [np.frombuffer(x, ID).tolist() for x in self.encode(probes)] != model.encode(probes):
            raise ValueError("the model must merge pairs and take texts as they are")

    def merge(self, text: str) -> list[str]:
        """Merge characters as the model does: the best pair first, of equals the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether pieces ``a`` and ``b`` side by side are what merging makes of their text."""
        self.pairs[a][b] = apart = self.merge(self.text[a] + self.text[b]) == [self.text[a], self.text[b]]
        self.n_pairs += 1
        if self.n_pairs > self.max_pairs:
            self.pairs, self.n_pairs = defaultdict(dict), 0
        return apart

    def last_piece(self, text: str, back: list | dict, at: int) -> tuple[int, int | None]:
        """Start and id of the piece that ends the encoding of ``text[:at]``; there is only one.

        ``back`` has the same for earlier positions, as far back as a piece can reach.
        """
        for begin in range(at - 1, max(at - self.longest, 0) - 1, -1):
            piece = self.id.get(text[begin:at])
            if piece is None:
                break
            if piece >= 0:
                last = back[begin][1]
                apart = last is None or self.pairs[last].get(piece)
                if self.stay_apart(last, piece) if apart is None else apart:
                    return begin, piece
        return at - 1, None  # no piece: the character's bytes, next to which nothing merges

    def stream(self, text: str, back: dict[int, tuple[int, int | None]] | None = None) -> Iterator[list[int]]:
        """Yield the ids of ``text`` (blanks written as in pieces) as soon as they are certain.

        ``back`` may hold the back-pointers of a text that begins like this one.
        """
        back = {0: (0, None)} if back is None else back
        done = 0
        for at in range(len(back), len(text) + 1):
            back[at] = self.last_piece(text, back, at)
            if at - done >= 3 * self.longest:
                sure = self.meeting_point(back, range(at - self.longest, at + 1), done)
                if sure > done:
                    yield self.trace(text, back, done, sure)
                    for p in range(done, sure):
                        del back[p]
                    done = sure
        yield self.trace(text, back, done, len(text))

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of each word.  In sorted order, words share the work on what they begin with."""
        before, back = "", {0: (0, None)}
        for word in words:
            same = 0
            if 0 in back:  # else the beginning was given out and forgotten
                for a, b in zip(before, word):
                    if a != b:
                        break
                    same += 1
                for at in range(same + 1, len(before) + 1):
                    del back[at]
            else:
                back = {0: (0, None)}
            before = word
            yield [i for ids in self.stream(word, back) for i in ids]

    @staticmethod
    def meeting_point(back: dict[int, tuple[int, int | None]], ends: range, done: int) -> int:
        """The last boundary that the paths from all ``ends`` share."""
        heads = set(ends)
        while len(heads) > 1:
            furthest = max(heads)
            heads.remove(furthest)
            heads.add(max(done, back[furthest][0]))
        return heads.pop()

    def trace(self, text: str, back: list | dict, start: int, end: int) -> list[int]:
        found: list[int] = []
        while end > start:
            begin, piece = back[end]
            found += [piece] if piece is not None else [self.byte[b] for b in reversed(text[begin:end].encode())]
            end = begin
        return found[::-1]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text.

        No piece has a blank after another character, so all paths meet before
        each word, and words that were met before come from a memo.
        """
        marked = [BLANK + t.replace(" ", BLANK) if t else "" for t in texts]
        return self.memo.pack([_WORDS.findall(t) for t in marked])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; control pieces have none."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(1)
def open_codec(data: bytes) -> PieceCodec:
    return PieceCodec(data)


def _encode(codec: PieceCodec, texts: pa.Array) -> list[bytes]:
    return [x for i in range(0, len(texts), SLICE) for x in codec.encode([t or "" for t in texts[i : i + SLICE].to_pylist()])]


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, packed)]) // ID.itemsize
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_column(spark: SparkSession, text: Column, model: str) -> Column:
    """The ids of a text column as an array of integers; NULL texts have none."""
    data, _ = share_file(spark, model)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _id_lists(_encode(open_codec(data.value), texts))

    return ids(text)


def round_trip_column(spark: SparkSession, text: Column, model: str) -> Column:
    """A struct of ``token_ids`` and ``decoded``, the text that these ids stand for.

    In one function, since Spark would run the encoding again for a decoding
    of its result.
    """
    data, _ = share_file(spark, model)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        codec = open_codec(data.value)
        packed = _encode(codec, texts)
        decoded = pa.array([codec.decode(np.frombuffer(x, ID).tolist()) for x in packed], pa.string())
        return pa.StructArray.from_arrays([_id_lists(packed), decoded], ["token_ids", "decoded"])

    return both(text)


def decode_column(spark: SparkSession, ids: Column, model: str) -> Column:
    """The text of a column of id arrays; NULL stands for no ids."""
    data, _ = share_file(spark, model)

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        codec, found = open_codec(data.value), []
        for i in range(0, len(ids), SLICE):
            found += [codec.decode(x or []) for x in ids[i : i + SLICE].to_pylist()]
        return pa.array(found, pa.string())

    return texts(ids)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every row of ``docs``.

    The ids are those of the sentencepiece library, without begin and end
    pieces.  NULL and empty texts have no ids; repeated rows are each encoded,
    and other columns are ignored.
    """
    ids = encode_column(docs.sparkSession, F.col("text"), model)
    return docs.select("doc_id", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


def document_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and length and digest of the text they decode to."""
    model, docs = tokenizer_path("piece_bpe_32k.model", tokenizer_dir), read(spark, source_dir, "documents")
    made = docs.select("doc_id", round_trip_column(spark, F.col("text"), model).alias("_made")).select("doc_id", "_made.*")
    return made.select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
        F.length("decoded").alias("text_chars"), F.sha2("decoded", 256).alias("text_sha256"),
    )
