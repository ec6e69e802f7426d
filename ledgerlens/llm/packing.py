"""Packing documents of any length into windows of a fixed number of tokens.

Each task fills its windows as it reads.  Open windows are counted by how full
they are, and a document goes where it keeps these counts most even: to the
fill level for which the sum of their squares grows least.  That keeps windows
of every kind at hand, so that most get filled to the brim.  A document longer
than a window first fills whole windows of its own.  What is still open at the
end is joined and cut anew, so a task leaves at most one window with much
padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .part_memo import ID, part_memo
from .tables import read
from .tokenizer_files import share_file, tokenizer_path

SLICE = 256
PIECES_AT_ONCE = 2048


class Piece(NamedTuple):
    """A run of one document's tokens, as packed ids."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID.itemsize

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens and the rest."""
        return (
            self._replace(ids=self.ids[: at * ID.itemsize]),
            self._replace(ids=self.ids[at * ID.itemsize :], start=self.start + at),
        )


class Windows:
    """The windows that one task has open, by fill level.

    A level spans ``step`` tokens, and a window with less room than that is
    full.  At most ``max_open`` windows are open, which bounds the memory; where
    lengths fit together so badly that more would be, they are joined early.
    """

    def __init__(self, size: int = 2048, step: int = 8, max_open: int = 4096):
        self.size, self.step, self.max_open = size, step, max_open
        self.full = size // step
        self.clear()

    def clear(self) -> None:
        self.counts = np.zeros(self.full + 1, np.int64)
        self.by_level: list[list[tuple[int, list[Piece]]]] = [[] for _ in range(self.full)]

    def best_level(self, length: int) -> int:
        """The level from which adding ``length`` tokens makes the sum of squares least; 0 is a new window."""
        up = -(-length // self.step)
        leaving = 1 - 2 * self.counts[: self.full + 1 - up]
        leaving[leaving == 1] = 2 * self.max_open**2  # no window there
        leaving[0] = 0
        arriving = 2 * self.counts[up:] + 1
        arriving[-1] = 0  # a full window is no longer counted
        return int(np.argmin(leaving + arriving))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document and yield the windows that are full."""
        while piece.length >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        if not piece.length:
            return
        level = self.best_level(piece.length)
        filled, pieces = self.by_level[level].pop() if level else (0, [])
        self.counts[level] -= level > 0
        filled += piece.length
        pieces.append(piece)
        level = -(-filled // self.step)
        if filled > self.size - self.step:
            yield pieces
            return
        self.by_level[level].append((filled, pieces))
        self.counts[level] += 1
        if self.counts.sum() > self.max_open:
            yield from self.join()

    def join(self) -> Iterator[list[Piece]]:
        """Close all open windows: string their pieces together and cut where a window is full."""
        window, room = [], self.size
        for _, pieces in (w for level in reversed(self.by_level) for w in level):
            for piece in pieces:
                while piece.length >= room:
                    last, piece = piece.cut(room)
                    yield [*window, last]
                    window, room = [], self.size
                if piece.length:
                    window.append(piece)
                    room -= piece.length
        if window:
            yield window
        self.clear()


PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pack every text of ``docs`` into sequences of at most ``size`` tokens; one row per piece.

    ``tokenizer`` is a file of the tokenizers library; ``end_id`` follows each
    document and no other special tokens are added.  ``ids`` holds the piece's
    ids as little-endian 32-bit integers, ``start`` counts the document's ids
    before it, and ``offset`` the sequence's.  NULL texts are empty and have
    ``end_id`` alone; repeated rows are each packed; other columns are ignored.
    """
    data, _ = share_file(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, end, windows = part_memo(data.value), np.array([end_id], ID).tobytes(), Windows(size)

        def filled() -> Iterator[list[Piece]]:
            for batch in batches:
                for i in range(0, len(batch), SLICE):
                    rows = batch.slice(i, SLICE)
                    for doc_id, ids in zip(rows["doc_id"].to_pylist(), memo.pack(rows["text"].to_pylist()), strict=True):
                        ids += end
                        yield from windows.add(Piece(doc_id, 0, ids, len(ids) // ID.itemsize))
            yield from windows.join()

        sequence, rows = TaskContext.get().partitionId() << 33, []
        for pieces in filled():
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence, offset))
                offset += p.length
            sequence += 1
            if len(rows) >= PIECES_AT_ONCE:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in PACKED.split(", ")]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents with a checksum of their ids."""
    docs, tokenizer = read(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_documents(docs, tokenizer, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
