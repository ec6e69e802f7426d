"""Token ids of a corpus in compact binary files, in order of document id.

A file holds blocks of 128 ids.  Each block stores its smallest id and what the
others exceed it by, in as many bits as nine tenths of them need; the few that
need more follow as exceptions with their places.  An index of block starts at
the end lets a reader take any run of documents without reading the rest:

    block    smallest (u4), bits (u1), exceptions (u1), packed values
             (16 bytes per bit), places (u1 each), excesses (u4 each)
    index    document ids (i8 each), their numbers of tokens (u8 each),
             start of each block and the end of the last (u8 each)
    trailer  numbers of documents, tokens and blocks (u8 each), b"IDBLOCKS"

All numbers are little-endian.  A NULL document id is stored as the smallest
64-bit integer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

from .part_memo import ID, part_memo
from .tables import read
from .tokenizer_files import share_file, tokenizer_path

BLOCK = 128
FEW_BLOCKS = 4096
FITTING = 115  # the bits of a block suit this many of its ids, nine tenths
MAGIC = b"IDBLOCKS"
NULL_ID = np.iinfo(np.int64).min
SLICE = 256


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Packed blocks of whole rows of 128 ids, and the size of each in bytes."""
    low = ids.min(axis=1)
    over = ids - low[:, None]
    bits = np.frexp(over.astype(np.float64))[1].astype(np.uint8)
    width = np.partition(bits, FITTING - 1, axis=1)[:, FITTING - 1]
    outlier = bits > width[:, None]
    n_outliers = outlier.sum(axis=1)
    size = 6 + 16 * width.astype(np.int64) + 5 * n_outliers
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    put = lambda at, values: out.__setitem__(at[:, None] + np.arange(values.shape[1]), values)
    put(start, low.astype(ID).view(np.uint8).reshape(-1, 4))
    out[start + 4], out[start + 5] = width, n_outliers
    fitting = np.where(outlier, 0, over).astype(ID)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        used = fitting[rows].view(np.uint8).reshape(len(rows), BLOCK, 4)[:, :, : -(-int(w) // 8)]
        each = np.unpackbits(used, axis=2, bitorder="little")
        put(start[rows] + 6, np.packbits(each[:, :, :w].reshape(len(rows), -1), axis=1, bitorder="little"))
    row, place = np.nonzero(outlier)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n_outliers) - n_outliers, n_outliers)
    places = (start + 6 + 16 * width.astype(np.int64))[row]
    out[places + nth] = place
    if len(row):
        put(places + n_outliers[row] + 4 * nth, over[row, place].astype(ID).view(np.uint8).reshape(-1, 4))
    return out.tobytes(), size


def unpack_blocks(data: bytes, start: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``start`` in ``data``, 128 to a row."""
    data = np.frombuffer(data, np.uint8)
    take = lambda at, n: data[at[:, None] + np.arange(n)]
    width, n_outliers = data[start + 4], data[start + 5].astype(np.int64)
    over = np.zeros((len(start), BLOCK), ID)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        each = np.unpackbits(take(start[rows] + 6, 16 * int(w)), axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        whole = np.zeros((len(rows), BLOCK, 16 if w <= 16 else 32), np.uint8)
        whole[:, :, :w] = each
        over[rows] = np.packbits(whole, axis=2, bitorder="little").view("<u2" if w <= 16 else ID)[:, :, 0]
    row = np.repeat(np.arange(len(start)), n_outliers)
    if len(row):
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n_outliers) - n_outliers, n_outliers)
        places = (start + 6 + 16 * width.astype(np.int64))[row]
        over[row, data[places + nth]] = take(places + n_outliers[row] + 4 * nth, 4).copy().view(ID)[:, 0]
    return over + take(start, 4).copy().view(ID)


def write_tokens(file: BinaryIO, parts: Iterable[tuple[list[int | None], list[bytes]]]) -> dict[str, int]:
    """Write documents, given as ids and packed tokens, and say how much was written."""
    names, lengths, sizes, waiting, n_waiting = [], [], [], [], 0

    def write_blocks(last: bool) -> bytes:
        """Write the waiting tokens and return those that don't fill a block, unless they are the ``last``."""
        ids = np.frombuffer(b"".join(waiting), ID)
        end = len(ids) if last else len(ids) // BLOCK * BLOCK
        for k in range(0, end, BLOCK * FEW_BLOCKS):
            some = ids[k : min(k + BLOCK * FEW_BLOCKS, end)]
            packed, size = pack_blocks(np.pad(some, (0, -len(some) % BLOCK), mode="edge").reshape(-1, BLOCK))
            file.write(packed)
            sizes.append(size)
        return ids[end:].tobytes()

    for doc_ids, tokens in parts:
        names += [NULL_ID if x is None else x for x in doc_ids]
        lengths += [len(x) // ID.itemsize for x in tokens]
        waiting += tokens
        n_waiting += sum(lengths[len(lengths) - len(tokens) :])
        if n_waiting >= BLOCK * FEW_BLOCKS:
            waiting, n_waiting = [write_blocks(last=False)], 0
    write_blocks(last=True)
    starts = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, int), *sizes]))])
    for column, kind in ((names, "<i8"), (lengths, "<u8"), (starts, "<u8")):
        file.write(np.array(column, kind).tobytes())
    file.write(np.array([len(names), sum(lengths), len(starts) - 1], "<u8").tobytes() + MAGIC)
    return {"n_docs": len(names), "n_tokens": sum(lengths)}


def read_tokens(file: BinaryIO, size: int, at_once: int = 1 << 20) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each document's id and tokens, unpacking about ``at_once`` ids at a time."""
    file.seek(size - 32)
    counts, magic = np.frombuffer(file.read(24), "<u8").astype(int), file.read(8)
    if magic != MAGIC:
        raise ValueError("not a file of token blocks, or cut short")
    n_docs, _, n_blocks = counts
    file.seek(size - 32 - 8 * (2 * n_docs + n_blocks + 1))
    names = np.frombuffer(file.read(8 * n_docs), "<i8")
    ends = np.concatenate([[0], np.cumsum(np.frombuffer(file.read(8 * n_docs), "<u8").astype(np.int64))])
    starts = np.frombuffer(file.read(8 * (n_blocks + 1)), "<u8").astype(np.int64)
    first = 0
    while first < n_docs:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + at_once, "right")) - 1)
        a, b = ends[first] // BLOCK, -(-ends[last] // BLOCK)
        file.seek(starts[a])
        data = file.read(starts[b] - starts[a])
        blocks = [unpack_blocks(data, starts[k : min(k + FEW_BLOCKS, b)] - starts[a]) for k in range(a, b, FEW_BLOCKS)]
        ids = np.concatenate([np.zeros(0, ID), *(x.reshape(-1) for x in blocks)])
        for i in range(first, last):
            yield None if names[i] == NULL_ID else int(names[i]), ids[ends[i] - a * BLOCK : ends[i + 1] - a * BLOCK]
        first = last


def write_corpus(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text of ``docs`` and write all ids under ``folder`` in order of ``doc_id``.

    No special tokens are added but ``end_id`` after each document.  NULL texts
    are empty.  Documents with equal ids are all written, ordered by text; NULL
    ids come first.  Returns the list of files in order: ``file``, ``size``,
    ``start`` (tokens in the files before it), ``n_docs`` and ``n_tokens``.

    A task writes under a name of its own and then puts the file in place, so a
    repeated or interrupted task leaves no half-written file.
    """
    data, _ = share_file(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, end = part_memo(data.value).pack, np.array([end_id], ID).tobytes()
        number = TaskContext.get().partitionId()
        store, root = FileSystem.from_uri(folder)

        def parts():
            for batch in batches:
                for i in range(0, len(batch), SLICE):
                    rows = batch.slice(i, SLICE)
                    yield rows["doc_id"].to_pylist(), [x + end for x in pack(rows["text"].to_pylist())]

        own, final = f"{root}/.{uuid.uuid4().hex}", f"{root}/{number:06d}.ids"
        with store.open_output_stream(own) as file:
            written = write_tokens(file, parts())
        size = store.get_file_info(own).size
        store.move(own, final)
        yield pa.RecordBatch.from_pylist([{"number": number, "file": final, "size": size, **written}])

    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "number long, file string, size long, n_docs long, n_tokens long").collect()
    start, rows = 0, []
    for row in sorted(files):
        rows.append((row.file, row.size, start, row.n_docs, row.n_tokens))
        start += row.n_tokens
    return docs.sparkSession.createDataFrame(rows, "file string, size long, start long, n_docs long, n_tokens long")


def read_corpus(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    ``start`` counts the tokens of all documents before it, and ``ids_crc32``
    is taken of the ids as little-endian 32-bit integers.
    """
    from zlib import crc32

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                with store.open_input_file(row["file"]) as file:
                    for doc_id, ids in read_tokens(file, row["size"]):
                        rows.append((doc_id, start, len(ids), crc32(ids.tobytes())))
                        start += len(ids)
                columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [()] * 4)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    n_files = max(1, files.count())
    return files.repartition(n_files).mapInArrow(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in a new folder and read them back."""
    root = checkpoint_root(spark)
    folder = f"{root if '://' in root else root.removeprefix('file:')}/token-files-{uuid.uuid4().hex}"
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return read_corpus(write_corpus(read(spark, source_dir, "documents"), tokenizer, folder, end_id=2), folder)
