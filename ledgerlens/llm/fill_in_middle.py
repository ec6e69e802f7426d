"""Fill-in-the-middle training texts: the middle of a document moves behind the rest.

A text is cut at two line starts into prefix, middle and suffix.  Each segment
gets a sentinel before it, and two neighbouring blocks of the buffer change
places by three reversals: reverse each, then both together.  Exchanging the
same blocks again brings the text back, byte for byte.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read


class Sentinels(NamedTuple):
    """Marks before the three segments.  Texts that hold one of them stay as they are."""

    prefix: bytes = b"<P>"
    middle: bytes = b"<M>"
    suffix: bytes = b"<S>"


SENTINELS = Sentinels()
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_LINE = re.compile(rb"[^\n]*\n|[^\n]+")
_NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let the blocks ``start:middle`` and ``middle:end`` of ``buffer`` change places within it."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def move_middle(text: bytes, first: int, second: int, form: str, marks: Sentinels = SENTINELS) -> bytes:
    """``text`` with its middle, from byte ``first`` to ``second``, behind the rest."""
    buffer = bytearray(text)
    for at, mark in ((second, marks.suffix), (first, marks.middle), (0, marks.prefix)):
        buffer[at:at] = mark
    middle = len(marks.prefix) + first
    suffix = len(marks.prefix) + len(marks.middle) + second
    exchange(buffer, middle if form == PREFIX_FIRST else 0, suffix, len(buffer))
    return bytes(buffer)


def move_back(output: bytes, form: str, marks: Sentinels = SENTINELS) -> bytes:
    """The text from which ``move_middle`` made ``output``."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    if form == PREFIX_FIRST:
        exchange(buffer, buffer.index(marks.suffix), buffer.index(marks.middle), len(buffer))
    else:
        exchange(buffer, 0, buffer.index(marks.prefix), len(buffer))
    for mark in reversed((marks.prefix, marks.middle, marks.suffix)):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return len(text.translate(None, _NOT_FIRST_BYTES))


def _transform(text: bytes, draws: list[int], rate: int, suffix_first: int, marks: Sentinels) -> tuple:
    ends = [0, *(m.end() for m in _LINE.finditer(text))]
    n = len(ends) - 1
    if not text or any(mark in text for mark in marks) or draws[2] % 100 >= rate:
        return n, PLAIN, None, None, text
    first, second = sorted(ends[draw % (n + 1)] for draw in draws[:2])
    form = SUFFIX_FIRST if draws[3] % 100 < suffix_first else PREFIX_FIRST
    return n, form, _characters(text[:first]), _characters(text[first:second]), move_middle(text, first, second, form, marks)


def fill_in_middle(
    docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7, marks: Sentinels = SENTINELS
) -> DataFrame:
    """``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``rate`` percent of the texts are cut; of those, ``suffix_first`` percent
    have their suffix first (``spm``) and the others their prefix (``psm``).
    Where a text is cut depends on ``seed`` and its id alone, so repeated rows
    come out alike and a repeated run too; NULL ids share one draw.  Empty texts
    and ones with a sentinel stay ``plain``, without lengths; NULL counts as
    empty.  Other columns are ignored.
    """

    @F.arrow_udf("struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: binary>")
    def transform(texts: pa.Array, draws: pa.Array) -> pa.Array:
        rows = [_transform(t.as_py(), d.as_py(), rate, suffix_first, marks) for t, d in zip(texts, draws, strict=True)]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 5, kinds, strict=True)]
        return pa.StructArray.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "output"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))
    text = F.coalesce("text", F.lit("")).cast("binary")
    made = docs.select("doc_id", transform(text, draws).alias("_made")).select("doc_id", "_made.*")
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column, marks: Sentinels = SENTINELS) -> Column:
    """The original text of each ``output``."""

    @F.arrow_udf("binary")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([move_back(o.as_py(), f.as_py(), marks) for o, f in zip(outputs, forms, strict=True)], pa.binary())

    return back(output.cast("binary"), form).cast("string")


def documents_with_moved_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move the middle of every document, move it back, and return the digests of both texts."""
    made = fill_in_middle(read(spark, source_dir, "documents"))
    original = restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"),
    )
