"""Statistics of whole texts that the quality models decide on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import SPACE, find_words, hash_windows, hash_words, mix, text_blocks


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_CONTINUES = np.arange(256) & 0xC0 == 0x80
#: Counts of characters, by the first byte of each.
CHARACTERS = {
    "word_chars": ~SPACE & ~_CONTINUES,
    "n_symbols": _bytes_in("#*$%&|<>"),
    "n_capitals": _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _bytes_in("0123456789"),
    "n_marks": _bytes_in("!?"),
    "n_stops": _bytes_in(".,;:"),
}
STATISTICS = ("n_words", *CHARACTERS, "n_lines", "n_dup_lines", "n_repeat_words")
#: What the models see: each is a statistic divided by another (at least 1).
FEATURES = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _repeated_words(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words that lie in a 3-word window which the text has twice."""
    windows = hash_windows(hashes, 3)
    at = np.flatnonzero(text[2:] == text[:-2]) if len(windows) else np.zeros(0, int)
    windows = windows[at] ^ mix(text[at].astype(np.uint64))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    marked = np.zeros(len(text), bool)
    for k in range(3):
        marked[at[twice] + k] = True
    return np.bincount(text[marked], minlength=n_texts)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All ``STATISTICS`` of each text; NULL counts as the empty text, which has zeros."""
    out = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    for first, data, offsets in text_blocks(texts):
        n = len(offsets) - 1
        rows = slice(first, first + n)
        for name, table in CHARACTERS.items():
            total = np.zeros(len(data) + 1, np.int64)
            np.cumsum(table[data], out=total[1:])
            out[name][rows] = total[offsets[1:]] - total[offsets[:-1]]
        starts, ends, text = find_words(data, offsets)
        out["n_words"][rows] = np.bincount(text, minlength=n)
        out["n_repeat_words"][rows] = _repeated_words(hash_words(data, starts, ends), text, n)
        whole = data.tobytes()
        for i in range(n):
            lines = [x for x in whole[offsets[i] : offsets[i + 1]].split(b"\n") if x.strip()]
            out["n_lines"][first + i] = len(lines)
            out["n_dup_lines"][first + i] = len(lines) - len(set(lines))
    return out


def feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text, one column for each of ``FEATURES``."""
    return np.column_stack([statistics[a] / np.maximum(statistics[b], 1) for a, b in FEATURES.values()])


def feature_columns(statistics: Column) -> dict[str, Column]:
    """The same features as expressions on a struct of statistics."""
    return {k: statistics[a] / F.greatest(statistics[b], F.lit(1)) for k, (a, b) in FEATURES.items()}


def text_statistics(text: Column) -> Column:
    """A struct of all ``STATISTICS`` (long) of a text column."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in STATISTICS) + ">")
    def statistics(texts: pa.Array) -> pa.Array:
        found = measure(texts)
        return pa.StructArray.from_arrays([pa.array(x) for x in found.values()], names=list(found))

    return statistics(text)
