"""Token ids of words, remembered while a Python worker lives."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np

ID = np.dtype("<u4")


class WordMemo(dict):
    """The packed ids of each word that ``encode`` has been asked for.

    Most words of a corpus are common ones, so a tokenizer that treats words
    apart from each other need see each only once.  The memo starts anew when
    it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], limit: int = 1_200_000):
        self.encode, self.limit = encode, limit

    def pack(self, texts: list[list[str]]) -> list[bytes]:
        """For each text, given as its words, the ids as little-endian 32-bit integers."""
        if len(self) > self.limit:
            self.clear()
        missing = sorted(set(chain.from_iterable(texts)).difference(self))
        for word, ids in zip(missing, self.encode(missing), strict=True):
            self[word] = np.array(ids, ID).tobytes()
        return [b"".join(map(self.__getitem__, words)) for words in texts]
