"""Fast exact encoding with ``tokenizers`` files that cut texts into parts first.

Such a tokenizer cuts a text into words, numbers and marks, and turns each into
ids by itself.  Cutting here, with ids kept by part, leaves the library only the
parts not met before.  Texts for which the two could differ are encoded whole
by the library: those with special tokens, characters that aren't composed, or
ones too new for either side's Unicode tables.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from operator import attrgetter
from struct import Struct

import numpy as np
import regex

from .tokenizer_files import open_tokenizer

ID = np.dtype("<u4")

#: Where byte-level tokenizers cut when they are told to use their own pattern.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Byte-level tokenizers write each byte as a letter: printable ones as themselves, others from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_LETTERS = {b: chr(256 + k) for k, b in enumerate(_OTHERS)}


class _WholeText(Exception):
    """The text holds something that only the library should cut."""


def _cutting(settings: dict) -> tuple[str | None, bool]:
    """The pattern by which the tokenizer cuts, if it is of a known kind, and whether it lower-cases first."""
    before, normalizer = settings["pre_tokenizer"] or {}, settings["normalizer"]
    steps = before.get("pretokenizers", [before])
    if steps[-1].get("type") != "ByteLevel" or steps[-1]["add_prefix_space"]:
        return None, False
    if len(steps) == 1 and steps[0]["use_regex"] and not normalizer:
        return BYTE_LEVEL_PARTS, False
    lowers = [x["type"] for x in (normalizer or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
    blanks = lowers and (normalizer["normalizers"][1]["pattern"], normalizer["normalizers"][1]["content"]) == ({"Regex": r"\s+"}, " ")
    words = len(steps) == 2 and steps[0]["type"] == "Split" and steps[0]["invert"] and steps[0]["behavior"] == "Removed"
    if blanks and words and not steps[1]["use_regex"]:
        return steps[0]["pattern"]["Regex"], True
    return None, False


#: Blanks that may belong to one part with the white space after them.
_LONG_GAP = re.compile(r" (?:\s|\Z)")
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


_ID_OF = attrgetter("id")


@lru_cache(1024)
def _packer(n: int) -> Callable[..., bytes]:
    return Struct(f"<{n}I").pack


class _Kept(dict):
    """Packed ids by text, made when first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        ids = self[key] = self.make(key)
        return ids


class PartMemo:
    """Packed ids by word and by part, for one tokenizer file.

    Words are what lies between blanks; most are one part, together with the
    blank before them.  The memo starts anew at ``limit`` words, which bounds
    its memory to about 200 bytes each.
    """

    def __init__(self, data: bytes, limit: int = 1_500_000):
        settings = json.loads(data)
        self.tokenizer, self.limit = open_tokenizer(data), limit
        self.model = self.tokenizer.model
        self.special = [x["content"] for x in settings["added_tokens"]]
        pattern, self.lowers = _cutting(settings)
        self.pattern = regex.compile(pattern) if pattern else None
        self.blank = "" if self.lowers else " "  # tokenizers of lower-case words drop white space
        self.words, self.parts = _Kept(self.word_ids), _Kept(self.part_ids)
        #: Characters that the library sees as the same kind (letter, number, blank or mark) as the pattern here.
        self.agreed = set(map(chr, range(128)))

    def check(self, text: str) -> None:
        for character in set(text) - self.agreed:
            probe = f"a{character}1{character}!"
            theirs = [probe[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            if self.pattern.findall(probe) != theirs:
                raise _WholeText
            self.agreed.add(character)

    def part_ids(self, part: str) -> bytes:
        if part.isascii() and part.lstrip(" ").isalpha():
            letters = part.replace(" ", BYTE_LETTERS[0x20])
        else:
            letters = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        tokens = self.model.tokenize(letters)
        return _packer(len(tokens))(*map(_ID_OF, tokens))

    def word_ids(self, word: str) -> bytes:
        """The ids of a word and the blank before it."""
        if not self.agreed.issuperset(word):
            self.check(word)
        if word.isalpha():
            return self.part_ids(self.blank + word)
        stem = word.rstrip(_MARKS)
        if stem.isalpha():
            return self.words[stem] + self.parts[word[len(stem) :]]
        return self.cut(self.blank + word)

    def cut(self, text: str) -> bytes:
        if not self.agreed.issuperset(text):
            self.check(text)
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(text)))

    def by_parts(self, text: str) -> bytes:
        if self.pattern is None or any(x in text for x in self.special):
            raise _WholeText
        if self.lowers:
            # A capital sigma's small form depends on what follows it; the library's doesn't.
            if "Σ" in text or not unicodedata.is_normalized("NFC", text):
                raise _WholeText
            return b"".join(map(self.words.__getitem__, text.lower().replace("\n", " ").split(" ")))
        if _LONG_GAP.search(text):
            return self.cut(text)
        first, *words = text.split(" ")
        return self.cut(first) + b"".join(map(self.words.__getitem__, words))

    def pack(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, without added special tokens."""
        if len(self.words) + len(self.parts) > self.limit:
            self.words.clear()
            self.parts.clear()
        packed: list[bytes | None] = []
        for text in texts:
            try:
                packed.append(self.by_parts(text))
            except _WholeText:
                packed.append(None)
        whole = [t for t, ids in zip(texts, packed, strict=True) if ids is None]
        rest = iter(self.tokenizer.encode_batch_fast(whole, add_special_tokens=False) if whole else ())
        return [np.array(next(rest).ids, ID).tobytes() if ids is None else ids for ids in packed]


@lru_cache(2)
def part_memo(data: bytes) -> PartMemo:
    return PartMemo(data)
