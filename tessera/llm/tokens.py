"""Token ids of texts by a public word-BPE tokenizer file, with a cache of words.

Such a tokenizer drops white space and never joins tokens across it, so a
text's ids are its words' ids in order.  Words repeat: each is encoded once per
Python worker.  A plain Latin word is split by the tokenizer file's own pattern
and its parts go straight to the tokenizer's BPE model; any other word takes
the whole tokenizer.
"""

from __future__ import annotations

import json
import sys
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Entries each cache holds before it starts anew (about 100 MB), and the longest word it takes.
CACHED = 1 << 19
LONGEST = 64

#: Printable ASCII and the accented letters of Latin-1: nothing to compose or to normalise but case.
PLAIN = regex.compile("[!-~À-ÖØ-öø-ÿ]+")


def _byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(0x100 + i) for i, byte in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Parts(dict):
    """Ids of a word's parts; a part is a run of letters, a digit, a run of signs or a contraction."""

    def __init__(self, tokenizer: Tokenizer):
        self.model, self.characters = tokenizer.model, _byte_characters()

    def __missing__(self, part: str) -> bytes:
        known = part if part.isascii() else part.encode().decode("latin-1").translate(self.characters)
        ids = _packed([token.id for token in self.model.tokenize(known)])
        if len(self) >= CACHED:
            self.clear()
        if len(part) <= LONGEST:
            self[part] = ids
        return ids


class WordTokenizer(dict):
    """Maps a UTF-8 word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.pattern = regex.compile(
            json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts = _Parts(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not PLAIN.fullmatch(text) or any(map(text.__contains__, self.special)):
            ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif text.isalpha():
            ids = self.parts[text.lower()]
        else:
            ids = b"".join(map(self.parts.__getitem__, self.pattern.findall(text.lower())))
        if len(self) >= CACHED:
            self.clear()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """The ids of a whole text, as the tokenizer gives them without adding special tokens."""
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once per worker."""
    return WordTokenizer(path)
