"""Encode texts with a tokenizer file, each distinct word once per worker."""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from struct import pack

# Unicode white space, as the tokenizers' own split patterns have it.
_SPACE = "\t-\r \x85\xa0  -     　"
# A word with the one space before it, or white space that no word takes.
_CHUNK = f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
_MARKS = re.escape(string.punctuation.replace("'", ""))  # an apostrophe may belong to the letters around it
_ALPHABETS = range(0x41, 0x530)  # Latin, Greek and Cyrillic
KEPT_BYTES = 100_000_000  # of words used lately; as much again is kept of those used before
_WORD_BYTES, _CHARACTER_BYTES = 110, 3  # what a kept word takes, about


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    Byte-pair tokenizers that split at white space before they merge encode a
    word alike wherever it stands, so its ids are looked up after the first
    time.  Words that have not been met for long are forgotten, so a worker's
    memory stays bounded.  Special tokens' strings inside a text are ordinary text.

    A new word goes through the tokenizer's normalizer, splitter and model.  The
    first two take most of the time and only respell a word of plain letters,
    so such words are respelled from a table made with them.
    """

    def __init__(self, path: str, kept_bytes: int = KEPT_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._splitter, self._model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._room, self._size = kept_bytes, 0
        self._spelling = self._find_spelling()
        letters = "".join(map(chr, self._spelling)).strip()
        plain = f" ?[{letters}]+" if letters else "(?!)"
        self._plain = re.compile(plain)
        self._split = re.compile(f"{plain}(?=[{_MARKS}{_SPACE}]|\\Z)|{_CHUNK}").findall

    def _pieces(self, word: str) -> list[str]:
        """The parts of a word that the model merges separately, as it spells them."""
        text = self._normalizer.normalize_str(word) if self._normalizer else word
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _find_spelling(self) -> dict[int, str]:
        """How the model spells a space before a word and each letter; empty if words are more than their letters."""
        spelling = {}
        for letter in filter(str.isalpha, map(chr, _ALPHABETS)):
            pieces = self._pieces(letter)
            if len(pieces) == 1 and self._pieces(letter * 2) == [pieces[0] * 2]:
                spelling[ord(letter)] = pieces[0]
        word = "".join(map(chr, spelling))
        spelling[ord(" ")] = "".join(self._pieces(" a")).removesuffix("".join(self._pieces("a")))
        whole = self._pieces(f" {word}.") == [f" {word}".translate(spelling), *self._pieces(".")]
        return spelling if whole else {}

    def _encode_word(self, word: str) -> bytes:
        pieces = [word.translate(self._spelling)] if self._plain.fullmatch(word) else self._pieces(word)
        ids = [token.id for piece in pieces for token in self._model.tokenize(piece)]
        return pack(f"<{len(ids)}I", *ids)

    def _learn(self, word: str) -> bytes:
        """The ids of a word that was not known when its text began."""
        ids = self._known.get(word)
        if ids is None:
            ids = self._older.get(word)
            if ids is None:
                ids = self._encode_word(word)
            size = _WORD_BYTES + _CHARACTER_BYTES * len(word)
            if self._size + size > self._room:
                self._older, self._known, self._size = self._known, {}, 0
            self._size += size
            self._known[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        words = self._split(text or "")
        ids = list(map(self._known.get, words))
        for new in [i for i, known in enumerate(ids) if known is None]:
            ids[new] = self._learn(words[new])
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder(path: str, kept_bytes: int = KEPT_BYTES) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(path, kept_bytes)
