"""Cached encoding of byte-level BPE texts.

Byte-level BPE first splits a text into pre-tokens and never merges across them. A pre-token
starts before every space that follows a non-space and precedes one, so the pieces of a text
cut there can be encoded apart, and a piece seen before costs one dictionary look-up.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
_IRREGULAR = re.compile(r"\s (?!\S)")
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


_ALPHABET = byte_alphabet()


def spelled(data: bytes) -> str:
    """Bytes written in the byte alphabet."""
    return data.decode("latin-1").translate(_ALPHABET)


def needs_pattern(text: str) -> bool:
    """Whether the pieces of a text lie elsewhere than between its spaces."""
    return _IRREGULAR.search(text) is not None


def pieces(text: str) -> list[str]:
    """The text in pieces that a byte-level BPE tokenizer encodes independently of each other.

    Each piece but the first begins with a space, which is left out.
    """
    if needs_pattern(text):
        first, *rest = _BOUNDARY.split(text)
        return [first, *(x[1:] for x in rest)]
    return text.split(" ")


# ASCII marks that make one pre-token after a word. The apostrophe isn't one, as it may begin a contraction.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _spelled_words(piece: str) -> list[str]:
    """The pre-tokens of a piece in the byte alphabet; a word with marks after it needs no pattern."""
    word = piece[1:].rstrip(_MARKS)
    if piece[:1] == " " and word.isalpha():
        marks = piece[len(word) + 1 :]
        first = "\u0120" + (word if word.isascii() else spelled(word.encode()))
        return [first, marks] if marks else [first]
    return [spelled(x.encode()) for x in _SPLIT.findall(piece)]


class PieceEncoder:
    """Encodes texts through a cache of pieces.

    ``encode_many`` maps pre-tokens, spelled in the byte alphabet, to their ids as little-endian
    unsigned 32-bit integers. The first ``limit`` pieces stay in the cache, the frequent ones among
    them; later ones are encoded again for each group of texts.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self._encode_many, self._limit, self._cache = encode_many, limit, {}

    def encode_pieces(self, whole: list[str]) -> list[bytes]:
        """The ids of pieces with their spaces, past the cache."""
        split = [_spelled_words(x) for x in whole]
        unique = list({w for words in split for w in words})
        ids = dict(zip(unique, self._encode_many(unique)))
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        cache, out = self._cache, []
        for at in range(0, len(texts), 64):
            split = [pieces(x) for x in texts[at : at + 64]]
            firsts = [parts.pop(0) for parts in split]
            missing = [x for x in set().union(*split) if x not in cache]
            ids = self.encode_pieces([*firsts, *(" " + x for x in missing)])
            cache.update(zip(missing, ids[len(firsts) :]))
            out.extend(first + b"".join(map(cache.__getitem__, parts)) for first, parts in zip(ids, split))
            if len(cache) > self._limit:
                for x in missing:
                    del cache[x]
        return out
