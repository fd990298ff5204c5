"""Byte-level BPE of many texts at once, through a table of words held in arrays.

Most of a corpus is words seen before. The words of a group of texts are found, hashed and looked up
with array operations; only new ones are encoded one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tidemark.llm.pretokens import PieceEncoder, needs_pattern

#: Characters of text handled at a time. A longer text is encoded by itself.
GROUP_CHARS = 1_500_000
#: Two hashes of 64 bits tell words of up to this many bytes apart; texts with longer ones are encoded by themselves.
WORD_BYTES = 256
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class _Hashes:
    """Polynomial hashes of slices of a byte array, from running sums."""

    def __init__(self, base: int):
        self._bases = [base, pow(base, -1, 1 << 64)]
        self._powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._powers[0]) < len(data):
            for k, base in enumerate(self._bases):
                steps = np.full(len(data) * 5 // 4, base, np.uint64)
                steps[0] = 1
                self._powers[k] = np.cumprod(steps, dtype=np.uint64)
        powers, inverses = self._powers
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
        return (sums[ends] - sums[starts]) * inverses[starts]


class WordTable:
    """Encodes texts with ``encode_many``, which maps pre-tokens to their ids (see ``PieceEncoder``).

    The first ``limit`` words stay in the table, the frequent ones among them.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], limit: int = 1_500_000):
        self._single, self._limit = PieceEncoder(encode_many, limit=50_000), limit
        self._hashes = [_Hashes(base) for base in BASES]
        self._keys, self._checks = np.empty(0, np.uint64), np.empty(0, np.uint64)
        self._starts, self._counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(texts)
        alone, group, size = [], [], 0
        for k, text in enumerate(texts):
            if len(text) > GROUP_CHARS or needs_pattern(text):
                alone.append(k)
                continue
            group.append(k)
            size += len(text)
            if size > GROUP_CHARS:
                alone += self._encode_group(texts, group, out)
                group, size = [], 0
        if group:
            alone += self._encode_group(texts, group, out)
        for k in alone:
            out[k] = self._single.encode([texts[k]])[0]
        return out

    def _encode_group(self, texts: list[str], group: list[int], out: list[bytes]) -> list[int]:
        """Encode the texts of a group into ``out``; returns those that must be encoded by themselves."""
        data = (" ".join([texts[k] for k in group]) + " ").encode()
        raw = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(raw == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        firsts = np.cumsum([0, *(texts[k].count(" ") + 1 for k in group)])
        keys, checks = (h.of(raw, starts, ends) for h in self._hashes)
        unique, at, back = np.unique(keys, return_index=True, return_inverse=True)
        long = np.flatnonzero((ends - starts > WORD_BYTES) | (checks[at][back] != checks))
        alone = set((np.searchsorted(firsts, long, "right") - 1).tolist())

        place = np.searchsorted(self._keys, unique)
        known = place < len(self._keys)
        known[known] = (self._keys[place[known]] == unique[known]) & (self._checks[place[known]] == checks[at][known])
        new = np.flatnonzero(~known & (ends[at] - starts[at] <= WORD_BYTES))
        words = [data[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
        begins = [texts[k].split(" ", 1)[0] for k in group]
        made = self._single.encode_pieces([*begins, *(" " + w for w in words)])
        heads, made = made[: len(group)], made[len(group) :]

        word_starts, word_counts = np.zeros(len(unique), np.int64), np.zeros(len(unique), np.int64)
        word_starts[known], word_counts[known] = self._starts[place[known]], self._counts[place[known]]
        new_counts = np.array([len(x) // 4 for x in made], np.int64)
        word_counts[new] = new_counts
        word_starts[new] = len(self._ids) + np.cumsum(new_counts) - new_counts
        ids = np.concatenate([self._ids, np.frombuffer(b"".join(made), "<u4")])
        if len(self._keys) < self._limit:
            self._ids = ids
            for name, values in (("_keys", unique), ("_checks", checks[at]), ("_starts", word_starts), ("_counts", word_counts)):
                setattr(self, name, np.insert(getattr(self, name), place[new], values[new]))

        counts = word_counts[back]
        # The first word of a text has no space before it.
        counts[firsts[:-1]] = 0
        total = np.concatenate([[0], np.cumsum(counts)])
        tokens = ids[np.repeat(word_starts[back] - total[:-1], counts) + np.arange(total[-1])]
        for k, head, a, b in zip(group, heads, total[firsts[:-1]].tolist(), total[firsts[1:]].tolist()):
            out[k] = head + tokens[a:b].tobytes()
        return [group[k] for k in alone]
