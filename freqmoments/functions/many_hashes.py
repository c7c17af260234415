"""The key hash of ``hashing`` for many keys at once, in numpy.

Inside a task, thousands of short texts go through the steps of MD5 together, which
takes a fraction of the time of hashing them one by one. Results are the same.
"""

from __future__ import annotations

from hashlib import md5
from math import floor, sin

import numpy as np

ADDED = np.array([floor(abs(sin(i + 1)) * 2**32) for i in range(64)], np.uint32)
TURNS = [[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]]
WORDS = [(a * i + b) % 16 for a, b in ((1, 0), (5, 1), (3, 5), (7, 0)) for i in range(16)]
START = np.array([0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476], np.uint32)
#: Bytes that fit in one block of MD5, and those of them that a seed and an index may take.
BLOCK, PREFIX = 55, 24


def first_half(added: list[np.ndarray], prefixes: np.ndarray) -> np.ndarray:
    """The first 64 bits of the MD5 of blocks: a row for each prefix, a column for each key.

    ``added`` is what each step adds for the keys, and ``prefixes`` has the first words of
    the prefixes.  A block is the sum of both, as they fill different bytes."""
    a, b, c, d = (np.full((len(prefixes), added[0].size), value) for value in START)
    begun = set(np.flatnonzero(prefixes.any(axis=0)).tolist())
    mixed, turned = np.empty_like(a), np.empty_like(a)
    for step in range(64):
        part = step // 16
        if part == 0:  # d ^ (b & (c ^ d))
            np.bitwise_xor(c, d, out=mixed)
            mixed &= b
            mixed ^= d
        elif part == 1:  # c ^ (d & (b ^ c))
            np.bitwise_xor(b, c, out=mixed)
            mixed &= d
            mixed ^= c
        elif part == 2:
            np.bitwise_xor(b, c, out=mixed)
            mixed ^= d
        else:
            np.bitwise_not(d, out=mixed)
            mixed |= b
            mixed ^= c
        a += mixed
        a += added[step]
        if WORDS[step] in begun:
            a += prefixes[:, WORDS[step], None]
        turn = TURNS[part][step % 4]
        np.right_shift(a, 32 - turn, out=turned)
        a <<= turn
        a |= turned
        a += b
        a, b, c, d = d, a, b, c
    return (a + START[0]).byteswap().astype(np.uint64) << np.uint64(32) | (b + START[1]).byteswap()


class Keys:
    """Keys (texts, or None) that are hashed for many seeds and indexes."""

    def __init__(self, keys) -> None:
        self.texts = [None if key is None else key.encode("utf-8", "replace") for key in keys]
        sizes = np.array([BLOCK if text is None else len(text) for text in self.texts])
        self.apart = np.flatnonzero(sizes > BLOCK - PREFIX)  # too long for one block, or no text at all
        short = [b"" if text is None or len(text) > BLOCK - PREFIX else text for text in self.texts]
        self.sizes = np.array([len(text) for text in short], np.uint32)
        ended = np.array([text + b"\x80" for text in short], f"S{BLOCK - PREFIX + 1}")
        self.letters = ended.view(np.uint8).reshape(len(short), -1)
        self.blocks: dict[int, list[np.ndarray]] = {}

    def added(self, at: int) -> list[np.ndarray]:
        """What each step of MD5 adds for keys that begin at byte ``at``: its constant and a word of the block."""
        if at not in self.blocks:
            whole = np.zeros((len(self.sizes), 64), np.uint8)
            whole[:, at : at + self.letters.shape[1]] = self.letters
            words = np.ascontiguousarray(whole.view("<u4").T)
            words[14] = (self.sizes + np.uint32(at)) * np.uint32(8)
            filled = words.any(axis=1)
            self.blocks[at] = [words[word] + ADDED[step] if step == 0 or filled[word] else ADDED[step] for step, word in enumerate(WORDS)]
        return self.blocks[at]

    def hashes(self, seed: int, index) -> np.ndarray:
        """``key_hash(seed, index, key)`` of every key; a row for each index if several are given."""
        prefixes = [f"{seed}:{i}:".encode() for i in np.atleast_1d(index)]
        sizes = np.array([len(prefix) for prefix in prefixes])
        found = np.empty((len(prefixes), len(self.texts)), np.uint64)
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            padded = b"".join(prefixes[i].ljust(PREFIX, b"\0") for i in alike)
            found[alike] = first_half(self.added(size), np.frombuffer(padded, "<u4").reshape(len(alike), -1))
        for row, prefix in zip(found, prefixes):
            for i in self.apart:
                text = prefix[:-1] if self.texts[i] is None else prefix + self.texts[i]
                row[i] = int.from_bytes(md5(text).digest()[:8], "big")
        return found.reshape(*np.shape(index), -1) >> np.uint64(4)
