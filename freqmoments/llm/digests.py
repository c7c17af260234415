"""Similarity digests of documents from their improbable features.

Every window of a text has an entropy. Windows whose entropy is rare in the corpus
are the telling ones: a window is a feature if it is the rarest in enough runs of
windows (Roussev, 2010). Features go into a chain of Bloom filters, and two digests
are compared by the bits that their filters share beyond what chance gives.

Shorter texts have shorter runs, and so more features for their length. A feature of
long runs is one of shorter runs too, so texts on either side of a step still agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in a window.
WINDOW = 16
#: Windows in a run, and from how many bytes of text on. A feature is the rarest in a quarter as many runs.
RUNS = {8: 0, 16: 256, 32: 512, 64: 1024}
#: Bits of a filter, bits set by one feature, and features in a filter.
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160
#: Bytes looked at together.
BLOCK = 131_072
#: Pairs of equal bytes that a window can hold, at most.
MOST_PAIRS = WINDOW * (WINDOW - 1) // 2
#: Bytes from a text's beginning that follow its end, so that a window and a run start at every byte.
AGAIN = WINDOW + max(RUNS) - 2


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For each window, how many pairs of its bytes are equal.

    This is its collision entropy in another scale: -log2((16 + 2 pairs) / 16**2).
    """
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for shift in range(1, WINDOW):
        same = (data[shift:] == data[:-shift]).view(np.uint8)
        ahead[:-shift] += same
        behind[shift:] += same
    first = behind[:WINDOW].sum(dtype=np.int64)
    change = behind[WINDOW:].astype(np.int32) - ahead[: len(data) - WINDOW]
    return np.concatenate(([first], first + np.cumsum(change)))


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in a row, each followed by its beginning, and where each starts (and the last ends)."""
    rings = [t + (t * (AGAIN // len(t) + 1))[:AGAIN] for t in texts]
    return np.frombuffer(b"".join(rings), np.uint8), np.cumsum([0, *map(len, rings)])


def groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `BLOCK` bytes together."""
    low, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text) + AGAIN
        if size >= BLOCK:
            yield low, at + 1
            low, size = at + 1, 0
    if low < len(texts):
        yield low, len(texts)


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each number of equal pairs by how few windows of all texts have it.

    The ranks are what digests of one corpus have in common: keep them to compare
    with later documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(MOST_PAIRS + 1, np.int64)
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"]]
            for low, high in groups(texts):
                data, _ = joined(texts[low:high])
                total += np.bincount(equal_pairs(data), minlength=MOST_PAIRS + 1)
        yield pd.DataFrame({"pairs": np.flatnonzero(total), "windows": total[total > 0]})

    some = docs.select(F.col(text).alias("text")).where("text != ''")
    found = some.mapInPandas(count, "pairs int, windows long").groupBy("pairs").agg(F.sum("windows").alias("windows")).toPandas()
    windows = np.zeros(MOST_PAIRS + 1, np.int64)
    windows[found["pairs"]] = found["windows"]
    rank = np.empty(MOST_PAIRS + 1, np.int64)
    rank[np.lexsort((np.arange(MOST_PAIRS + 1), windows))] = np.arange(MOST_PAIRS + 1)
    return rank


def features(data: np.ndarray, starts: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the 64-bit hash of each feature, in order of place."""
    rarest = rank[equal_pairs(data)] << 40 | np.arange(len(data) - WINDOW + 1)
    sizes = np.diff(starts) - AGAIN
    length = np.array(list(RUNS))[np.searchsorted(list(RUNS.values()), sizes, side="right") - 1]
    text_of = np.repeat(np.arange(len(sizes)), sizes + AGAIN)
    own_start = np.arange(len(data)) - starts[text_of] < sizes[text_of]
    at, runs, covered = [], [], 1
    for run in RUNS:
        while covered < run:
            rarest = np.minimum(rarest[:-covered], rarest[covered:])
            covered *= 2
        chosen = (own_start & (length == run)[text_of])[: len(rarest)]
        places, count = np.unique(rarest[chosen] & (1 << 40) - 1, return_counts=True)
        at.append(places)
        runs.append(count)
    order = np.argsort(np.concatenate(at))
    at, runs = np.concatenate(at)[order], np.concatenate(runs)[order]
    own = text_of[at]
    most = np.zeros(len(sizes), np.int64)
    np.maximum.at(most, own, runs)
    chosen = at[runs >= np.minimum(length[own] // 4, most[own])]
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].copy().view("<u8")
    state = np.zeros(len(chosen), np.uint64)
    for word in words.T:
        state = (state ^ word) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(32)
    return text_of[chosen], state


def digest_all(texts: list[bytes], rank: np.ndarray) -> list[str]:
    """The digest of each text, as the hex digits of its filters ('' for an empty text)."""
    out = [""] * len(texts)
    full = [i for i, t in enumerate(texts) if t]
    some = [texts[i] for i in full]
    for low, high in groups(some):
        data, starts = joined(some[low:high])
        own, hashes = features(data, starts, rank)
        # Equal features of a text count once, where they come first.
        _, first = np.unique(np.stack((own.astype(np.uint64), hashes)), axis=1, return_index=True) if len(own) else (None, own)
        first.sort()
        own, hashes = own[first], hashes[first]
        counts = np.bincount(own, minlength=high - low)
        filters = -(-counts // FILTER_FEATURES)
        offsets = np.cumsum([0, *filters])
        place = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        bits = np.zeros((offsets[-1], FILTER_BITS), bool)
        for k in range(FEATURE_BITS):
            bits[offsets[own] + place // FILTER_FEATURES, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
        packed = np.packbits(bits, axis=1)
        for i in range(high - low):
            out[full[low + i]] = packed[offsets[i] : offsets[i + 1]].tobytes().hex()
    return out


def digests(text: Column, rank: np.ndarray) -> Column:
    """String column: the digest of each text. Null counts as empty, which has the digest ''."""

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(digest_all([(t or "").encode("utf-8", "replace") for t in texts], rank), dtype=object)

    return apply(text)


def compare(a: str, b: str) -> float:
    """Likeness of two digests from 0 to 1: each filter of the shorter one against the
    best of the other, weighted by its bits. Two empty texts are alike."""
    if a == b or not a or not b:
        return float(a == b)
    few, many = (np.frombuffer(bytes.fromhex(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=len))
    size = np.bitwise_count(many).sum(1, dtype=np.int64)
    total = weight = 0.0
    for own in few:
        bits = int(np.bitwise_count(own).sum())
        shared = np.bitwise_count(many & own).sum(1, dtype=np.int64)
        chance = size * bits / FILTER_BITS
        most = np.minimum(size, bits)
        total += bits * float(np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1).max())
        weight += bits
    return total / weight


def likeness(a: Column, b: Column) -> Column:
    """Double column: `compare` of two digest columns; null with a null."""

    @F.pandas_udf("double")
    def apply(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else compare(x, y) for x, y in zip(left, right)], dtype=float)

    return apply(a, b)
