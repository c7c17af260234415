"""Plain-Python versions of the estimators, for checking jobs without SQL."""

from __future__ import annotations

import hashlib
import statistics
from collections import Counter

SPACE = 2**60


def key_hash(seed: int, index: int, key) -> int:
    text = f"{seed}:{index}" if key is None else f"{seed}:{index}:{key}"
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def median(values):
    values = sorted(values)
    n = len(values)
    if n == 0:
        return None
    return values[n // 2] if n % 2 else (values[n // 2 - 1] + values[n // 2]) / 2


def bjkst(keys, k: int, trials: int, seed: int) -> float:
    distinct = set(keys)
    ests = []
    for t in range(trials):
        hs = sorted({key_hash(seed, t, x) for x in distinct})[:k]
        if not hs:
            continue
        ests.append(float(len(hs)) if len(hs) < k else k / ((hs[-1] + 1) / SPACE))
    return median(ests) or 0.0


def tidemark(keys, trials: int, seed: int) -> float:
    distinct = set(keys)
    if not distinct:
        return 0.0
    regs = []
    for t in range(trials):
        best = 0
        for x in distinct:
            h = key_hash(seed, t, x)
            best = max(best, 60 if h == 0 else (h & -h).bit_length() - 1)
        regs.append(best)
    return 2.0 ** (sorted(regs)[trials // 2] + 0.5)


def tow(keys, width: int, depth: int, seed: int) -> int:
    freqs = Counter(keys)
    if not freqs:
        return 0
    cells = width * depth
    z = [0] * cells
    for x, f in freqs.items():
        for w in range((cells + 59) // 60):
            h = key_hash(seed, w, x)
            for b in range(60):
                c = w * 60 + b
                if c < cells:
                    z[c] += f * (1 - 2 * ((h >> b) & 1))
    sums = sorted(sum(z[r * width + i] ** 2 for i in range(width)) for r in range(depth))
    if depth % 2:
        return sums[depth // 2] // width
    return (sums[depth // 2 - 1] + sums[depth // 2]) // (2 * width)


def exact_f0(keys) -> int:
    return len(set(keys))


def exact_f2(keys) -> int:
    return sum(f * f for f in Counter(keys).values())


def spread(ratios):
    return statistics.mean(ratios), statistics.stdev(ratios), min(ratios), max(ratios)
