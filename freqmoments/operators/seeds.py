"""All three sketches of one frequency table for many seeds, in one pass.

The sketches hash a key alike for the same seed and index, so each hash is taken once
and serves all of them. Every task sketches its own keys; the parts are then merged
like any stored sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import HASH_BITS, key_text
from freqmoments.functions.many_hashes import Keys
from freqmoments.operators.params import check_sizes
from freqmoments.operators.tow import SIGNS_PER_HASH

#: The bits of every byte, the highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
#: Keys that are hashed together.  Their hashes for ten indexes fit in a processor core's own memory.
TOGETHER = 4000


def surely_above(k: int, distinct: int) -> int:
    """A number that the ``k`` smallest of ``distinct`` keys' hashes don't reach.  About
    ``2k + 200`` hashes lie below it; the chance that fewer than ``k`` do is below 1e-40."""
    return min((2 * k + 200) * (1 << HASH_BITS) // max(distinct, 1), 1 << HASH_BITS)


def sums_of_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row of hashes and each of the bits from the lowest on, the counts of the hashes that have it."""
    letters, counts = hashes.astype(">u8").view(np.uint8).reshape(*hashes.shape, 8), counts.astype(float)
    found = np.array([[np.bincount(row[:, i].astype(int), counts, 256) for i in range(8)] for row in letters])
    return (found @ BITS).reshape(len(hashes), -1)[:, ::-1][:, :SIGNS_PER_HASH].astype(np.int64)


def seed_sketches(
    freqs: DataFrame, distinct: int, seeds: int, k: int, trials: int, tidemark_trials: int, width: int, depth: int, key="key", freq="freq"
) -> DataFrame:
    """Parts of the sketches with seeds ``0..seeds-1`` of a frequency table with ``distinct``
    keys: ``kind`` ('kmv', 'tidemark' or 'tow'), the parameters of that kind, and its values
    (``trial, h``, ``trial, z`` or ``cell, z``).  ``kmv_merge``, ``tidemark_merge`` and
    ``tow_merge`` make sketches of them."""
    check_sizes(seeds=seeds, k=k, trials=trials, tidemark_trials=tidemark_trials, width=width, depth=depth)
    words = -(-width * depth // SIGNS_PER_HASH)
    limit = np.uint64(surely_above(k, distinct))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lowest = np.zeros((seeds, tidemark_trials), np.uint64)
        sums, total = np.zeros((seeds, words, SIGNS_PER_HASH), np.int64), 0
        for batch in (batch[at : at + TOGETHER] for batch in batches for at in range(0, len(batch), TOGETHER)):
            keys, counts, small = Keys(batch["key"]), batch["freq"].to_numpy(), []
            total += int(counts.sum())
            for seed in range(seeds):
                hashes = keys.hashes(seed, range(max(trials, tidemark_trials, words)))
                index, key = np.nonzero(hashes[:trials] < limit)
                small.append((np.full(len(index), seed), index, hashes[index, key].astype(np.int64)))
                marked = hashes[:tidemark_trials]
                ends = np.where(marked == 0, np.uint64(1 << HASH_BITS), marked & -marked)
                lowest[seed] = np.maximum(lowest[seed], ends.max(axis=1))
                sums[seed] += sums_of_bits(hashes[:words], counts)
            seed, at, value = (np.concatenate(column) for column in zip(*small))
            yield pd.DataFrame({"seed": seed, "at": at, "value": value, "kind": "kmv"})
        if total:
            z = np.log2(lowest.astype(float)).astype(np.int64)
            signed = (total - 2 * sums).reshape(seeds, -1)[:, : width * depth]
            for kind, values in (("tidemark", z), ("tow", signed)):
                seed, at = np.indices(values.shape).reshape(2, -1)
                yield pd.DataFrame({"seed": seed, "at": at, "value": values.ravel(), "kind": kind})

    rows = freqs.select(key_text(key).alias("key"), F.col(freq).cast("bigint").alias("freq"))
    found = rows.mapInPandas(sketch, "kind string, seed int, at int, value bigint")
    sizes = {"k": k, "width": width, "depth": depth}
    given = F.when(F.col("kind") == "kmv", trials).when(F.col("kind") == "tidemark", tidemark_trials).cast("int")
    return found.select(
        "kind", "seed", *[F.lit(size).cast("int").alias(name) for name, size in sizes.items()], given.alias("trials"),
        F.col("at").alias("trial"), F.col("at").alias("cell"), F.col("value").alias("h"), F.col("value").alias("z"),
    )
