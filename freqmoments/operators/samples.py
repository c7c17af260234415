"""Samples of two tables that tell the size of their join under any filter.

Both samples choose keys by the same hash, so a key that is rare in either table is
still found in both or in neither. Frequent keys are likelier to be chosen and the
most frequent ones always are; of a chosen key, some rows are kept whole. What a
filter lets through of them stands for the key's other rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_text
from freqmoments.operators.params import check_sizes

#: Keys in a sample, about, and rows that are shared out among them by frequency.
KEYS, ROWS = 50_000, 400_000
#: Rows kept of a chosen key, at least (all, if it has fewer).
FEWEST = 16
#: Columns that a sample has besides the table's own.
KEY, FREQUENCY, CHANCE = "_key", "_frequency", "_chance"


def share(seed: int, *columns) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / float(1 << 53)


def join_sample(rows: DataFrame, key: str, keys: int = KEYS, kept: int = ROWS, seed: int = 42) -> DataFrame:
    """Whole rows of about ``keys`` keys, with the columns ``KEY`` (the key's hash),
    ``FREQUENCY`` (how many rows the table has of it) and ``CHANCE`` (of being chosen).

    It has about ``kept + FEWEST * keys`` rows at most, however large the table.
    NULL is a key. Keys are told apart by 64 bits. Only the chosen keys' hashes and
    counts, of that bounded number, are broadcast."""
    check_sizes(keys=keys, kept=kept)
    rows = rows.withColumn(KEY, F.xxhash64(key_text(key)))
    counts = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias(FREQUENCY))
    total = rows.count()
    chosen = counts.withColumn(CHANCE, F.least(F.lit(1.0), F.col(FREQUENCY) * (keys / max(total, 1))))
    chosen = chosen.filter(share(seed, KEY) < F.col(CHANCE))
    some = rows.join(F.broadcast(chosen), KEY)
    rate = F.greatest(F.lit(kept / max(total, 1)), FEWEST / F.col(FREQUENCY))
    own = [c for c in rows.columns if c != KEY]
    return some.filter(share(seed + 1, *own) < rate)


def join_sizes(left: DataFrame, right: DataFrame, filters: Mapping[str, tuple[Column | None, Column | None]]) -> DataFrame:
    """``filter, join_estimate``: for each of ``filters`` (a condition on the left and on the
    right table, or None), about how many pairs of rows with the same key pass it.

    ``left`` and ``right`` are samples made with the same seed; the tables aren't read."""

    def passing(sample: DataFrame, side: int) -> DataFrame:
        scale = F.first(FREQUENCY) / F.count(F.lit(1))
        ones = [F.lit(1) if both[side] is None else F.when(both[side], 1).otherwise(0) for both in filters.values()]
        return sample.groupBy(KEY).agg(F.first(CHANCE).alias(f"c{side}"), *((F.sum(one) * scale).alias(f"n{side}_{i}") for i, one in enumerate(ones)))

    pairs = passing(left, 0).join(passing(right, 1), KEY)
    # A key is in both samples with the smaller of its two chances.
    sums = [F.sum(F.col(f"n0_{i}") * F.col(f"n1_{i}") / F.least("c0", "c1")) for i in range(len(filters))]
    found = pairs.agg(F.array(*(F.coalesce(s, F.lit(0.0)) for s in sums)).alias("_n"))
    named = F.arrays_zip(F.array(*map(F.lit, filters)).alias("filter"), F.col("_n").alias("join_estimate"))
    return found.select(F.inline(named))
