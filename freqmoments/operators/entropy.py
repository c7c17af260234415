"""How evenly rows spread over keys, from rows drawn at random.

The entropy is the mean of ``log2(rows / count of the row's key)`` over all rows. So it can
be estimated from some rows, once the counts of their keys are known, and those are as
few as the rows drawn, however many keys there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_text
from freqmoments.operators.combine import one_row
from freqmoments.operators.params import check_sizes

#: Rows drawn, about.  The estimate is off by some hundredths of a bit at most.
DRAWS = 200_000


def hashed(key) -> Column:
    """64 bits that tell keys apart; NULL is one key, apart from the empty string."""
    return F.xxhash64(key_text(key).isNull(), key_text(key))


def drawn_keys(df: DataFrame, key="key", draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """``key_hash, draws``: the keys of about ``draws`` random rows of ``df`` (of all, if it
    has fewer), and how often each was drawn.  Store it before use: a task that is
    repeated may see its rows in another order, and then draws others."""
    check_sizes(draws=draws)
    some = df.filter(F.rand(seed) < draws / max(df.count(), 1))
    return some.groupBy(hashed(key).alias("key_hash")).agg(F.count(F.lit(1)).alias("draws"))


def entropy(df: DataFrame, drawn: DataFrame, key="key") -> DataFrame:
    """One row: ``n`` (rows, exact), ``entropy_estimate`` in bits, and ``evenness_estimate``, its
    share of the most that so many keys allow (NULL for fewer than two keys).

    ``drawn`` comes from ``drawn_keys`` of the same rows. It has a bounded number of rows of 16
    bytes and is broadcast, so tasks count only those keys."""
    hashes = df.select(hashed(key).alias("key_hash"))
    whole = hashes.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("key_hash", 0.01).alias("keys"))
    counts = hashes.join(F.broadcast(drawn), "key_hash").groupBy("key_hash", "draws").agg(F.count(F.lit(1)).alias("freq"))
    mean = counts.agg((F.sum(F.col("draws") * F.log2("freq")) / F.sum("draws")).alias("mean"))
    several = F.col("keys") > 1
    bits = F.when(several, F.greatest(F.log2("n") - F.col("mean"), F.lit(0.0))).otherwise(0.0)
    return one_row(whole, mean).select("n", bits.alias("entropy_estimate"), F.when(several, F.least(bits / F.log2("keys"), F.lit(1.0))).alias("evenness_estimate"))
