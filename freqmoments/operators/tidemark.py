"""Tidemark sketches for distinct counts.

Register ``z_t`` holds the largest number of trailing zero bits of
``key_hash(seed, t, key)`` over the keys (60 for a hash of 0).  The estimate is
``2^(z + 0.5)`` for the register at index ``trials div 2`` of the ascending
order: the upper median, never an average.

``max`` ignores repeats, so registers can be built without de-duplicating keys
(``preaggregate=False``: only the registers are shuffled, which suits nearly
unique keys); with ``preaggregate=True`` each distinct key is hashed once.
Merging takes the element-wise maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_hash, key_text, trailing_zeros
from freqmoments.functions.stats import sorted_values
from freqmoments.operators.exact import key_counts
from freqmoments.operators.params import check_sizes, guard_params

TIDEMARK_PARAMS = ("seed", "trials")


def tidemark_sketch(
    df: DataFrame, key="key", trials: int = 10, seed=42, preaggregate: bool = True, by=(), freq: str | None = None
) -> DataFrame:
    """One register per trial (per group ``by``): ``*by, seed, trials, trial, z``.
    ``seed`` may be an integer or an integer column (one sketch per seed).
    ``freq`` names the count column if ``df`` is a frequency table."""
    check_sizes(trials=trials)
    by = list(by)
    if preaggregate:
        keys = key_counts(df, key, by, freq).select(*by, F.col("_k").alias("_key"))
    else:
        keys = df.select(*by, key_text(key).alias("_key"))
    rows = keys.select(*by, F.explode(F.sequence(F.lit(0), F.lit(trials - 1))).alias("trial"), "_key")
    hashed = rows.select(*by, F.col("trial").cast("int").alias("trial"), key_hash(seed, F.col("trial"), F.col("_key")).alias("_h"))
    regs = hashed.groupBy(*by, "trial").agg(F.max(trailing_zeros(F.col("_h"))).alias("z"))
    seed_col = F.lit(seed) if isinstance(seed, int) else seed
    return regs.select(
        *by,
        seed_col.cast("int").alias("seed"),
        F.lit(trials).cast("int").alias("trials"),
        "trial",
        F.col("z").cast("int").alias("z"),
    )


def tidemark_merge(*sketches: DataFrame, by=()) -> DataFrame:
    """Registers of the union of the sketched inputs; fails if parameters differ."""
    by = list(by)
    rows = reduce(DataFrame.unionByName, [s.select(*by, *TIDEMARK_PARAMS, "trial", "z") for s in sketches])
    merged = rows.groupBy(*by, *TIDEMARK_PARAMS, "trial").agg(F.max("z").cast("int").alias("z"))
    return guard_params(merged, TIDEMARK_PARAMS, by)


def tidemark_f0_from_sketch(sketch: DataFrame, by=(), name: str = "f0_estimate") -> DataFrame:
    """``2^(z + 0.5)`` for the register at index ``trials div 2`` of the ascending
    order (per group ``by``); for an ungrouped input, 0.0 when there are none."""
    by = list(by)
    if not by:
        sketch = sketch.coalesce(1)
    regs = sketch.groupBy(*by).agg(sorted_values(F.col("z")).alias("_zs"), F.max("trials").alias("_t"))
    z = F.get(F.col("_zs"), F.floor(F.col("_t") / 2).cast("int"))
    out = regs.select(*by, F.pow(F.lit(2.0), z + F.lit(0.5)).alias(name))
    if not by:
        out = out.select(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
    return out


def tidemark_f0(df: DataFrame, key="key", trials: int = 10, seed: int = 42, preaggregate: bool = True, by=()) -> DataFrame:
    """Tidemark F0 estimate of the keys of ``df``: one row ``f0_estimate``."""
    return tidemark_f0_from_sketch(tidemark_sketch(df, key, trials, seed, preaggregate, by), by)
