"""Bottom-k (k minimum values) sketches for distinct counts.

Per trial ``t`` the sketch keeps the ``k`` smallest distinct values of
``key_hash(seed, t, key)`` over the distinct keys.  A trial with fewer than
``k`` values has seen every key and is exact; otherwise it estimates
``k / ((largest + 1) / 2^60)``.  The F0 estimate is the median over trials.

Sketch tables carry their parameters (``seed, k, trials, trial, h``) so that
stored sketches can be merged and estimated later.  Merging is a union
followed by the bottom-k of the union, which equals the sketch of the union
of the inputs.

Keys are de-duplicated first (one shuffle, with map-side partial aggregation, so
a hot key costs one row per task).  The smallest hashes are then ranked by a
window that Spark trims in every task before its shuffle (see ``bottom_k``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.functions.hashing import HASH_SPACE, key_hash, key_text
from freqmoments.functions.stats import median_of_sorted, sorted_values
from freqmoments.operators.exact import key_counts
from freqmoments.operators.params import check_sizes, guard_params

KMV_PARAMS = ("seed", "k", "trials")


#: Values that one ranked window keeps: the most for which Spark, by default, trims
#: a window's input in every task before the shuffle.
TRIMMED = 1000


def bottom_k(rows: DataFrame, k, by=()) -> DataFrame:
    """Distinct ``(*by, trial, h)`` rows holding, per ``(*by, trial)``, the ``k``
    smallest distinct ``h``.  ``rows`` may repeat values.  ``k`` is an integer or a
    column that depends on ``by`` alone (for merges of stored sketches).

    A ``k`` above ``TRIMMED`` is taken in two steps.  Hashes are first dealt to so
    many buckets that a quarter of ``TRIMMED`` of the ``k`` smallest are expected in
    each, and every bucket keeps its ``TRIMMED`` smallest.  The bucket is a hash of
    ``h``, so the chance that one holds more than that of the ``k`` smallest is below
    1e-270.  So no task ever sends more than ``4k + TRIMMED`` rows per group and
    trial, and a group of any size is spread over its buckets."""
    part = [*by, "trial"]
    if not isinstance(k, int) or k > TRIMMED:
        buckets = F.ceil((k if isinstance(k, Column) else F.lit(k)) * 4 / TRIMMED)
        rows = _smallest(rows.withColumn("_bucket", F.pmod(F.xxhash64("h"), buckets)), TRIMMED, [*part, "_bucket"])
    return _smallest(rows, k, part)


def _smallest(rows: DataFrame, k, part) -> DataFrame:
    ranked = rows.withColumn("_r", F.dense_rank().over(Window.partitionBy(*part).orderBy("h")))
    return ranked.filter(F.col("_r") <= k).select(*part, "h").distinct()


def _with_params(kept: DataFrame, seed: int, k: int, trials: int, by=()) -> DataFrame:
    return kept.select(
        *by,
        F.lit(seed).cast("int").alias("seed"),
        F.lit(k).cast("int").alias("k"),
        F.lit(trials).cast("int").alias("trials"),
        F.col("trial").cast("int").alias("trial"),
        F.col("h").cast("bigint").alias("h"),
    )


def hashed_trials(keys: DataFrame, key, trials: int, seed, by=()) -> DataFrame:
    """``(*by, trial, h)`` for every key row and trial 0..trials-1."""
    exploded = keys.select(*by, F.explode(F.sequence(F.lit(0), F.lit(trials - 1))).alias("trial"), key_text(key).alias("_key"))
    return exploded.select(*by, F.col("trial").cast("int").alias("trial"), key_hash(seed, F.col("trial"), F.col("_key")).alias("h"))


def kmv_sketch(
    df: DataFrame, key="key", k: int = 1024, trials: int = 5, seed: int = 42, by=(), freq: str | None = None, distinct: Column | None = None
) -> DataFrame:
    """Bottom-k sketch of the keys of ``df`` (per group ``by``): one row per
    retained hash with columns ``*by, seed, k, trials, trial, h``.  ``freq`` names
    the count column if ``df`` is a frequency table.

    Tasks sort the hashes of all their keys, unless ``distinct`` tells how many keys a
    row's group has.  Then hashes far above the ``k`` smallest are left out before:
    ``4k + TRIMMED`` are expected to stay, and the chance that fewer than ``k`` do is
    below 1e-270."""
    check_sizes(k=k, trials=trials)
    by = list(by)
    keys = key_counts(df, key, by, freq).select(*by, F.col("_k").alias("_key"))
    hashes = hashed_trials(keys, "_key", trials, seed, by)
    if distinct is not None:
        hashes = hashes.filter(F.col("h") * distinct.cast("double") <= HASH_SPACE * (4 * k + TRIMMED))
    kept = bottom_k(hashes, k, by)
    return _with_params(kept, seed, k, trials, by)


def kmv_merge(*sketches: DataFrame, by=(), k: int | None = None) -> DataFrame:
    """Sketch of the union of the sketched inputs; fails if parameters differ.

    ``k`` may name the sketches' size when it is known in advance, which lets
    Spark trim each task's rows before the shuffle; the job fails if the
    sketches carry another size."""
    by = list(by)
    rows = reduce(DataFrame.unionByName, [s.select(*by, *KMV_PARAMS, "trial", "h") for s in sketches])
    if k is not None:
        check_sizes(k=k)
    keyed = rows.select(*by, F.struct(*KMV_PARAMS).alias("_g"), "trial", "h")
    kept = bottom_k(keyed, F.col("_g.k") if k is None else k, [*by, "_g"])
    merged = kept.select(*by, *[F.col("_g")[p].alias(p) for p in KMV_PARAMS], "trial", "h")
    return guard_params(merged, KMV_PARAMS, by, **({} if k is None else {"k": k}))


def kmv_estimate(sketch: DataFrame, by=()) -> DataFrame:
    """Per trial: ``retained`` hashes and ``estimate``, exact below ``k``.

    An ungrouped sketch holds at most ``trials * k`` rows, so it is estimated in
    one partition without further shuffles."""
    by = list(by)
    if not by:
        sketch = sketch.coalesce(1)
    per_trial = sketch.groupBy(*by, "trial").agg(
        F.count(F.lit(1)).alias("retained"), F.max("h").alias("_max"), F.max("k").alias("_k")
    )
    scaled = F.col("_k").cast("double") / ((F.col("_max") + 1).cast("double") / F.lit(HASH_SPACE))
    estimate = F.when(F.col("retained") < F.col("_k"), F.col("retained").cast("double")).otherwise(scaled)
    return per_trial.select(*by, F.col("trial").cast("int").alias("trial"), "retained", estimate.alias("estimate"))


def median_estimate(estimates: DataFrame, by=(), name: str = "f0_estimate") -> DataFrame:
    """Median over trials (mean of the middle two for an even count); for an
    ungrouped input, one row holding 0.0 when there are no trials."""
    by = list(by)
    med = estimates.groupBy(*by).agg(median_of_sorted(sorted_values(F.col("estimate"))).alias(name))
    if not by:
        med = med.select(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
    return med


def kmv_f0(sketch: DataFrame, by=()) -> DataFrame:
    """F0 estimate of a stored or merged bottom-k sketch."""
    return median_estimate(kmv_estimate(sketch, by), by)


def bjkst_f0(df: DataFrame, key="key", k: int = 1024, trials: int = 5, seed: int = 42, by=()) -> DataFrame:
    """Bottom-k F0 estimate of the keys of ``df``: one row ``f0_estimate``."""
    return kmv_f0(kmv_sketch(df, key, k, trials, seed, by), by)


def kmv_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Jaccard, union and intersection estimates from two bottom-k sketches with
    equal parameters.  Per trial, U is the bottom-k of both; ``jaccard`` is the
    share of U present in both sketches."""
    tagged = a.select(*KMV_PARAMS, "trial", "h", F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*KMV_PARAMS, "trial", "h", F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    values = tagged.groupBy(*KMV_PARAMS, "trial", "h").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    values = guard_params(values, KMV_PARAMS)
    ranked = values.withColumn("_r", F.row_number().over(Window.partitionBy(*KMV_PARAMS, "trial").orderBy("h")))
    u = ranked.filter(F.col("_r") <= F.col("k"))
    per_trial = u.groupBy("trial").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(F.col("_a") * F.col("_b")).alias("i"),
        F.max("h").alias("_max"),
        F.max("k").alias("_k"),
    )
    jac = F.col("i").cast("double") / F.col("m")
    scaled = F.col("_k").cast("double") / ((F.col("_max") + 1).cast("double") / F.lit(HASH_SPACE))
    uni = F.when(F.col("m") < F.col("_k"), F.col("m").cast("double")).otherwise(scaled)
    trials = per_trial.select(jac.alias("j"), uni.alias("u"), (jac * uni).alias("x"))
    out = trials.agg(
        median_of_sorted(sorted_values(F.col("j"))).alias("jaccard"),
        median_of_sorted(sorted_values(F.col("u"))).alias("union_f0"),
        median_of_sorted(sorted_values(F.col("x"))).alias("intersection_f0"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("jaccard", "union_f0", "intersection_f0")])
