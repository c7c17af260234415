"""Exact frequency moments.

``f(x)`` is the number of rows holding key ``x``.  F0 counts the keys with
``f(x) > 0`` and F2 sums ``f(x)^2``, the size of the table's self-join on the
key.  NULL is one key, apart from the empty string.  Every aggregation is a
partial (map-side) plus final hash aggregate, so a hot key costs one row per
task in the shuffle.  Squares are taken in decimal so sums cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.functions.hashing import as_column

COUNT_TYPE = "decimal(19,0)"
MOMENT_TYPE = "decimal(38,0)"


def square_sum(freq) -> Column:
    """Aggregate: exact sum of squares of a count column, as decimal(38,0)."""
    f = as_column(freq).cast(COUNT_TYPE)
    return F.sum(f * f).cast(MOMENT_TYPE)


def key_counts(df: DataFrame, key="key", by=(), freq: str | None = None) -> DataFrame:
    """Rows per key taken as hashed text: ``*by, _k, _n``.  Every sketch of raw
    rows starts from this one aggregate, so sketches and exact values of the same
    input share one scan and one shuffle.  The filter, which every row passes,
    keeps the count where only keys are read: else the plans would differ.
    With ``freq``, ``df`` is a frequency table: each row stands for so many."""
    from freqmoments.functions.hashing import key_text

    rows = F.count(F.lit(1)) if freq is None else F.sum(freq).cast("bigint")
    return df.groupBy(*by, key_text(key).alias("_k")).agg(rows.alias("_n")).filter("_n > 0")


def key_frequencies(df: DataFrame, key="key", by=(), name: str = "key") -> DataFrame:
    """One row per distinct key (within each group ``by``): the key and ``freq``."""
    return df.groupBy(*by, as_column(key).alias(name)).agg(F.count(F.lit(1)).alias("freq"))


def exact_f0(df: DataFrame, key="key") -> DataFrame:
    """One row: ``f0``, the number of distinct keys; NULL counts as one key."""
    return df.select(as_column(key).alias("key")).distinct().agg(F.count(F.lit(1)).alias("f0"))


def exact_f2(df: DataFrame, key="key") -> DataFrame:
    """One row: ``f2``, the sum of squared key frequencies; 0 for no rows."""
    freqs = key_frequencies(df, key)
    return freqs.agg(F.coalesce(square_sum("freq"), F.lit(0).cast(MOMENT_TYPE)).alias("f2"))


def moments_from_frequencies(freqs: DataFrame, by=()) -> DataFrame:
    """``n``, ``f0`` and ``f2`` from a frequency table (per group ``by``)."""
    aggs = [
        F.sum("freq").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("f0"),
        square_sum("freq").alias("f2"),
    ]
    out = freqs.groupBy(*by).agg(*aggs)
    if not by:
        out = out.select(
            F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
            "f0",
            F.coalesce("f2", F.lit(0).cast(MOMENT_TYPE)).alias("f2"),
        )
    return out


def exact_moments(df: DataFrame, key="key", by=()) -> DataFrame:
    """Row count ``n``, distinct keys ``f0`` and self-join size ``f2`` (per group
    ``by``; one row of zeros for an empty ungrouped input)."""
    return moments_from_frequencies(key_frequencies(df, key, by), by)


def frequency_of_frequencies(df: DataFrame, key="key") -> DataFrame:
    """One row per frequency value ``freq`` with ``keys``, how many keys have it."""
    freqs = key_frequencies(df, key)
    return freqs.groupBy("freq").agg(F.count(F.lit(1)).alias("keys"))


def top_keys(df: DataFrame, key="key", n: int = 100, name: str = "key") -> DataFrame:
    """The ``n`` most frequent keys: ``rank`` from 1, key, ``freq``, ``row_share``
    (freq / rows) and ``f2_share`` (freq^2 / F2).  Ties go to the smaller key in
    code-point order, NULL last."""
    return top_from_frequencies(key_frequencies(df, key, name=name), n, name)


def top_from_frequencies(freqs: DataFrame, n: int = 100, name: str = "key") -> DataFrame:
    """``top_keys`` from a frequency table (``name, freq``).  The top ``n`` is a
    bounded top-k (per-task top ``n``, then one small merge), not a full sort."""
    from freqmoments.operators.combine import attach

    order = [F.col("freq").desc(), F.col(name).asc_nulls_last()]
    top = freqs.orderBy(*order).limit(n)
    totals = freqs.agg(F.sum("freq").alias("_rows"), square_sum("freq").alias("_f2"))
    ranked = attach(top, totals).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    f = F.col("freq").cast("double")
    return ranked.select(
        "rank",
        name,
        "freq",
        (f / F.col("_rows")).alias("row_share"),
        (f * f / F.col("_f2").cast("double")).alias("f2_share"),
    )


def _tagged_frequencies(a: DataFrame, a_key, b: DataFrame, b_key) -> DataFrame:
    """Per key, the frequency in ``a`` and in ``b`` (0 when absent), from one
    aggregation over both inputs stacked; no join."""
    left = a.select(as_column(a_key).alias("key"), F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    right = b.select(as_column(b_key).alias("key"), F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    return left.unionByName(right).groupBy("key").agg(
        F.sum("_a").cast("bigint").alias("fa"), F.sum("_b").cast("bigint").alias("fb")
    )


def _joined_rows(fa, fb) -> Column:
    """The rows that a key produces in the equi-join, as decimal(38,0)."""
    return (F.col(fa).cast(COUNT_TYPE) * F.col(fb).cast(COUNT_TYPE)).cast(MOMENT_TYPE)


def join_size(a: DataFrame, a_key, b: DataFrame, b_key) -> DataFrame:
    """One row: ``join_size``, the row count of the equi-join of ``a`` and ``b`` on
    their keys with NULL matching NULL, i.e. the sum of ``fa(x) * fb(x)``."""
    both = _tagged_frequencies(a, a_key, b, b_key)
    total = F.sum(_joined_rows("fa", "fb")).cast(MOMENT_TYPE)
    return both.agg(F.coalesce(total, F.lit(0).cast(MOMENT_TYPE)).alias("join_size"))


def join_skew(a: DataFrame, a_key, b: DataFrame, b_key, n: int = 100) -> DataFrame:
    """The ``n`` keys that produce most rows in the equi-join of ``a`` and ``b``:
    ``rank`` from 1, ``key``, ``fa``, ``fb``, ``pairs``, ``join_share`` and
    ``running_share``.  The join itself is never made.  Ties go to the smaller
    key in code-point order, NULL last."""
    from freqmoments.operators.combine import attach

    both = _tagged_frequencies(a, a_key, b, b_key).filter("fa > 0 and fb > 0")
    both = both.withColumn("pairs", _joined_rows("fa", "fb"))
    order = [F.col("pairs").desc(), F.col("key").asc_nulls_last()]
    top = attach(both.orderBy(*order).limit(n), both.agg(F.sum("pairs").cast("double").alias("_total")))
    placed = Window.orderBy(*order)
    share = F.col("pairs").cast("double") / F.col("_total")
    running = F.sum("pairs").over(placed.rowsBetween(Window.unboundedPreceding, 0)).cast("double") / F.col("_total")
    return top.select(
        F.row_number().over(placed).cast("int").alias("rank"), "key", "fa", "fb", "pairs",
        share.alias("join_share"), running.alias("running_share"),
    )


def key_overlap(a: DataFrame, a_key, b: DataFrame, b_key) -> DataFrame:
    """One row comparing the distinct keys A of ``a`` and B of ``b``: ``a_f0``,
    ``b_f0``, ``both`` (|A and B|), ``either`` (|A or B|) and ``jaccard``."""
    both = _tagged_frequencies(a, a_key, b, b_key)
    in_a = (F.col("fa") > 0).cast("bigint")
    in_b = (F.col("fb") > 0).cast("bigint")
    agg = both.agg(
        F.coalesce(F.sum(in_a), F.lit(0)).cast("bigint").alias("a_f0"),
        F.coalesce(F.sum(in_b), F.lit(0)).cast("bigint").alias("b_f0"),
        F.coalesce(F.sum(in_a * in_b), F.lit(0)).cast("bigint").alias("both"),
        F.count(F.lit(1)).alias("either"),
    )
    return agg.withColumn("jaccard", F.try_divide(F.col("both").cast("double"), F.col("either").cast("double")))
