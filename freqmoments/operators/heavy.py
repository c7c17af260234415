"""Frequent keys with guaranteed bounds on their counts.

Every task keeps a summary of fixed size (Misra and Gries, 1982): counts of the most
frequent keys, and by how much they may be too low. Summaries add up without losing
the guarantee (Agarwal and others, 2012), whatever the order of the rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_text
from freqmoments.operators.params import check_sizes

#: Keys in a summary: counts are too low by less than the number of rows divided by this.
COUNTERS = 20_000
#: Summaries merged by one task, and rounds of merging before the rest comes together.
MERGED, ROUNDS = 32, 3
#: A summary is a row per key (``low``, a count that the key has at least) and one row
#: without ``low`` that holds how many ``rows`` it covers and how much counts may lack (``error``).
SUMMARY_SCHEMA = "part bigint, key string, low bigint, error bigint, rows bigint"


def trimmed(counts: Counter, size: int) -> int:
    """Lowers all counts so far that at most ``size`` keys stay, and returns by how much."""
    if len(counts) <= size:
        return 0
    least = sorted(counts.values(), reverse=True)[size]
    for key in [k for k, n in counts.items() if n <= least]:
        del counts[key]
    for key in counts:
        counts[key] -= least
    return least


def summary(part: int, counts: Counter, error: int, rows: int) -> pd.DataFrame:
    frame = pd.DataFrame({"part": part, "key": [*counts, None], "low": [*counts.values(), None], "error": None, "rows": None}, dtype=object)
    frame.loc[len(counts), ["error", "rows"]] = error, rows
    return frame


def key_summary(df: DataFrame, key="key", counters: int = COUNTERS) -> DataFrame:
    """One summary (``SUMMARY_SCHEMA``) of the keys of ``df``; NULL is a key.

    Merging takes place in rounds of ``MERGED`` summaries, so a task reads a bounded
    number of rows however many tasks there were: a million of them after ``ROUNDS``
    rounds leave about ``MERGED`` summaries for the last one."""
    check_sizes(counters=counters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, error, rows, part = Counter(), 0, 0, 0
        for batch in batches:
            counts.update(batch["key"].tolist())
            error += trimmed(counts, counters)
            rows, part = rows + len(batch), int(batch["part"].iloc[0]) if len(batch) else part
        if rows:
            yield summary(part, counts, error, rows)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        whole, counts = group[group["low"].isna()], Counter()
        for key, low in group[group["low"].notna()][["key", "low"]].itertuples(index=False):
            counts[key] += int(low)
        error = trimmed(counts, counters)
        return summary(int(group["part"].iloc[0]) // MERGED, counts, error + int(whole["error"].sum()), int(whole["rows"].sum()))

    parts = df.select(key_text(key).alias("key"), F.spark_partition_id().alias("part")).mapInPandas(count, SUMMARY_SCHEMA)
    for _ in range(ROUNDS):
        parts = parts.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(merge, SUMMARY_SCHEMA)
    return parts.groupBy().applyInPandas(merge, SUMMARY_SCHEMA)


def heavy_keys(df: DataFrame, key="key", one_in: int = 1000, counters: int = COUNTERS, name: str = "key") -> DataFrame:
    """``key, freq_low, freq_high`` of every key whose count may reach a ``one_in``-th of
    the rows; the true count always lies between the two."""
    if counters <= one_in:
        raise ValueError("a summary needs more counters than there can be frequent keys")
    found = key_summary(df, key, counters)
    lists = found.agg(F.max("rows").alias("n"), F.max("error").alias("e"), F.collect_list(F.when(F.col("low").isNotNull(), F.struct("key", "low"))).alias("k"))
    rows = lists.select("n", "e", F.explode("k").alias("k")).select(F.col("k.key").alias(name), F.col("k.low").alias("freq_low"), (F.col("k.low") + F.col("e")).alias("freq_high"), "n")
    return rows.filter(F.col("freq_high") * one_in >= F.col("n")).drop("n")
