"""Distinct keys over time, from counters of fixed number that rows can leave again.

A key's hash names one of ``REGISTERS`` registers and a rank, each rank half as likely
as the one before (Flajolet and others, 2007). Instead of the largest rank alone, a
register counts the rows of every rank. Rows are counted in and, when they are
withdrawn or grow too old, out again; the largest rank with rows left tells how many
keys there are (by the estimator of Ertl, 2017). Counters of separate inputs add up.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_hash, trailing_zeros

#: Registers; the estimates' standard error is about 1.04 / sqrt(REGISTERS), 1.6 %.
REGISTERS = 4096
#: Registers whose history one task follows together.
TOGETHER = 64
CHANGES_SCHEMA = "at bigint, register int, rank int, change bigint"
#: Doublings after which the share of empty registers, below 1, has no weight left.
DOUBLINGS = 20


def cell(key, seed: int = 42) -> Column:
    """``register`` and ``rank`` of a key; NULL is a key."""
    h = key_hash(seed, 0, key)
    rank = F.least(trailing_zeros(F.shiftright(h, REGISTERS.bit_length() - 1)) + 1, F.lit(49))
    return F.struct((h % REGISTERS).cast("int").alias("register"), rank.alias("rank"))


def summed(changes: DataFrame) -> DataFrame:
    """``CHANGES_SCHEMA`` with one row per time and counter: a bounded number of rows per time."""
    rows = changes.groupBy("at", "register", "rank").agg(F.sum("change").cast("bigint").alias("change"))
    return rows.select("at", "register", "rank", "change")


def distinct_over_time(changes: DataFrame, first: int, last: int) -> DataFrame:
    """``at, rows, f0_estimate`` for each time from ``first`` to ``last`` at which rows are
    counted: how many, and about how many distinct keys they have.

    ``changes`` says by how much each counter changes at a time, and holds all changes up
    to ``last``. Each task follows some registers over the whole time; how many rows it
    reads depends on the times, not on the keys."""

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        size = last - first + 1
        count, taken, weight = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size)
        for _, register in rows.groupby("register"):
            largest = np.zeros(size, np.int64)
            for rank, some in register.groupby("rank"):
                change = np.zeros(size, np.int64)
                np.add.at(change, np.maximum(some["at"].to_numpy() - first, 0), some["change"].to_numpy())
                left = np.cumsum(change)
                count += left
                largest[left > 0] = rank
            taken += largest > 0
            weight += np.where(largest > 0, 0.5**largest, 0)
        return pd.DataFrame({"at": np.arange(first, last + 1), "rows": count, "taken": taken, "weight": weight})

    some = summed(changes.filter(F.col("at") <= last))
    followed = some.groupBy((F.col("register") / TOGETHER).cast("int")).applyInPandas(follow, "at bigint, rows bigint, taken bigint, weight double")
    sums = followed.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("rows", "taken", "weight"))).filter("rows > 0")
    empty = 1 - F.col("taken") / REGISTERS
    still_empty = empty + sum((F.pow(empty, 2.0**k) * 2.0 ** (k - 1) for k in range(1, DOUBLINGS)), F.lit(0.0))
    estimate = REGISTERS**2 / (2 * log(2)) / (F.col("weight") + REGISTERS * still_empty)
    return sums.select("at", F.col("rows").cast("bigint").alias("rows"), estimate.alias("f0_estimate"))
