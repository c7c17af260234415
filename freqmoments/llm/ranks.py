"""Gapless positions of rows within groups, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one sort within a group takes, about.
BUCKET_ROWS = 20_000


def with_rank(frame: DataFrame, group: str, order: Sequence[str], name: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Adds `name`: the row's position, from 0 and without gaps, among rows of its `group`.

    Rows are dealt to buckets by a hash of the columns `order`, so a group of any
    size is split. The position follows bucket, then `order`; it is the same in
    every run as long as rows equal in `order` are equal. `frame` is read twice
    and must give the same rows both times.
    """
    buckets = max(1, frame.count() // bucket_rows)
    frame = frame.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        frame.groupBy(F.col(group).alias("_group"), "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select("_group", F.col("_bucket").alias("_in"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (
        frame.withColumn("_inside", inside)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_in")))
        .withColumn(name, F.col("_start") + F.col("_inside") - 1)
        .drop("_bucket", "_group", "_in", "_rows", "_start", "_inside")
    )
