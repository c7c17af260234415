"""Combine small results without joins.

Reports put a few scalars (an exact moment, some estimates) side by side.
Instead of cross joins, the frames are stacked and folded with an aggregate,
so each combination is one tiny aggregation whatever the inputs' sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stack(frames) -> DataFrame:
    """Union by column name, filling columns a frame lacks with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def one_row(*frames: DataFrame) -> DataFrame:
    """Fold one-row frames with distinct column names into a single row."""
    stacked = stack(frames)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def attach(bounded: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of the one-row frame ``scalars`` to every row of
    ``bounded``, a frame whose size is fixed by parameters (a top-k list, one row
    per sketch shape).  Uses one window over the stacked rows."""
    marker = "_scalar_row"
    stacked = stack([bounded.withColumn(marker, F.lit(False)), scalars.withColumn(marker, F.lit(True))])
    everything = Window.partitionBy()
    for c in scalars.columns:
        stacked = stacked.withColumn(c, F.max(c).over(everything))
    return stacked.filter(~F.col(marker)).drop(marker)
