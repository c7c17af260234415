"""Connected components of an edge table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.frames import settled


def connected(edges: DataFrame) -> DataFrame:
    """From links `a`, `b` (longs, either way round): per linked node, `node` and `root`,
    the smallest node of its component. Nodes without links don't appear.

    Each round hangs every node's larger neighbours, then its smaller ones, under
    its smallest neighbour (Kiveris et al., 2014). Rounds grow with the logarithm
    of the longest chain. A node with very many links is only ever reduced by its
    minimum and joined, never gathered.
    """
    links = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        links = hang(both, larger=True)
        links = settled(hang(links, larger=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def hang(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's neighbours in `b` to the least of them and itself.

    With `larger`, `links` has both directions and only neighbours above the node
    move; otherwise `b` is below `a` throughout and the node moves too.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    if larger:
        moved = links.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least)
    return moved.distinct()


def label_least(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to `size` - 1 with links `a`, `b`: the smallest node each reaches."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != (up := new[new])).any():
            new = up
        if (new == root).all():
            return root
        root = new
