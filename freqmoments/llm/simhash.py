"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

Two 64-bit fingerprints within r bits have a half that differs in r // 2 bits at
most, so each half gets a tree of its own with that smaller radius. A tree halves
its points by their distance from a vantage point. The upper levels make shards:
each point lies in one, and is also sent as a query to every shard that its ball
reaches by the triangle inequality. The levels below are built within the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.components import connected, label_least
from freqmoments.llm.frames import settled

#: Fingerprints that the shards' boundaries are taken from, at most.
SAMPLE = 20_000
#: Distinct fingerprints that one shard should hold, about.
SHARD = 8_000
#: Points that a branch compares directly instead of splitting further.
LEAF = 128
#: Pairs compared at once.
BLOCK = 2_000_000


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash over shingles of `words` words, A-Z lower-cased; 0 without words.

    Words are parted by ASCII white space. Repeated shingles count each time.
    A bit is set if it is set in over half of the shingles' XXH64 values (seed 42).
    """
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(parts))
    spans = zip(starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64)
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """Long column: `fingerprint` of each text, as a signed number (null: 0)."""

    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", words) for t in texts], np.uint64).view(np.int64))

    return apply(text)


class Shards:
    """The upper levels of a vantage-point tree over 32-bit points."""

    def __init__(self, sample: np.ndarray, levels: int, seed: int = 0):
        self.levels = levels
        self.vantage = np.zeros(2**levels, np.uint32)
        self.radius = np.zeros(2**levels, np.int64)
        draw = np.random.default_rng(seed)
        groups = {1: sample}
        for node in range(1, 2**levels):
            points = groups.pop(node)
            self.vantage[node] = vantage = draw.choice(points) if len(points) else draw.integers(2**32, dtype=np.uint32)
            away = np.bitwise_count(points ^ vantage)
            self.radius[node] = radius = np.median(away) if len(points) else 16
            groups[2 * node], groups[2 * node + 1] = points[away <= radius], points[away > radius]

    def place(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in `points`, a shard that each lies in or reaches, and whether it lies there."""
        at, node, home = np.arange(len(points)), np.ones(len(points), np.int64), np.ones(len(points), bool)
        for _ in range(self.levels):
            away = np.bitwise_count(points[at] ^ self.vantage[node]).astype(np.int64) - self.radius[node]
            inner, outer = away <= reach, away > -reach
            home = np.concatenate((home[inner] & (away[inner] <= 0), home[outer] & (away[outer] > 0)))
            at, node = np.concatenate((at[inner], at[outer])), np.concatenate((2 * node[inner], 2 * node[outer] + 1))
        return at, node - 2**self.levels, home


def near_pairs(points: np.ndarray, own: np.ndarray, queries: np.ndarray, half: int, reach: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in `points` of all pairs, one from `own` and one from `queries`, within `bits`.

    Branches split by the 32-bit half number `half`, in which pairs sought differ
    in at most `reach` bits.
    """
    if not len(own) or not len(queries):
        return
    keys = points.view(np.uint32)[half::2]
    if len(own) > LEAF:
        away = np.bitwise_count(keys[own] ^ keys[own[len(own) // 2]]).astype(np.int64)
        radius = int(np.median(away))
        radius -= (away <= radius).all()
        if (away <= radius).any():
            of_queries = np.bitwise_count(keys[queries] ^ keys[own[len(own) // 2]]).astype(np.int64)
            yield from near_pairs(points, own[away <= radius], queries[of_queries <= radius + reach], half, reach, bits)
            yield from near_pairs(points, own[away > radius], queries[of_queries > radius - reach], half, reach, bits)
            return
    step = max(1, BLOCK // len(queries))
    for low in range(0, len(own), step):
        some = own[low : low + step]
        a, b = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[queries]) <= bits)
        yield some[a], queries[b]


def links_in_shard(points: np.ndarray, home: np.ndarray, half: int, reach: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough of the links between a shard's own points and all of its points to connect
    what they connect: at most one for each point."""
    size = len(points)
    a, b, held = [], [], 0
    root = np.arange(size)
    for x, y in near_pairs(points, np.flatnonzero(home), np.arange(size), half, reach, bits):
        apart = root[x] != root[y]
        a.append(root[x[apart]])
        b.append(root[y[apart]])
        held += len(a[-1])
        if held > size:
            root, a, b, held = label_least(size, np.concatenate((np.arange(size), *a)), np.concatenate((root, *b))), [], [], 0
    root = label_least(size, np.concatenate((np.arange(size), *a)), np.concatenate((root, *b)))
    linked = np.flatnonzero(root != np.arange(size))
    return points[linked], points[root[linked]]


def link_fingerprints(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links `a`, `b` that connect all values of `prints.fingerprint` within `bits` bits."""
    reach = bits // 2
    points = prints.select("fingerprint").distinct()
    sample = points.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    levels = max(0, int(np.ceil(np.log2(max(1, points.count()) / SHARD))))
    trees = [Shards(sample.view(np.uint32)[half::2], levels) for half in (0, 1)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for half, tree in enumerate(trees):
                at, shard, home = tree.place(values.view(np.uint32)[half::2], reach)
                yield pd.DataFrame({"shard": 2 * shard + half, "fingerprint": values[at], "home": home})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        half = int(rows["shard"].iloc[0]) % 2
        a, b = links_in_shard(rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["home"].to_numpy(), half, reach, bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = points.mapInPandas(deal, "shard long, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """Per row of `docs`: `doc_id`, `fingerprint` (long) and `component_id`, the smallest
    id among documents reachable over fingerprints within `bits` bits.

    Null and wordless texts have fingerprint 0 and are linked like any other.
    Rows with a null id keep it; where all of a component are null, so is its id.
    Repeated rows stay. Other columns aren't read or returned.
    """
    prints = settled(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fingerprint")))
    rooted = with_roots(prints, bits)
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root").select("doc_id", "fingerprint", "component_id")


def with_roots(prints: DataFrame, bits: int) -> DataFrame:
    """`prints` with `root`, one fingerprint that stands for all reachable from the row's own.

    `prints` is read twice: pass a stored table.
    """
    roots = connected(link_fingerprints(prints, bits)).withColumnRenamed("node", "fingerprint")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def one_of_each(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """`docs` with one row of each group that `near_duplicates` finds: that with the smallest id.

    Rows are told apart by themselves, not by their ids: of repeated rows one
    stays, and different texts under one id both stay. A row without an id stays
    only where its group has none with an id. All columns are returned.
    """
    rows = settled(docs.select(
        F.monotonically_increasing_id().alias("row"), fingerprints(F.col("text"), words).alias("fingerprint"), F.struct("*").alias("doc")
    ))
    rooted = with_roots(rows.select("row", "fingerprint", "doc.doc_id"), bits)
    first = rooted.groupBy("root").agg(F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")
