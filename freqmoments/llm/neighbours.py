"""Approximate nearest neighbours over sharded proximity graphs.

Each shard holds a directed graph in which every vector points to a few diverse
neighbours (Subramanya et al., 2019). New vectors find candidates by a greedy
search of the graph so far; pruning drops a candidate if one already kept is
clearly nearer to it. Queries walk every shard's graph with a beam, and the
nearest over all shards remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that one shard should hold, about.
SHARD = 12_000
#: Edges of a vector, beams while building and searching, and how much nearer a kept neighbour must be to drop another.
EDGES, BUILD_BEAM, BEAM, ALPHA = 28, 48, 256, 1.2
#: Vectors that enter a graph, or queries that walk it, at once.
BATCH = 500

INDEX = "shard int, position int, vec_ids array<long>, embedding array<float>, edges array<int>"


def walk(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query, positions and squared distances of the `beam` nearest vectors met
    from position 0 on, nearest first; -1 and infinity fill up."""
    count, squares = len(queries), (vectors**2).sum(1)
    found, away = np.full((count, beam), -1), np.full((count, beam), np.inf, np.float32)
    found[:, 0], away[:, 0] = 0, squares[0] - 2 * queries @ vectors[0]
    seen = np.zeros((count, beam), bool)
    active = np.arange(count)
    while len(active):
        ahead = np.where(seen[active], np.inf, away[active])
        pick = ahead.argmin(1)
        going = np.isfinite(ahead[np.arange(len(active)), pick])
        active, pick = active[going], pick[going]
        seen[active, pick] = True
        near = edges[found[active, pick]]
        dots = np.matmul(vectors[near], queries[active][:, :, None])[:, :, 0]
        met = (near < 0) | (near[:, :, None] == found[active][:, None, :]).any(2)
        all_away = np.concatenate((away[active], np.where(met, np.inf, squares[near] - 2 * dots)), 1)
        order = np.argsort(all_away, 1, kind="stable")[:, :beam]
        away[active] = np.take_along_axis(all_away, order, 1)
        found[active] = np.take_along_axis(np.concatenate((found[active], near), 1), order, 1)
        seen[active] = np.take_along_axis(np.concatenate((seen[active], np.zeros(near.shape, bool)), 1), order, 1)
    found[~np.isfinite(away)] = -1
    return found, away + (queries**2).sum(1)[:, None]


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """`EDGES` diverse neighbours for the positions `own`, from rows of candidate positions (-1: none)."""
    points = vectors[candidates]
    squares = (points**2).sum(2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    away = ((points - vectors[own][:, None]) ** 2).sum(2)
    left = np.where((candidates < 0) | (candidates == own[:, None]), np.inf, away)
    kept, rows = np.full((len(own), EDGES), -1), np.arange(len(own))
    for k in range(EDGES):
        pick = left.argmin(1)
        some = np.isfinite(left[rows, pick])
        if not some.any():
            break
        kept[some, k] = candidates[rows, pick][some]
        left[(ALPHA**2 * between[rows, pick] <= away) & some[:, None]] = np.inf
        left[rows, pick] = np.inf
    return kept


def build(vectors: np.ndarray) -> np.ndarray:
    """Edges (-1: none) of a graph over distinct vectors; searches start at position 0."""
    edges = np.full((len(vectors), EDGES), -1)
    done = 1
    while done < len(vectors):
        new = np.arange(done, min(len(vectors), done + min(done, BATCH)))
        found, _ = walk(vectors[:done], edges[:done], vectors[new], BUILD_BEAM)
        peers = np.broadcast_to(new, (len(new), len(new))) if len(new) <= 16 else np.empty((len(new), 0), int)
        edges[new] = prune(vectors, new, np.concatenate((found, peers), 1))
        # Edges back: the nearest newcomers compete with the edges that a vector has.
        at, slot = np.nonzero(edges[new] >= 0)
        source, target = new[at], edges[new][at, slot]
        order = np.lexsort((((vectors[source] - vectors[target]) ** 2).sum(1), target))
        source, target = source[order], target[order]
        own, first, size = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, size)
        back = np.full((len(own), EDGES), -1)
        few = place < EDGES
        back[np.repeat(np.arange(len(own)), size)[few], place[few]] = source[few]
        for low in range(0, len(own), BATCH):
            some = own[low : low + BATCH]
            edges[some] = prune(vectors, some, np.concatenate((edges[some], back[low : low + BATCH]), 1))
        done = new[-1] + 1
    return edges


def usable(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `embedding` of vectors that are neither null nor zero and have finite components only."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<float>")).where(~bad & F.exists("embedding", lambda x: x != 0)).distinct()


def shards_for(vectors: DataFrame) -> int:
    """How many shards a table of vectors should have."""
    return vectors.count() // SHARD + 1


def index(vectors: DataFrame, shards: int) -> DataFrame:
    """The graphs of all usable vectors: one row for each distinct vector in each shard.

    `vec_ids` lists the ids that share the vector, `edges` the positions it points
    to. All embeddings must have one length. Null ids are indexed too. Other
    columns aren't read.
    """

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        points, at = np.unique(np.stack(rows["embedding"]), axis=0, return_inverse=True)
        # A mixed order keeps early batches spread out; the one nearest the mean comes first.
        order = np.random.default_rng(0).permutation(len(points))
        nearest = ((points[order] - points.mean(0)) ** 2).sum(1).argmin()
        order[[0, nearest]] = order[[nearest, 0]]
        ids = rows.groupby(at.ravel())["vec_id"].apply(lambda x: sorted(x.dropna().astype("int64")))
        points = points[order]
        return pd.DataFrame({
            "shard": rows["shard"].iloc[0], "position": np.arange(len(points)), "vec_ids": ids.iloc[order].tolist(),
            "embedding": list(points), "edges": [e[e >= 0] for e in build(points)],
        })

    dealt = usable(vectors).withColumn("shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInPandas(graph, INDEX)


def search(graphs: DataFrame, queries: DataFrame, shards: int, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The `k` nearest found for each query: `query_id`, `rank` from 1, `vec_id`, `score`.

    `graphs` comes from `index` with the same number of `shards`; `queries` has
    `vec_id` and `embedding`. The score is the Euclidean distance in double
    precision; ties go to the smaller id. Vectors with the query's own id don't
    count. Unusable queries and those with a null id find nothing.
    """
    asked = usable(queries).where("vec_id is not null").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(None).cast("int").alias("position"),
        F.array("vec_id").alias("vec_ids"), "embedding", F.lit(None).cast("array<int>").alias("edges"),
    )

    def answer(asked: pd.DataFrame, graph: tuple[np.ndarray, np.ndarray, list]) -> pd.DataFrame:
        points, edges, ids = graph
        wanted = np.stack(asked["embedding"])
        found, _ = walk(points, edges, wanted, beam)
        out = []
        for query, vector, near in zip(asked["vec_ids"], wanted.astype(np.float64), found):
            near = near[near >= 0]
            away = np.sqrt(((points[near].astype(np.float64) - vector) ** 2).sum(1))
            best = [(d, i) for d, n in zip(away.tolist(), near) for i in ids[n][: k + 1] if i != query[0]]
            out += [(int(query[0]), int(i), d) for d, i in sorted(best)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Gathers one shard's graph after another, and answers the queries behind each."""
        at, held, graph = None, [], None
        for batch in batches:
            for shard, rows in batch.groupby("shard", sort=False):
                if shard != at:
                    at, held, graph = shard, [], None
                here = rows["position"].notna()
                if here.any():
                    held.append(rows[here])
                if not here.all() and held:
                    graph = graph or unpack(pd.concat(held))
                    yield answer(rows[~here], graph)

    ordered = graphs.union(asked).repartition("shard").sortWithinPartitions("shard", F.col("position").asc_nulls_last())
    found = ordered.mapInPandas(visit, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list]:
    """Vectors, padded edges and ids of a shard's rows in order of position."""
    edges = np.full((len(rows), EDGES), -1)
    for own, targets in zip(edges, rows["edges"]):
        own[: len(targets)] = targets
    return np.stack(rows["embedding"]), edges, rows["vec_ids"].tolist()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """`search` for `queries` among `vectors`, over graphs made for the purpose."""
    shards = shards_for(vectors)
    return search(index(vectors, shards), queries, shards, k)
