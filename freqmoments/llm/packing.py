"""Packing of token sequences by their length histogram (Krell et al., 2021).

Lengths are placed longest first, each into the open pack that is shortest. Only
the histogram is packed, as patterns with counts, so the work depends on the
pack size and not on the number of documents. Documents find their place by
their rank among those of equal length.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.ranks import with_rank


class Places(NamedTuple):
    """Runs of places, sorted by `length` and `rank`: the documents of a length
    from `rank` on go to the packs from `pack` on, at `offset`."""

    length: np.ndarray
    rank: np.ndarray
    pack: np.ndarray
    offset: np.ndarray


def pack_histogram(counts: Mapping[int, int], size: int) -> Places:
    """Places for `counts[length]` documents of each length in packs of `size`."""
    open_packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # filled, tie-break, packs, lengths
    patterns, serial = [], 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= size:
            raise ValueError(f"lengths must be from 1 to {size}, not {length}")
        left = counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                filled, _, packs, lengths = heapq.heappop(open_packs)
            else:
                filled, packs, lengths = 0, max(1, left // (size // length)), ()
            used = min(left, packs)
            if used < packs and filled:
                serial += 1
                heapq.heappush(open_packs, (filled, serial, packs - used, lengths))
            left -= used
            serial += 1
            grown = (filled + length, serial, used, (*lengths, length))
            if grown[0] == size:
                patterns.append(grown)
            else:
                heapq.heappush(open_packs, grown)
    rows, first, ranks = [], 0, dict.fromkeys(counts, 0)
    for _, _, packs, lengths in patterns + sorted(open_packs):
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], first, offset))
            ranks[length] += packs
            offset += length
        first += packs
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Places(*table.T)


def pack(pieces: DataFrame, size: int, length: str = "length", order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: where each lies, gapless from 0.

    `length` holds tokens, from 1 to `size`; `order` names columns in which only
    equal rows are equal. Columns named `sequence_id` or `offset` are replaced.
    `pieces` is read several times: pass a table, not a plan with costly steps.
    The histogram, of at most `size` rows, is packed on the driver.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    places = pack_histogram(counts, size)
    key = places.length << 40 | places.rank

    @F.pandas_udf("sequence_id long, offset long")
    def find(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, lengths.to_numpy(np.int64) << 40 | ranks.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": places.pack[at] + ranks.to_numpy() - places.rank[at], "offset": places.offset[at]})

    ranked = with_rank(pieces.drop("sequence_id", "offset"), length, order, "_rank")
    return ranked.withColumn("_place", find(length, "_rank")).select("*", "_place.*").drop("_rank", "_place")
