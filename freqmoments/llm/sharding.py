"""Stable shards by jump consistent hashing (Lamping and Veach, 2014).

The shard depends on the key and the number of shards alone. Going from n to
n + 1 shards moves 1 / (n + 1) of the keys, all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.ranks import with_rank

#: Multiplier of the generator that the published method steps through.
MULTIPLIER = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to `shards` - 1, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int32)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        landing = (shard[moving] + 1) * (2.0**31 / draw)
        moving, landing = moving[landing < shards], landing[landing < shards]
        shard[moving] = landing.astype(np.int32)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Int column: the shard of a key of any type. Null keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: `key`, `size` (UTF-8 bytes of the text plus 1; null: 1),
    `text_crc32` (null: that of an empty text), `shard`, `slot` (position in the
    shard, from 0 without gaps) and `grown_shard` (the shard if there were one more).

    Repeated rows get slots of their own. Other columns aren't read or returned.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    return with_rank(rows, "shard", [key, "size", "text_crc32"], "slot")
