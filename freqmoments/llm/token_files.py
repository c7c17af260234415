"""Token ids of documents in compact files with random access.

A file set holds two tables. `dictionary` has one zstandard dictionary, trained on
the ids of short documents, and its hash. `blocks` has documents in ascending
order of their id: each row holds the frames of many documents, compressed one by
one with that dictionary, beside the index that finds a single one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqmoments.llm import tokens

#: Documents that the dictionary is trained on, their greatest length, and its bytes.
SAMPLE, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 2_000, 8_000, 65_536
#: Compression level.
LEVEL = 3
#: Token ids that end a block.
BLOCK = 500_000

BLOCKS = (
    "part int, block int, dictionary string, first_id long, last_id long, tokens long, "
    "doc_ids array<long>, lengths array<long>, ends array<long>, frames binary"
)


def train(samples: Sequence[bytes]) -> bytes:
    """A dictionary for serialised ids; plain content where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(samples)).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b"\0" * 8


def write(docs: DataFrame, folder: str, path: str, end_id: int) -> None:
    """Writes the ids of every text, each with `end_id` after it, to `folder`.

    `path` is the vocabulary file. Null texts count as empty. Documents come in
    ascending order of `doc_id`, null ids first; repeated rows are kept. Spark
    commits the files, so a lost executor leaves no partial ones. Other columns
    aren't read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    short = docs.where(F.length("text").between(1, SAMPLE_CHARACTERS))
    chosen = short.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")).orderBy("doc_id")
    dictionary = train([tokens.encoder(path).encode(r.text) for r in sample.collect()])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").write.parquet(f"{folder}/dictionary")
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = tokens.encoder(path)
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=LEVEL)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared).compress
        part, block, held, rows = TaskContext.get().partitionId(), 0, 0, []

        def row() -> pd.DataFrame:
            ids, lengths, frames = zip(*rows)
            known = [i for i in ids if i is not None]
            first, last = (min(known), max(known)) if known else (None, None)
            ends = np.cumsum([len(f) for f in frames]).tolist()
            return pd.DataFrame({
                "part": part, "block": block, "dictionary": name, "first_id": first, "last_id": last, "tokens": sum(lengths),
                "doc_ids": [list(ids)], "lengths": [list(lengths)], "ends": [ends], "frames": [b"".join(frames)],
            })

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = words.encode(text or "") + end
                rows.append((None if pd.isna(doc_id) else int(doc_id), len(ids) // 4, compress(ids)))
                held += len(ids) // 4
                if held >= BLOCK:
                    yield row()
                    block, held, rows = block + 1, 0, []
        if rows:
            yield row()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(f"{folder}/blocks")


def read(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Per document of a file set: `doc_id`, `start` (ids of all documents before it),
    `n_tokens` and `ids` (binary, little-endian unsigned 32-bit).

    With `doc_ids`, only blocks that may hold them are read, and only their frames
    are decompressed.
    """
    dictionaries = {r.dictionary: bytes(r.content) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier.orderBy("part")), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("tokens").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))
    starts = blocks.select("part", "block", within.alias("within")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.exists(F.array(*map(F.lit, sorted(wanted))).cast("array<long>"), lambda i: i.between(F.col("first_id"), F.col("last_id"))))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                content = zstandard.ZstdCompressionDict(dictionaries[row.dictionary])
                decompress = zstandard.ZstdDecompressor(dict_data=content).decompress
                before = np.concatenate(([0], np.cumsum(row.lengths)[:-1])) + row.start
                begins = np.concatenate(([0], row.ends[:-1])).astype(int)
                some = [i for i, d in enumerate(row.doc_ids) if wanted is None or d in wanted]
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(row.doc_ids[i]) else int(row.doc_ids[i]) for i in some], "Int64"),
                    "start": before[some].astype(np.int64),
                    "n_tokens": np.asarray(row.lengths)[some],
                    "ids": [decompress(row.frames[begins[i] : row.ends[i]]) for i in some],
                })

    located = blocks.join(starts, ["part", "block"]).select("dictionary", "start", "doc_ids", "lengths", "ends", "frames")
    return located.mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary")
