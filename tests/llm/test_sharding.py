import zlib
from collections import Counter

import numpy as np
import pytest
from freqmoments.llm import ranks, sharding


def brute_jump(key, shards):
    """The published algorithm, one key at a time."""
    at, landing = -1, 0
    while landing < shards:
        at = landing
        key = (key * 2862933555777941757 + 1) % 2**64
        landing = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_equals_the_published_algorithm():
    keys = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    for shards in (1, 2, 8, 9, 1000):
        assert sharding.jump(keys, shards).tolist() == [brute_jump(int(k), shards) for k in keys]


def test_slots_are_gapless_and_growth_moves_rows_into_the_new_shard_only(spark, monkeypatch):
    monkeypatch.setattr(ranks, "BUCKET_ROWS", 50)
    texts = {i: "é" * (i % 7) for i in range(900)} | {900: None}
    rows = [(i, t, 5) for i, t in texts.items()] + [(7, texts[7], 5), (None, "x", 5)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, slot int"), 8).collect()
    assert len(found) == len(rows)
    assert all(r.size == 1 + len((texts.get(r.doc_id, "x") or "").encode()) for r in found)
    assert all(r.text_crc32 == zlib.crc32((texts.get(r.doc_id, "x") or "").encode()) for r in found)
    assert all(r.grown_shard in (r.shard, 8) for r in found)
    sizes = Counter(r.shard for r in found)
    assert sorted((r.shard, r.slot) for r in found) == sorted((s, k) for s, n in sizes.items() for k in range(n))
    assert len(sizes) == 8


def test_empty_table_and_bad_count(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(docs, 3).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0)
