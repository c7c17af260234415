import random
from collections import Counter

import numpy as np
from freqmoments.llm import digests
from pyspark.sql import functions as F


def test_pairs_equal_a_count_of_each_window():
    data = np.random.default_rng(1).integers(5, size=400).astype(np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, digests.WINDOW)
    assert digests.equal_pairs(data).tolist() == [int((c * (c - 1) // 2).sum()) for c in (np.bincount(w) for w in windows)]


def test_edited_texts_are_nearer_than_others(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randint(2, 10)))
    texts = [" ".join(word() for _ in range(size)) for size in [12, 30, 60, 300, 3000] * 20]
    rows = [(t, t[: len(t) * 2 // 3] + other[: len(t) // 3], other) for t, other in zip(texts, texts[1:] + texts[:1])]
    docs = spark.createDataFrame([*rows, (None, "", "some text"), ("", None, None)], "text string, edited string, other string")
    rank = digests.rarity(docs)
    coded = docs.select(*(digests.digests(F.col(c), rank).alias(c) for c in docs.columns))
    found = coded.select("text", digests.likeness(F.col("text"), F.col("edited")), digests.likeness(F.col("text"), F.col("other"))).collect()
    assert [tuple(r) for r in found[-2:]] == [("", 1.0, 0.0), ("", 1.0, 1.0)]
    assert min(r[1] for r in found) > 0.3 > max(r[2] for r in found[:-2])


def brute_features(text, rank):
    """Windows of a text, laid as a ring, that are the rarest (then the first) in enough runs."""
    run = max(r for r, least in digests.RUNS.items() if len(text) >= least)
    ring = text * (digests.AGAIN // len(text) + 2)
    windows = [ring[i : i + digests.WINDOW] for i in range(len(text) + run)]
    pairs = [sum(w.count(x) * (w.count(x) - 1) // 2 for x in set(w)) for w in windows]
    wins = Counter(min(range(i, i + run), key=lambda at: (rank[pairs[at]], at)) for i in range(len(text)))
    return {windows[at] for at, n in wins.items() if n >= min(run // 4, max(wins.values()))}


def test_features_equal_those_by_brute_force():
    pick = random.Random(8)
    rank = np.random.default_rng(8).permutation(digests.MOST_PAIRS + 1)
    texts = ["".join(pick.choice("abcde fgh") for _ in range(n)).encode() for n in (1, 15, 16, 60, 255, 256, 600, 1500)]
    own, hashes = digests.features(*digests.joined(texts), rank)
    for at, text in enumerate(texts):
        assert len(set(hashes[own == at])) == len(brute_features(text, rank))


def test_a_few_more_bytes_change_little_at_any_length():
    pick = random.Random(9)
    text = " ".join("".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randint(2, 10))) for _ in range(400))
    rank = np.random.default_rng(9).permutation(digests.MOST_PAIRS + 1)
    for size in range(50, 2000, 7):
        old, new = digests.digest_all([text[:size].encode(), text[: size + 4].encode()], rank)
        assert digests.compare(old, new) > 0.6, size


def test_grouping_doesnt_change_a_digest(monkeypatch):
    texts = [b"x", b"some words here " * 3, "é".encode() * 900, b"abc def ghi " * 50, b""]
    rank = np.arange(digests.MOST_PAIRS + 1)
    together = digests.digest_all(texts, rank)
    assert together == [digests.digest_all([t], rank)[0] for t in texts]
    monkeypatch.setattr(digests, "BLOCK", 10)
    assert together == digests.digest_all(texts, rank)
