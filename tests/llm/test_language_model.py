"""Texts here are made up for the tests."""

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from freqmoments.llm import attention, language_model

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def random_model(seed=0):
    """A model whose attention matters."""
    some = np.random.default_rng(seed)
    model = attention.start(some.integers(0, 50, attention.GROUPS**2))
    return attention.Model(model.follows, some.normal(0, 0.5, len(model.weights)).astype(np.float32))


def plain_log_chance(model, text):
    """The same by one token after another, in double precision."""
    t = {k: v.astype(float) for k, v in attention.tables(model.weights).items()}
    line, total = [0, *text], 0.0
    for at, goal in enumerate(text):
        low = max(0, at - at % attention.SCORED - attention.CONTEXT)
        seen = line[low : at + 1]
        pull = np.array([t["query"][line[at]] @ t["key"][g] + t["distance"][at - low - i] for i, g in enumerate(seen)])
        share = np.exp(pull) / np.exp(pull).sum()
        scores = (share @ t["value"][seen]) @ t["out"] + model.follows[line[at]]
        total += np.log10(np.exp(scores[goal]) / np.exp(scores).sum())
    return total


def test_each_token_is_scored_once():
    model, some = random_model(), np.random.default_rng(1)
    texts = [some.integers(0, attention.GROUPS, n).astype(np.uint8) for n in (1, 2, 11, 12, 13, 40, 500)]
    assert attention.log_chances(model, texts) == pytest.approx([plain_log_chance(model, t) for t in texts], rel=1e-4)


def test_slopes_are_those_of_the_loss():
    model, some = random_model(), np.random.default_rng(2)
    seen, wanted = next(attention.batches([some.integers(0, attention.GROUPS, 30).astype(np.uint8)]))
    real = wanted.ravel() != attention.NOTHING

    def loss(weights):
        found = attention.forward(attention.Model(model.follows, weights), seen)
        return -np.log(found.scores[np.arange(real.size), np.where(real, wanted.ravel(), 0)] / found.sums)[real].mean()

    slope = attention.gradient(model, seen, wanted, attention.forward(model, seen))
    for _ in range(5):
        way = some.normal(0, 1, len(slope)).astype(np.float32)
        way /= np.linalg.norm(way)
        change = (loss(model.weights + 0.05 * way) - loss(model.weights - 0.05 * way)) / 0.1
        assert slope @ way == pytest.approx(change, abs=2e-3, rel=0.05)


def test_rows_are_added_up_by_group():
    some = np.random.default_rng(6)
    groups, rows = some.choice([0, 3, attention.NOTHING], (5, 7)).astype(np.uint8), some.normal(size=(5, 7, 2)).astype(np.float32)
    found = attention.by_group(groups, rows, attention.Space())
    assert found == pytest.approx(np.stack([rows[groups == g].sum(0) for g in range(attention.GROUPS + 1)]), abs=1e-5)


def test_chances_of_all_ids_make_one():
    words = attention.vocabulary(np.random.default_rng(3).integers(0, 1000, 5000))
    assert np.bincount(words.group, 10**words.share) == pytest.approx(np.ones(attention.GROUPS))


@pytest.mark.parametrize("common", [2, 500_000])
def test_word_counts_and_held_out_texts(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    some = random.Random(5)
    lines = ["the cat sat on the mat .", "a dog ran to the old house .", "we saw two birds in a tree ."]
    texts = {i: " ".join(some.choice(lines) for _ in range(some.randrange(1, 30))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "Unseen word THE\tthe", 303: "house the . mat birds on two cat tree a"}
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, row string, ids int").repartition(3)
    kept = {i for i in texts if zlib.crc32(str(i).encode()) % 7 != 2 and i < 300}
    found = {r.doc_id: r for r in language_model.score(frame, F.col("doc_id").isin(list(kept)), PATH).collect()}
    counts = Counter(w for i in kept for w in texts[i].split()) | Counter({None: len(kept)})
    n, v = sum(counts.values()), len(counts)
    for i, text in texts.items():
        words = [*"".join(x.lower() if x.isascii() else x for x in text or "").replace("\t", " ").split(" "), None] if text else [None]
        assert (found[i].held_out, found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (i not in kept, len(words), sum(w in counts for w in words), n)
        assert found[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in words))
    held = [i for i in texts if i not in kept and i < 300]
    assert sum(found[i].score for i in held) > sum(found[i].base_score for i in held)
    assert found[303].score / found[303].n_tokens < min(found[i].score / found[i].n_tokens for i in held)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b"), (None, None), (1, "a b")], "doc_id long, text string")
    rows = language_model.score(frame, F.lit(False), PATH).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3, 3] and all(r.base_score == 0 and r.score < 0 for r in rows)
    assert language_model.score(frame.limit(0), F.lit(True), PATH).count() == 0


def test_ids_of_one_group_are_told_apart(spark):
    """Even rare ids always follow id 0 and odd ones id 1."""
    some, size = np.random.default_rng(4), 1201
    texts = []
    for part in range(300):
        rare = some.integers(200, size - 1, 40)
        texts.append((np.stack((some.integers(2, 200, 40), rare % 2, rare), 1).astype("<u4").tobytes(), part % language_model.ROUNDS))
    words, model = language_model.fit(spark.createDataFrame(texts, "ids binary, part int").repartition(2), size)
    even, odd = next((i, i + 1) for i in range(200, size - 1, 2) if words.group[i] == words.group[i + 1] >= attention.ALONE)
    lines = [np.array([5, before, rare], "<u4").tobytes() for before in (0, 1) for rare in (even, odd)]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "at int, ids binary").coalesce(1)
    found = [r.score for r in frame.select("at", language_model.score_ids(F.col("ids"), words, model).alias("score")).orderBy("at").collect()]
    assert found[0] > found[1] + 0.5 and found[3] > found[2] + 0.5
    assert np.bincount(words.group, 10.0 ** words.share_after[3]) == pytest.approx(np.ones(attention.GROUPS), abs=1e-3)
