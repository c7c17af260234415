"""Held-out accuracy of the two classifiers on documents made up for the tests."""

import math
import random
import re
import time

import pytest
import xxhash
from freqmoments.llm import frames, quality, toxicity
from pyspark.sql import functions as F


def corpus(spark, rows=900):
    """Made-up prose; some of it shouted lists (poor) or with planted insults (toxic)."""
    pick = random.Random(2)
    words = ["".join(pick.choice("aeioubcdlmnrst") for _ in range(pick.randint(2, 9))) for _ in range(3000)]
    docs, labels = [], []
    for i in range(rows):
        text = [pick.choice(words) for _ in range(pick.randint(30, 200))]
        poor, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            for _ in range(max(2, len(text) // 25)):
                text[pick.randrange(len(text))] = pick.choice(["grobnik", "Gr0bnik!", "vumpel", "vumpelig"])
        docs.append((i, " | ".join(text).upper() if poor else " ".join(text) + ".", i))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(rows, None, 0), (rows + 1, "", 0), (None, "text", 0), (1, docs[1][1], 0)]
    labels += [(None, 1, 1), (rows, 1, None), (3, 1, 0)]
    return spark.createDataFrame(docs, "doc_id long, text string, score int"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_held_out_accuracy(spark, kind):
    docs, labels = corpus(spark)
    if kind == "quality":
        score, least = quality.score(F.col("text"), quality.fit(docs, labels)), 0.5
    else:
        score, least = toxicity.score(F.col("text"), toxicity.learn(docs, labels)), 0.7
    rows = docs.select("doc_id", score.alias("found")).collect()
    assert len(rows) == docs.count() and all(0 <= r.found <= 1 for r in rows)
    truth = {r.doc_id: r[kind] for r in labels.collect() if r.doc_id is not None and r[kind] is not None}
    tested = docs.where(frames.held_out(F.col("doc_id"))).select("doc_id").collect()
    found = {r.doc_id: r.found >= least for r in rows}
    right = [found[r.doc_id] == bool(truth[r.doc_id]) for r in tested if r.doc_id in truth and r.doc_id < 900]
    assert len(right) > 200 and sum(right) / len(right) > 0.97


def test_without_labels_documents_stay(spark):
    docs, labels = corpus(spark, 20)
    none = labels.limit(0)
    assert quality.fit(docs, none) is None
    assert {r[0] for r in docs.select(quality.score(F.col("text"), None)).collect()} == {0.5}
    lexicon = toxicity.learn(docs, none)
    assert len(lexicon.terms) == len(toxicity.COMMON)
    assert docs.limit(0).select(toxicity.score(F.col("text"), lexicon)).count() == 0


def test_terms_where_few_texts_are_toxic(spark):
    """One text in 50 is toxic (made up, like its insult), and more of the clean ones quote the insult."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("aeioubcdlmnrst") for _ in range(9))
    docs = [(i, " ".join([word() for _ in range(20)] + ["grobnik"] * (i % 50 == 0 or i % 15 == 1))) for i in range(1500)]
    labels = [(i, int(i % 50 == 0)) for i in range(1500)]
    lexicon = toxicity.learn(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert any("grobnik ".startswith(term) for term, _ in lexicon.terms)


def test_short_insults_are_learned(spark):
    """The only insults (made up) are a word of two letters and the first three of longer ones."""
    pick = random.Random(4)
    word = lambda letters: "".join(pick.choice(letters) for _ in range(6))
    insult = lambda i: "zu" if i % 2 else "vyx" + word("aeioubcdlmnrst")
    docs = [(i, " ".join([word("aeioubcdlmnrst") for _ in range(20)] + [insult(i // 5)] * 2 * (i % 5 == 0))) for i in range(600)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    lexicon = toxicity.learn(docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")))
    assert {"zu ", "vyx"} <= {term for term, _ in lexicon.terms}
    found = docs.select("doc_id", toxicity.score(F.col("text"), lexicon).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in found)


def test_only_near_copies_count_once(spark):
    """Made-up texts: all share one pair of words, that with the least hash of many."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("aeioubcdlmnrst") for _ in range(9))
    shared = min((f"{word()} {word()}" for _ in range(50_000)), key=xxhash.xxh64_intdigest)
    docs = [(i, " ".join([shared] + [word() for _ in range(40)] + ["grobnik"] * (i % 5 == 0))) for i in range(300)]
    copied = [word() for _ in range(100)] + ["vumpel"]
    docs += [(5 * i, " ".join([*copied[:i], word(), *copied[i + 1 :]])) for i in range(60, 100)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).distinct()
    terms = [term for term, _ in toxicity.learn(docs, labels).terms]
    assert any("grobnik ".startswith(term) for term in terms) and not any("vumpel ".startswith(term) for term in terms)


def test_one_text_makes_no_term(spark):
    counts = [("", 11990, 10, 10), ("vumpel ", 0, 3, 1), ("grobnik ", 0, 3, 3), ("word ", 11000, 9, 9), ("clean ", 500, 0, 0)]
    found = toxicity.telling(spark.createDataFrame(counts, "term string, clean long, toxic long, toxic_texts long"))
    assert [r.term for r in found.collect()] == ["grobnik "]


def test_common_abuse_counts_without_labels():
    """Sentences made up for the test."""
    lexicon = toxicity.choose([])
    abusive = ["shut up, you fucking b1tch", "du Arschloch, du Hurensohn", "connard, fils de pute", "eres un gilipollas, cabrón"]
    harmless = ["a chink in the armour", "le train a du retard, un retard de dix minutes", "a spicy dish and a trash can", "the word assess"]
    assert all(toxicity.score_text(text, lexicon) >= 0.7 for text in abusive)
    assert all(toxicity.score_text(text, lexicon) == 0 for text in harmless)


def test_exceptions_equal_those_by_brute_force():
    pick = random.Random(6)
    lexicon = toxicity.Lexicon((("bad", 2.0), ("worse ", 1.0), ("bad thing ", 1.5)), ("not bad", "bad thing or worse", "bad day", "t"))
    whole = r"(?!\w)"
    for _ in range(200):
        text = " ".join(pick.choice(["bad", "badness", "not", "thing", "or", "worse", "worsen", "day\n", "t"]) for _ in range(40))
        excused = [m.span(1) for p in lexicon.exceptions for m in re.finditer(rf"(?=(?<!\w)({p}))", text)]
        hits = [(m.span(1), w) for t, w in lexicon.terms for m in re.finditer(rf"(?=(?<!\w)({t.strip()}){whole if t[-1] == ' ' else ''})", text)]
        total = sum(w for (a, b), w in hits if not any(x <= a and b <= y for x, y in excused))
        assert toxicity.score_text(text, lexicon) == pytest.approx(1 - math.exp(-total / (toxicity.BASE + toxicity.PER_WORD * 40)))


def test_long_texts_take_time_in_proportion():
    lexicon = toxicity.choose([])
    seconds = []
    for size in (20_000, 80_000):
        text = "you loser, a sore loser " * size
        begin = time.perf_counter()
        toxicity.score_text(text, lexicon)
        seconds.append(time.perf_counter() - begin)
    assert seconds[1] < 10 * seconds[0]


def test_folding_exceptions_and_length():
    lexicon = toxicity.Lexicon(((toxicity.fold("loser"), 5.0), (toxicity.fold("ass") + " ", 5.0)), (toxicity.fold("sore loser"),))
    score = lambda text: toxicity.score_text(text, lexicon)
    assert score("you l0ser") == score("you LOSER") == score("you lоsеr") == score("you ｌｏｓｅｒ") > 0.5
    assert score("a sore loser") == score("closer") == score("assets") == score("") == 0
    assert score("loser" + " word" * 2000) < 0.3 < score("loser")
