import random
import re
import time

from freqmoments.llm import licences


def brute(text):
    """Places of the plain phrases by comparing words everywhere."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for p, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_places_equal_those_by_brute_force(spark):
    pick = random.Random(5)
    parts = [*"gnu GNU general public license Licence. apache CC-BY cc by nc mit MIT! version 3, é K İ x9".split(" "), "GNU General\nPublic License", "apache-license", "mit\x00license"]
    texts = [None, "", "License", "by cc by", "\u212a mit license"] + [" ".join(pick.choice(parts) for _ in range(pick.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, "by cc by", 0)], "doc_id long, text string, words int")
    rows = licences.summary(licences.scan(docs)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert tuple(row[1:6]) == brute(texts[row.doc_id])[:4] + (row.base_labels,)
        assert row.base_labels == brute(texts[row.doc_id])[4]
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score == 1) == bool(row.labels)


def test_further_labels_and_empty_table(spark):
    text = "Licensed under the Apache License, Version 2.0. Permission is hereby granted, free of charge, to any person obtaining a copy"
    docs = spark.createDataFrame([(1, text), (2, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: (r.base_labels, r.labels) for r in licences.summary(licences.scan(docs)).collect()}
    assert found == {1: ("apache", "apache,apache-2.0,mit"), 2: ("", "")}
    assert licences.scan(docs.limit(0)).count() == 0


def test_passages_with_changed_words(spark):
    """Licence passages with words changed, left out or added for the test."""
    texts, want = [], []
    for label, (passage, key) in licences.PASSAGES.items():
        words = passage.split()
        for at in range(len(words)):
            changed = [*words[:at], "xyz", *words[at + 1 :]]
            texts.append("Some words before. " + " ".join(changed).capitalize() + " and after.")
            want.append(label if key in " ".join(changed) else "")
        texts += ["word " * 7 + " ".join([*words[:3], *words[4:]]), " ".join(sorted(words)), "free software " + key]
        want += [label if key in " ".join([*words[:3], *words[4:]]) else "", "", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: {p.label for p in r.places if p.phrase == licences.PASSAGES.get(p.label, ("", ""))[1]} for r in licences.scan(docs, {}, {"no such phrase": "none"}).collect()}
    assert [found[i] for i in range(len(texts))] == [{w} - {""} for w in want]


def test_long_texts_take_time_in_proportion(spark):
    seconds = []
    for size in (1, 10_000, 40_000):
        docs = spark.createDataFrame([(1, "gnu apache general license mit by cc " * size)], "doc_id long, text string")
        begin = time.perf_counter()
        assert licences.scan(docs).first().n_words == 7 * size
        seconds.append(time.perf_counter() - begin)
    assert seconds[2] < 8 * seconds[1]
