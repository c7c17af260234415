"""Texts here are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from freqmoments.llm import filter_audit


def failed(text, earlier):
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    return {
        letter
        for letter, fails in zip(
            "ABCDE",
            (
                len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= x <= "Z" for x in text) > 3 * len(text),
                any(x in "#$%&*|" for x in text), text in earlier,
            ),
        )
        if fails
    }


def brute(docs, labels):
    """Runs all filters in all orders over (id, text, part)."""
    fails, earlier = {}, set()
    for i, text, part in sorted(docs, key=lambda d: d[0]):
        fails[i] = failed(text or "", earlier), part or ""
        earlier.add(text or "")
    out = {}
    for part in {p for _, p in fails.values()}:
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = {i for i, (_, p) in fails.items() if p == part}
            everyone = set(left)
            for step, letter in enumerate(order, 1):
                all_failing = {i for i in everyone if letter in fails[i][0]}
                gone = left & all_failing
                redundant = all_failing - left
                left -= gone
                shapley[letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(redundant), sum(fails[i][0] == {letter} for i in everyone),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
        for order, step in {(o, s) for p, o, s in out if p == part}:
            out[part, order, step].append(shapley[order[step - 1]])
    return out


def test_audit_equals_running_the_filters(spark):
    some = random.Random(3)
    texts = [None, "", "Short.", " \t", "word " * 300, "ÄÖÜ é " * 250, "# " + " ".join(map(str, range(250)))]
    texts += [" ".join(some.choice(["a", "B", "CC", "d%", "éè", str(some.random())]) for _ in range(some.choice([50, 199, 200, 400]))) for _ in range(25)]
    docs = [(i, some.choice(texts), some.choice(["en", "de", None, ""])) for i in range(150)]
    labels = {i: (some.choice([0, 1, None]), some.choice([0, 1, None])) for i in range(0, 150, 2)}
    frame = spark.createDataFrame([(*d, 5, "x") for d in docs], "doc_id long, text string, lang string, mask int, digest string").repartition(4)
    marks = spark.createDataFrame([(i, *v, "x") for i, v in labels.items()], "doc_id long, quality int, toxic int, text string")
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit(frame, marks).collect()}
    assert found == brute(docs, labels)


def test_odd_tables(spark):
    marks = spark.createDataFrame([(1, 1, 1), (1, 0, 0)], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en")], "doc_id long, text string, lang string")
    rows = {(r.filter_order, r.step): r for r in filter_audit.audit(frame, marks).collect()}
    assert len(rows) == 600
    assert (rows["EABCD", 1].kept, rows["EABCD", 1].removed, rows["ABCDE", 5].redundant) == (1, 2, 2)
    assert filter_audit.audit(frame.limit(0), marks).count() == 0
    assert filter_audit.audit(frame, marks.limit(0)).where("good_lost > 0").count() == 0


def test_fields_hold_large_counts():
    many = 2**62
    assert filter_audit.unpack(many * filter_audit.outcomes(31)).max() == many
