"""Conversations here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from freqmoments.llm import conversations as c

RIGHT = re.compile("(s?(ua)+)?")


def brute(rows, most_inserted=2):
    """Cheapest edits by trying all of them, with insertions before any row and at the end."""
    best = None
    edits = [[letter for letter in "DKR" if letter == "D" or fault in (c.FINE, c.CUT)] for _, fault in rows]
    for letters in product(*edits):
        for places in product(range(most_inserted + 1), repeat=len(rows) + 1):
            if sum(places) > 2:
                continue
            for roles in product("ua", repeat=letters.count("R") + sum(places)):
                given, audit, said, cost = iter(roles), "", "", 0
                for at, inserts in enumerate(places):
                    for _ in range(inserts):
                        audit, said, cost = audit + "I", said + next(given), cost + 5
                    if at < len(rows):
                        letter, (initial, fault) = letters[at], rows[at]
                        audit += letter
                        said += {"D": "", "K": initial or "-", "R": ""}[letter] or (next(given) if letter == "R" else "")
                        cost += {"D": 2, "K": 0, "R": 1}[letter] + (5 if fault == c.CUT and letter != "D" else 0)
                if RIGHT.fullmatch(said) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


@pytest.mark.parametrize("stretch", [1, 2, 64])
def test_edits_are_the_cheapest_and_first(monkeypatch, stretch):
    monkeypatch.setattr(c, "STRETCH", stretch)
    some = random.Random(stretch)
    for _ in range(150):
        rows = [(some.choice(["s", "u", "u", "a", "a", "x", ""]), some.choice([c.FINE, c.FINE, c.FINE, c.BLANK, c.CUT])) for _ in range(some.randrange(5))]
        assert c.cheapest(rows) == brute(rows), rows


def test_long_conversations_are_cut_into_stretches(monkeypatch):
    some = random.Random(7)
    rows = [(some.choice("suax"), some.choice([c.FINE, c.FINE, c.BLANK, c.CUT])) for _ in range(700)]
    found = c.cheapest(rows)
    monkeypatch.setattr(c, "STRETCH", 1000)
    assert c.cheapest(rows) == found


def test_a_table_of_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"),
        (2, 5, "assistant", "No."), (2, 0, "user", "cut off"), (2, 5, "assistant", "No."), (2, 8, "tool", " \t"),
        (3, None, None, None), (None, 1, "user", "a."), (None, 1, "user", "b."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, key string").repartition(5)
    found = {r.conv_id: r for r in c.repair(frame).collect()}
    assert set(found) == {1, 2, 3, None}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.\nassistant:Yes?"))
    assert tuple(found[2])[1:] == (6, 1, 1, 1, 2, 8, "DDDD", digest(""))
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 2, "D", digest(""))
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 1, 1, "KR", digest("user:a.\nassistant:b."))
    assert c.repair(frame.limit(0)).count() == 0
