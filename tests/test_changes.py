"""Changes and evenness against the same worked out from all rows. Keys are made up for the tests."""

import datetime
import math
import random
from collections import Counter

import pytest

from executed import rows_shuffled
from freqmoments.operators import changes, entropy


def check_changes(counts, found, days=7):
    """``counts``: for each date a Counter of keys. ``found``: (date, key) -> estimate."""
    assert {date for date, _ in found} <= set(sorted(counts)[1:])
    for date in sorted(counts)[1:]:
        now, before = counts[date], counts.get(date - datetime.timedelta(days=days), Counter())
        change = {key: now[key] - before[key] for key in now | before}
        size = math.sqrt(sum(c * c for c in change.values()))
        told = {key: estimate for (day, key), estimate in found.items() if day == date}
        assert {key for key, c in change.items() if c and abs(c) >= 0.1 * size} <= set(told)
        for key, estimate in told.items():
            assert change[key] != 0 and abs(change[key]) >= 0.05 * size
            assert abs(estimate - change[key]) <= 0.025 * size


def test_tasks_do_not_each_send_all_sketches(spark, monkeypatch):
    monkeypatch.setattr(changes, "CELLS", 64)
    monkeypatch.setattr(changes, "SPELLING_CELLS", 16)
    counts = spark.range(40_000, numPartitions=40).selectExpr("date_add(date'2026-01-05', int(id % 5) * 7) as day", "string(id) as key", "id as n")
    sketches = changes.change_sketch(counts, "key", "n", "day")
    assert sketches.collect()
    assert sum(n for n in rows_shuffled(sketches) if n != 40_000) <= 5 * changes.PARTS * (7 * 64 + 3 * 16)


def true_entropy(rows):
    return -sum(n / len(rows) * math.log2(n / len(rows)) for n in Counter(rows).values())


@pytest.mark.parametrize("hot", [0, 0.3, 0.99])
def test_entropy_of_some_draws(spark, keys, hot):
    pick = random.Random(3)
    rows = [None if pick.random() < hot else f"k{int(pick.paretovariate(0.5)) % 20_000}" for _ in range(60_000)]
    frame = keys(rows).checkpoint()
    got = entropy.entropy(frame, entropy.drawn_keys(frame, draws=20_000).checkpoint()).first()
    true = true_entropy(rows)
    assert got["n"] == len(rows) and abs(got["entropy_estimate"] - true) <= max(0.05, 0.03 * true)
    assert abs(got["evenness_estimate"] - true / math.log2(len(set(rows)))) <= 0.05


@pytest.mark.parametrize("rows, bits, evenness", [([], 0, None), ([None] * 3, 0, None), ([None, ""], 1, 1), (["a", "a", "a", "b"], 0.8113, 0.8113)])
def test_entropy_of_few_rows(spark, keys, rows, bits, evenness):
    got = entropy.entropy(keys(rows), entropy.drawn_keys(keys(rows))).first()
    assert tuple(got) == (len(rows), pytest.approx(bits, abs=1e-4), evenness if evenness is None else pytest.approx(evenness, abs=1e-4))
