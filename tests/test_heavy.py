"""Keys here are made up for the tests."""

import random
from collections import Counter

import pytest

from freqmoments.operators import heavy


@pytest.mark.parametrize("order", ["mixed", "sorted", "rare last"])
@pytest.mark.parametrize("partitions", [1, 40])
def test_bounds_always_hold(spark, order, partitions):
    pick = random.Random(2)
    rows = [pick.choice(["hot", None, "", f"h{pick.randrange(30)}", *[f"k{pick.randrange(10_000)}"] * 5]) for _ in range(30_000)]
    true = Counter(rows)
    if order != "mixed":
        rows.sort(key=lambda k: (true[k] * (-1 if order == "rare last" else 1), str(k)))
    frame = spark.createDataFrame([(r,) for r in rows], "key string").coalesce(1)
    frame = frame.repartition(partitions) if partitions > 1 else frame
    found = {r["key"]: r for r in heavy.heavy_keys(frame, one_in=100, counters=1000).collect()}
    assert {k for k, n in true.items() if n >= len(rows) / 100} <= set(found)
    for key, r in found.items():
        assert r["freq_low"] <= true[key] <= r["freq_high"] <= r["freq_low"] + len(rows) / 1000
        assert true[key] >= len(rows) / 100 - len(rows) / 1000


def test_small_inputs_are_exact(spark):
    frame = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert sorted(map(tuple, heavy.heavy_keys(frame).collect()), key=str) == [("a", 2, 2), (None, 1, 1)]
    assert heavy.heavy_keys(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        heavy.heavy_keys(frame, one_in=100, counters=100)
