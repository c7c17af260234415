"""Estimates from stored samples and counters against exact values."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from freqmoments.operators import registers, samples
from freqmoments.plans import camera, tickets
from freqmoments.sources.store import fresh_folder

def skewed(pick, size, hot):
    """Made-up keys: a few hot ones, many rare ones and NULL."""
    return [pick.choice([hot, None, "", f"h{pick.randrange(20)}"] + [f"k{pick.randrange(size)}"] * 4) for _ in range(size)]


@pytest.mark.parametrize("keys,kept,allowed", [(10**6, 10**6, 1e-9), (3000, 20_000, 0.1)])
def test_filtered_join_sizes(spark, keys, kept, allowed):
    pick = random.Random(1)
    left = [(k, pick.randrange(10), i) for i, k in enumerate(skewed(pick, 20_000, "hot"))]
    right = [(k, pick.choice("abc"), i) for i, k in enumerate(skewed(pick, 40_000, "hot"))]
    one = samples.join_sample(spark.createDataFrame(left, "key string, x int, id int"), "key", keys, kept)
    other = samples.join_sample(spark.createDataFrame(right, "key string, y string, id int"), "key", keys, kept)
    assert one.count() <= kept + 1.2 * samples.FEWEST * keys
    few, some = F.col("x") < 3, F.col("y") == "a"
    filters = {"all": (None, None), "left": (few, None), "both": (few, some), "none": (None, F.col("y") == "z")}
    found = {r["filter"]: r["join_estimate"] for r in samples.join_sizes(one, other, filters).collect()}
    tests = {"all": (lambda x: True, lambda y: True), "left": (lambda x: x < 3, lambda y: True), "both": (lambda x: x < 3, lambda y: y == "a"), "none": (lambda x: True, lambda y: False)}
    for name, (a, b) in tests.items():
        counts = Counter(k for k, y, _ in right if b(y))
        assert found[name] == pytest.approx(sum(counts[k] for k, x, _ in left if a(x)), rel=allowed), name


def test_join_sizes_of_empty_tables(spark):
    one = samples.join_sample(spark.createDataFrame([], "key string, x int"), "key")
    assert {r["join_estimate"] for r in samples.join_sizes(one, one, {"all": (None, None)}).collect()} == {0.0}


def test_filtered_join_of_tickets_and_reads(spark, sf001):
    found = {r["filter"]: r["join_estimate"] for r in tickets.filtered_join_estimates(spark, sf001).collect()}
    ours, reads = tickets.tickets(spark, sf001), camera.reads(spark, sf001)
    for name, keep_ours, keep_reads in (("all", "true", "true"), ("both", "plate_type = 'COM'", "confidence >= 0.9 and not isnan(confidence)")):
        a, b = (t.filter(c).groupBy("plate").count() for t, c in ((ours, keep_ours), (reads, keep_reads)))
        true = a.join(b.withColumnRenamed("count", "n"), a["plate"].eqNullSafe(b["plate"])).agg(F.sum(F.col("count") * F.col("n"))).first()[0]
        assert abs(found[name] - true) <= max(0.1 * true, 0.01 * found["all"])


def test_counters_forget_withdrawn_rows(spark):
    changes = [(0, f"a{i}", 1) for i in range(30_000)] + [(2, f"a{i}", -1) for i in range(29_000)] + [(3, f"a{i}", -1) for i in range(29_000, 30_000)]
    frame = spark.createDataFrame(changes + [(4, None, 1), (4, "", 2)], "at long, key string, change long")
    rows = frame.select("at", registers.cell("key").alias("c"), "change").select("at", "c.*", "change")
    found = {r["at"]: (r["rows"], r["f0_estimate"]) for r in registers.distinct_over_time(rows, 0, 4).collect()}
    assert set(found) == {0, 1, 2, 4}
    assert found[0] == found[1] == (30_000, pytest.approx(30_000, rel=0.08))
    assert found[2] == (1000, pytest.approx(1000, rel=0.05)) and found[4] == (3, pytest.approx(2, abs=0.1))


def test_deliveries_replace_earlier_rows(spark, sf0001):
    rows = tickets.tickets(spark, sf0001)
    middle = rows.agg(F.percentile_approx(F.unix_date(F.to_date("received_at")), 0.5)).first()[0]
    state = fresh_folder(spark, "test_deliveries")
    tickets.deliver_tickets(spark, rows.filter(F.unix_date(F.to_date("received_at")) <= middle), state)
    tickets.deliver_tickets(spark, rows, state)  # the first half comes again
    tickets.deliver_tickets(spark, rows.limit(100), state)
    found = {r["delivery_day"]: r for r in tickets.delivered_plates(spark, state).collect()}
    current = {}
    days = sorted({(r["received_at"], r["summons_id"], r["plate"] or "-", r["plate"]) for r in rows.collect()})
    for at, (received, summons, _, plate) in enumerate(days):
        current[summons] = plate
        if at + 1 == len(days) or days[at + 1][0].date() != received.date():
            day, true = found.pop(received.date()), len(set(current.values()))
            assert day["tickets"] == len(current)
            assert abs(day["f0_estimate"] - true) <= max(5, 0.1 * true)
    assert not found
