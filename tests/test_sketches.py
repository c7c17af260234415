import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from freqmoments.operators import kmv, tidemark, tow
from freqmoments.operators.seeds import seed_sketches

UNIQUE = [str(i) for i in range(10_000)]


def value(df, col):
    return df.first()[col]


def sketch_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---- bottom-k -------------------------------------------------------------


@pytest.mark.parametrize("k", [256, 1024])
def test_kmv_exact_below_k(keys, k):
    small = [str(i) for i in range(200)] + [None, ""]
    assert value(kmv.bjkst_f0(keys(small), "key", k=k), "f0_estimate") == 202.0


@pytest.mark.parametrize("k", [256, 1024])
def test_kmv_full_sketch_and_doubling(keys, k):
    one = kmv.kmv_sketch(keys(UNIQUE), "key", k=k)
    two = kmv.kmv_sketch(keys(UNIQUE * 2, 5), "key", k=k)
    assert one.count() == 5 * k
    assert sketch_rows(one, ["trial", "h"]) == sketch_rows(two, ["trial", "h"])
    est = value(kmv.kmv_f0(one), "f0_estimate")
    assert abs(est / 10_000 - 1) < 0.15


def test_window_and_top_k_plans_agree(keys):
    df = keys(UNIQUE)
    via_window = kmv.kmv_sketch(df.withColumn("g", F.lit("x")), "key", k=1024, by=["g"]).drop("g")
    via_top_k = kmv.kmv_sketch(df, "key", k=1024)
    assert sketch_rows(via_window, ["trial", "h"]) == sketch_rows(via_top_k, ["trial", "h"])


def test_kmv_estimate_final_step(spark):
    sketch = spark.createDataFrame(
        [(42, 2, 2, 0, 5), (42, 2, 2, 0, 2**58 - 1), (42, 2, 2, 1, 7), (42, 2, 2, 1, 2**57 - 1)],
        "seed int, k int, trials int, trial int, h bigint",
    )
    per_trial = {r["trial"]: r["estimate"] for r in kmv.kmv_estimate(sketch).collect()}
    assert per_trial == {0: 8.0, 1: 16.0}
    assert value(kmv.kmv_f0(sketch), "f0_estimate") == 12.0


def test_kmv_empty(keys):
    assert kmv.kmv_sketch(keys([]), "key").count() == 0
    assert value(kmv.bjkst_f0(keys([]), "key"), "f0_estimate") == 0.0


@pytest.mark.parametrize("k", [256, 1024])
def test_kmv_merge_equals_sketch_of_union(keys, k):
    a = keys(UNIQUE[:6000] + [None])
    b = keys(UNIQUE[4000:] + [""])
    merged = kmv.kmv_merge(kmv.kmv_sketch(a, "key", k=k), kmv.kmv_sketch(b, "key", k=k))
    whole = kmv.kmv_sketch(a.unionByName(b), "key", k=k)
    cols = ["seed", "k", "trials", "trial", "h"]
    assert sketch_rows(merged, cols) == sketch_rows(whole, cols)


def test_kmv_merge_refuses_other_parameters(keys):
    a = kmv.kmv_sketch(keys(UNIQUE[:500]), "key", k=512)
    b = kmv.kmv_sketch(keys(UNIQUE[500:]), "key", k=1024)
    with pytest.raises(PySparkException):
        kmv.kmv_merge(a, b).collect()


def test_kmv_overlap(keys):
    a = keys(UNIQUE[:3000])
    b = keys(UNIQUE[1000:4000])
    r = kmv.kmv_overlap(kmv.kmv_sketch(a, "key", k=1024), kmv.kmv_sketch(b, "key", k=1024)).first()
    assert abs(r["jaccard"] - 0.5) < 0.1
    assert abs(r["union_f0"] / 4000 - 1) < 0.1
    assert abs(r["intersection_f0"] / 2000 - 1) < 0.2


def test_sizes_are_checked_before_planning(keys):
    with pytest.raises(ValueError):
        kmv.kmv_sketch(keys(["a"]), "key", k=0)
    with pytest.raises(ValueError):
        tidemark.tidemark_sketch(keys(["a"]), "key", trials=0)
    with pytest.raises(ValueError):
        tow.tow_sketch(keys(["a"]), "key", width=0)


# ---- tidemark -------------------------------------------------------------


def test_tidemark_upper_median(spark):
    regs = spark.createDataFrame([(42, 4, t, z) for t, z in enumerate([1, 2, 3, 4])], "seed int, trials int, trial int, z int")
    assert abs(value(tidemark.tidemark_f0_from_sketch(regs), "f0_estimate") - 2**3.5) < 1e-12


def test_tidemark_laws(keys):
    base = UNIQUE[:3000] + [None, ""]
    one = tidemark.tidemark_sketch(keys(base), "key")
    doubled = tidemark.tidemark_sketch(keys(base * 2, 5), "key")
    raw = tidemark.tidemark_sketch(keys(base * 2, 5), "key", preaggregate=False)
    cols = ["seed", "trials", "trial", "z"]
    assert sketch_rows(one, cols) == sketch_rows(doubled, cols) == sketch_rows(raw, cols)
    merged = tidemark.tidemark_merge(
        tidemark.tidemark_sketch(keys(base[:2000]), "key"), tidemark.tidemark_sketch(keys(base[1000:]), "key")
    )
    assert sketch_rows(merged, cols) == sketch_rows(one, cols)
    with pytest.raises(PySparkException):
        tidemark.tidemark_merge(one, tidemark.tidemark_sketch(keys(base), "key", seed=7)).collect()


def test_tidemark_empty(keys):
    assert tidemark.tidemark_sketch(keys([]), "key").count() == 0
    assert value(tidemark.tidemark_f0(keys([]), "key"), "f0_estimate") == 0.0


# ---- tug-of-war -----------------------------------------------------------


@pytest.mark.parametrize("shape", [(1, 1), (7, 4), (60, 5), (61, 3)])
def test_tow_single_key_is_exact(keys, shape):
    w, d = shape
    assert value(tow.tow_f2(keys(["A"] * 1000), "key", w, d, seed=3), "f2_estimate") == Decimal(1_000_000)


def test_tow_final_step(spark):
    schema = "seed int, width int, depth int, cell int, z bigint"
    two_by_two = spark.createDataFrame([(42, 2, 2, c, z) for c, z in enumerate([1, 2, 3, 4])], schema)
    assert value(tow.tow_f2_from_sketch(two_by_two), "f2_estimate") == Decimal(7)
    huge = spark.createDataFrame([(42, 1, 1, 0, 4_000_000_000)], schema)
    assert value(tow.tow_f2_from_sketch(huge), "f2_estimate") == Decimal(16_000_000_000_000_000_000)


def test_tow_laws(keys):
    base = (UNIQUE[:500] * 3) + ["A"] * 50 + [None] * 4
    cols = ["seed", "width", "depth", "cell", "z"]
    one = tow.tow_sketch(keys(base), "key")
    doubled = {r["cell"]: r["z"] for r in tow.tow_sketch(keys(base * 2, 5), "key").collect()}
    assert {r["cell"]: 2 * r["z"] for r in one.collect()} == doubled
    raw = tow.tow_sketch(keys(base, 4), "key", preaggregate=False)
    assert sketch_rows(raw, cols) == sketch_rows(one, cols)
    merged = tow.tow_merge(tow.tow_sketch(keys(base[:700]), "key"), tow.tow_sketch(keys(base[700:]), "key"))
    assert sketch_rows(merged, cols) == sketch_rows(one, cols)
    wide = tow.tow_sketch(keys(base), "key", 200, 7)
    assert sketch_rows(tow.tow_slice(wide, 60, 5), cols) == sketch_rows(one, cols)
    with pytest.raises(PySparkException):
        tow.tow_merge(one, tow.tow_sketch(keys(base), "key", width=30)).collect()


def test_tow_join_estimate(keys):
    a = keys(UNIQUE[:300] * 2 + ["A"] * 40)
    same = value(tow.tow_join_estimate(tow.tow_sketch(a, "key"), tow.tow_sketch(a, "key")), "join_estimate")
    assert same == value(tow.tow_f2(a, "key"), "f2_estimate")


def test_tow_empty(keys):
    assert tow.tow_sketch(keys([]), "key").count() == 0
    assert value(tow.tow_f2(keys([]), "key"), "f2_estimate") == Decimal(0)


@pytest.mark.parametrize("k", [1024, 2500])
def test_grouped_bottom_k_in_passes(keys, k):
    values = UNIQUE + [None, ""]
    df = keys(values).withColumn("g", F.when(F.col("key").endswith("7"), F.lit(None)).otherwise(F.lit("x")))
    grouped = kmv.kmv_sketch(df, "key", k=k, by=["g"])
    for group in (None, "x"):
        part = df.filter(F.col("g").eqNullSafe(group))
        want = sketch_rows(kmv.kmv_sketch(part, "key", k=k), ["trial", "h"])
        got = sketch_rows(grouped.filter(F.col("g").eqNullSafe(group)), ["trial", "h"])
        assert got == want


def test_accuracy_reports(keys):
    from freqmoments.operators.reports import f0_accuracy_report, f2_accuracy_report

    values = [str(i) for i in range(300)] * 2 + [None]
    f0 = {r["method"]: r for r in f0_accuracy_report(keys(values), "key").collect()}
    assert f0["bjkst"]["estimate"] == 301.0 and f0["bjkst"]["exact"] == 301
    assert f0["bjkst"]["rel_error"] == 0.0 and f0["bjkst"]["within_tolerance"]
    f2 = f2_accuracy_report(keys(["A"] * 50), "key", shapes=((1, 1), (4, 3))).collect()
    assert {(r["width"], r["depth"], int(r["estimate"]), int(r["exact"])) for r in f2} == {(1, 1, 2500, 2500), (4, 3, 2500, 2500)}
    empty = {r["method"]: r for r in f0_accuracy_report(keys([]), "key").collect()}
    assert empty["bjkst"]["rel_error"] is None and empty["bjkst"]["within_tolerance"] is False


def estimate_of_merge(keys, kind, **other):
    """The estimate from two merged sketches of one kind, the second with `other` parameters."""
    build, merge, estimate = {
        "kmv": (kmv.kmv_sketch, kmv.kmv_merge, kmv.kmv_f0),
        "tidemark": (tidemark.tidemark_sketch, tidemark.tidemark_merge, tidemark.tidemark_f0_from_sketch),
        "tow": (tow.tow_sketch, tow.tow_merge, tow.tow_f2_from_sketch),
    }[kind]
    bag = keys([f"k{i}" for i in range(300)])
    return estimate(merge(build(bag), build(bag, **other)))


@pytest.mark.parametrize(
    "kind, other",
    [("kmv", {"seed": 7}), ("kmv", {"k": 64}), ("kmv", {"trials": 3}), ("tidemark", {"seed": 7}), ("tidemark", {"trials": 12}),
     ("tow", {"seed": 7}), ("tow", {"width": 30}), ("tow", {"depth": 3})],
)
def test_estimating_from_an_unequal_merge_fails(keys, kind, other):
    with pytest.raises(Exception, match="cannot merge"):
        estimate_of_merge(keys, kind, **other).collect()
    assert len(estimate_of_merge(keys, kind).collect()) == 1


@pytest.mark.parametrize("k", [1, 1000, 1001, 2500])
def test_bottom_k_equals_a_sort(spark, k):
    pick = random.Random(k)
    values = {(g, t): [pick.randrange(5000 * size) * 7 for _ in range(size)] for g, size in (("a", 9000), (None, 1200), ("c", 3)) for t in (0, 1)}
    rows = spark.createDataFrame([(g, t, h, k) for (g, t), hs in values.items() for h in hs + hs[:50]], "g string, trial int, h long, k int")
    for limit, by in ((k, ["g"]), (F.col("k"), ["g", "k"])):
        found = {}
        for row in kmv.bottom_k(rows, limit, by).collect():
            found.setdefault((row.g, row.trial), []).append(row.h)
        assert {key: sorted(hs) for key, hs in found.items()} == {key: sorted(set(hs))[:k] for key, hs in values.items()}


@pytest.mark.parametrize("keys, tasks", [(3000, 3), (9000, 1)])
def test_sketches_of_many_seeds_equal_single_ones(spark, keys, tasks):
    freqs = spark.createDataFrame([(None, 3), ("", 1), *((f"k{i}", i % 7 + 1) for i in range(keys))], "key string, freq long").repartition(tasks)
    parts = seed_sketches(freqs, keys + 2, 3, 20, 2, 4, 25, 3).persist()
    for seed in range(3):
        some = parts.filter(F.col("seed") == seed)
        merged = kmv.kmv_merge(some.filter("kind = 'kmv'")), tidemark.tidemark_merge(some.filter("kind = 'tidemark'")), tow.tow_merge(some.filter("kind = 'tow'"))
        single = (
            kmv.kmv_sketch(freqs, "key", 20, 2, seed, freq="freq"),
            tidemark.tidemark_sketch(freqs, "key", 4, seed, freq="freq"),
            tow.tow_sketch(freqs, "key", 25, 3, seed, freq="freq"),
        )
        for a, b in zip(merged, single):
            assert sorted(tuple(r) for r in a.select(b.columns).collect()) == sorted(tuple(r) for r in b.collect())
