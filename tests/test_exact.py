from decimal import Decimal

from freqmoments.operators import exact

TINY = ["A", "A", "A", "B", "B", "C"]
NULLS = [None, None, "", "A"]
# Made-up keys: non-ASCII and a very long one.
WIDE = ["AŁ", "BA", "ü東😀", "x" * 100_000]


def moments(df):
    r = exact.exact_moments(df).first()
    return r["n"], r["f0"], r["f2"]


def test_definitions(keys):
    assert moments(keys(TINY)) == (6, 3, Decimal(14))
    assert exact.exact_f0(keys(TINY)).first()["f0"] == 3
    assert exact.exact_f2(keys(TINY)).first()["f2"] == Decimal(14)


def test_empty_input_gives_zeros(keys):
    assert moments(keys([])) == (0, 0, Decimal(0))
    assert exact.exact_f0(keys([])).first()["f0"] == 0
    assert exact.exact_f2(keys([])).first()["f2"] == Decimal(0)


def test_null_is_one_key_apart_from_empty(keys):
    assert moments(keys(NULLS)) == (4, 3, Decimal(6))


def test_wide_text(keys):
    assert moments(keys(WIDE)) == (4, 4, Decimal(4))


def test_one_hot_and_doubling(keys):
    assert moments(keys(["A"] * 1000)) == (1000, 1, Decimal(1_000_000))
    unique = [str(i) for i in range(10_000)]
    assert moments(keys(unique)) == (10_000, 10_000, Decimal(10_000))
    assert moments(keys(unique * 2)) == (20_000, 10_000, Decimal(40_000))


def test_order_and_partitioning_do_not_matter(keys):
    values = TINY * 7 + NULLS * 3
    first = moments(keys(values, 1))
    assert moments(keys(list(reversed(values)), 7)) == first


def test_frequency_laws(keys):
    values = TINY * 3 + NULLS + ["Z"]
    freqs = exact.frequency_of_frequencies(keys(values)).collect()
    n, f0, f2 = moments(keys(values))
    assert sum(r["keys"] for r in freqs) == f0
    assert sum(r["freq"] * r["keys"] for r in freqs) == n
    assert sum(r["freq"] ** 2 * r["keys"] for r in freqs) == f2


def test_top_keys_ties_and_shares(keys):
    values = ["B", "B", "A", "A", None, None, "C"]
    rows = exact.top_keys(keys(values), n=3).collect()
    assert [(r["rank"], r["key"], r["freq"]) for r in rows] == [(1, "A", 2), (2, "B", 2), (3, None, 2)]
    assert abs(rows[0]["row_share"] - 2 / 7) < 1e-12
    assert abs(rows[0]["f2_share"] - 4 / 13) < 1e-12


def test_join_size_and_overlap(spark, keys):
    a = keys(["A", "A", None, "B"])
    b = keys(["A", None, None, "C"])
    assert exact.join_size(a, "key", b, "key").first()["join_size"] == Decimal(2 * 1 + 1 * 2)
    o = exact.key_overlap(a, "key", b, "key").first()
    assert (o["a_f0"], o["b_f0"], o["both"], o["either"]) == (3, 3, 2, 4)
    assert o["jaccard"] == 0.5
    empty = keys([])
    assert exact.key_overlap(empty, "key", empty, "key").first()["jaccard"] is None


def test_self_join_size_equals_join_row_count(spark, keys):
    values = TINY + NULLS
    df = keys(values)
    l = df.withColumnRenamed("key", "l")
    r = df.withColumnRenamed("key", "r")
    pairs = l.join(r, l["l"].eqNullSafe(r["r"])).count()
    assert exact.exact_f2(df).first()["f2"] == Decimal(pairs)
