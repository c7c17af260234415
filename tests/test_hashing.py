from hashlib import md5

import pytest
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_hash, trailing_zeros
from freqmoments.functions.many_hashes import Keys

# Hash 0 of seed 42 for a few keys, the same in Spark and DuckDB.
GOLDEN = {
    None: 761537681252206945,
    "": 414663141346513979,
    "A": 973378848291546994,
    "ABC1234": 445926258375863788,
    "ü東😀": 438994716198279485,
}


def test_golden_vectors(spark, keys):
    df = keys(list(GOLDEN), 1)
    got = {r["key"]: r["h"] for r in df.select("key", key_hash(42, 0, F.col("key")).alias("h")).collect()}
    assert got == GOLDEN


def test_hash_is_60_bits_and_depends_on_index_and_seed(spark, keys):
    df = keys(["x", "y", None], 1)
    rows = df.select(key_hash(42, 0, "key").alias("a"), key_hash(42, 1, "key").alias("b"), key_hash(7, 0, "key").alias("c")).collect()
    for r in rows:
        assert 0 <= r["a"] < 2**60
        assert r["a"] != r["b"] and r["a"] != r["c"]


def test_integer_keys_hash_as_decimal_text(spark):
    df = spark.createDataFrame([(123,), (-5,)], "v bigint")
    a = df.select(key_hash(42, 0, "v").alias("h")).collect()
    b = spark.createDataFrame([("123",), ("-5",)], "v string").select(key_hash(42, 0, "v").alias("h")).collect()
    assert [r["h"] for r in a] == [r["h"] for r in b]


def test_trailing_zeros(spark):
    df = spark.createDataFrame([(0,), (1,), (8,), (12,), (2**59,)], "h bigint")
    got = [r["z"] for r in df.select(trailing_zeros(F.col("h")).alias("z")).collect()]
    assert got == [60, 0, 3, 2, 59]


def test_many_hashes_equal_single_ones():
    texts = [None, "", "é🙂", "x" * 31, "x" * 32, "y" * 500, *(str(i) * (i % 9) for i in range(300))]
    keys = Keys(texts)
    for seed, index in ((0, 0), (42, 3), (199, 11), (2**31 - 1, 4)):
        want = [md5(":".join([str(seed), str(index), *([] if t is None else [t])]).encode()).hexdigest()[:15] for t in texts]
        assert keys.hashes(seed, index).tolist() == [int(digits, 16) for digits in want]


@pytest.mark.parametrize("texts", [["ABC1234"], [None, "", "y" * 500, "é🙂"], [None]])
def test_many_indexes_give_a_row_each(texts):
    keys = Keys(texts)
    together = keys.hashes(7, range(12))  # with indexes of one digit and of two
    assert together.tolist() == [keys.hashes(7, index).tolist() for index in range(12)]
