from concurrent.futures import ThreadPoolExecutor

import pytest

from freqmoments.operators import  tidemark, tow
from freqmoments.sources import store
from freqmoments.sources.store import fresh_folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_every_writer_keeps_its_rows(spark):
    path = fresh_folder(spark, "test_table")
    assert store.every(spark, path, "a int").count() == store.latest(spark, path, "a int").count() == 0
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: store.keep(spark.createDataFrame([(i,)], "a int"), path), range(8)))
    assert rows(store.every(spark, path, "a int").select("a")) == [(i,) for i in range(8)]
    last = store.keep(spark.createDataFrame([(8,), (9,)], "a int"), path)
    assert rows(last) == rows(store.latest(spark, path, "a int")) == [(8,), (9,)]


def test_stopped_writes_are_not_read(spark, tmp_path):
    store.keep(spark.createDataFrame([(1,)], "a int"), str(tmp_path))
    stopped = tmp_path / "run=9"
    spark.createDataFrame([(2,)], "a int").write.parquet(str(stopped))
    (stopped / "_SUCCESS").unlink()
    assert rows(store.latest(spark, str(tmp_path), "a int")) == rows(store.every(spark, str(tmp_path), "a int").select("a")) == [(1,)]
