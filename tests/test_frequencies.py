"""Moments of a stored frequency table. Plates are made up for the tests."""

from executed import rows_sorted
from pyspark.sql import functions as F

from freqmoments.operators import kmv
from freqmoments.plans import frequencies


def test_few_hashes_are_sorted(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, "tickets").otherwise("camera_reads").alias("source"), (F.col("id") % 50_000).cast("string").alias("plate"), F.lit(2).cast("long").alias("freq"))
    found = frequencies.moments_of_frequencies(rows)
    figures = {r["source"]: r for r in found.collect()}
    assert max(rows_sorted(found)) < 2 * 5 * 1.1 * (4 * 1024 + kmv.TRIMMED)
    for source, some in {"both": rows, "tickets": rows.filter("source = 'tickets'")}.items():
        assert figures[source]["bjkst_f0"] == kmv.bjkst_f0(some, "plate").first()[0]
        assert figures[source]["f0"] == some.select("plate").distinct().count()
