"""Exact and sketched moments taken from a stored frequency table.

The rows are counted once; every figure then comes from the counts, which may
also have been stored by an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.operators import exact, kmv, tidemark, tow
from freqmoments.operators.combine import stack
from freqmoments.plans.camera import KMV_K, KMV_TRIALS, SEED, TIDEMARK_TRIALS, TOW_DEPTH, TOW_WIDTH
from freqmoments.sources.store import fresh_folder, keep
from freqmoments.sources.tables import read_table

SOURCES = ("camera_reads", "tickets")


def store_frequencies(spark: SparkSession, tables_dir: str, state: str) -> DataFrame:
    """Stores how many rows of camera reads and of tickets hold each plate."""
    rows = [read_table(spark, tables_dir, name).select(F.lit(name).alias("source"), "plate") for name in SOURCES]
    return keep(exact.key_frequencies(stack(rows), "plate", ["source"], "plate"), state)


def with_both(rows: DataFrame) -> DataFrame:
    """Every row for its own source and for 'both'."""
    return rows.withColumn("source", F.explode(F.array("source", F.lit("both"))))


def moments_of_frequencies(freqs: DataFrame) -> DataFrame:
    """``source, n, f0, f2, bjkst_f0, tidemark_f0, tow_f2`` of a frequency table
    (``source, plate, freq``), for each source and for 'both' together, whose sketches
    are merged from those of the sources."""
    by = ["source"]
    counts = exact.key_counts(with_both(freqs), "plate", by, "freq").select("source", F.col("_n").alias("freq"))
    every = freqs.sparkSession.createDataFrame([(s, 0, 0) for s in (*SOURCES, "both")], "source string, n bigint, f0 bigint")
    sizes = exact.key_counts(freqs, "plate", by, "freq").groupBy("source").agg(F.count(F.lit(1)).alias("keys"))
    distinct = F.element_at(sizes.agg(F.map_from_entries(F.collect_list(F.struct("source", "keys")))).scalar(), F.col("source"))
    smallest = kmv.kmv_sketch(freqs, "plate", KMV_K, KMV_TRIALS, SEED, by, "freq", distinct)
    registers = tidemark.tidemark_sketch(freqs, "plate", TIDEMARK_TRIALS, SEED, by=by, freq="freq")
    counters = tow.tow_sketch(freqs, "plate", TOW_WIDTH, TOW_DEPTH, SEED, by=by, freq="freq")
    figures = stack([
        every,
        exact.moments_from_frequencies(counts, by),
        kmv.kmv_f0(kmv.kmv_merge(with_both(smallest), by=by, k=KMV_K), by).withColumnRenamed("f0_estimate", "bjkst_f0"),
        tidemark.tidemark_f0_from_sketch(tidemark.tidemark_merge(with_both(registers), by=by), by, "tidemark_f0"),
        tow.tow_f2_from_sketch(tow.tow_merge(with_both(counters), by=by), by, "tow_f2"),
    ])
    names = [c for c in figures.columns if c != "source"]
    zero = {c: F.lit(0).cast(figures.schema[c].dataType) for c in names}
    return figures.groupBy("source").agg(*[F.coalesce(F.max(c), zero[c]).alias(c) for c in names])


def frequency_table_moments(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Stores the frequency table of plates in ``state``, then takes all moments from it."""
    return moments_of_frequencies(store_frequencies(spark, tables_dir, state or fresh_folder(spark, "frequencies")))
