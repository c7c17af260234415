"""Moments of the benchmark key columns of the shared tables.

Keys are taken as text (integers as plain decimal digits), so the sketches are
those of the column's values as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.operators import exact, kmv, tidemark, tow
from freqmoments.operators.combine import one_row, stack
from freqmoments.operators.reports import f0_accuracy_report
from freqmoments.plans.camera import KMV_K, KMV_TRIALS, SEED, TIDEMARK_TRIALS, TOW_DEPTH, TOW_WIDTH
from freqmoments.sources.tables import read_table

BENCHMARK_COLUMNS = (
    ("lineitem", "l_orderkey"),
    ("lineitem", "l_partkey"),
    ("orders", "o_custkey"),
    ("events", "user_id"),
    ("events", "event_id"),
    ("events", "event_type"),
    ("documents", "text"),
)


def _label(table: str, column: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), *df.columns)


def key_column_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ``n, f0, f2`` per benchmark key column."""
    parts = []
    for table, column in BENCHMARK_COLUMNS:
        df = read_table(spark, tables_dir, table)
        parts.append(_label(table, column, exact.exact_moments(df, column)))
    return stack(parts)


def column_sketch_estimates(df: DataFrame, key) -> DataFrame:
    """One row: ``bjkst_f0``, ``tidemark_f0`` and ``tow_f2`` of one key column."""
    return one_row(
        kmv.bjkst_f0(df, key, KMV_K, KMV_TRIALS, SEED).select(F.col("f0_estimate").alias("bjkst_f0")),
        tidemark.tidemark_f0(df, key, TIDEMARK_TRIALS, SEED).select(F.col("f0_estimate").alias("tidemark_f0")),
        tow.tow_f2(df, key, TOW_WIDTH, TOW_DEPTH, SEED).select(F.col("f2_estimate").alias("tow_f2")),
    )


def key_column_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sketch estimates per benchmark key column.  The columns are
    stacked as text with their names, and every sketch is grouped by column, so
    the three sketches of all seven columns are three grouped jobs sharing one
    aggregate of the keys."""
    labelled = stack(
        [
            read_table(spark, tables_dir, table).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("key")
            )
            for table, column in BENCHMARK_COLUMNS
        ]
    )
    by = ["table_name", "column_name"]
    b = kmv.kmv_f0(kmv.kmv_sketch(labelled, "key", KMV_K, KMV_TRIALS, SEED, by=by), by=by)
    t = tidemark.tidemark_f0_from_sketch(tidemark.tidemark_sketch(labelled, "key", TIDEMARK_TRIALS, SEED, by=by), by=by)
    w = tow.tow_f2_from_sketch(tow.tow_sketch(labelled, "key", TOW_WIDTH, TOW_DEPTH, SEED, by=by), by=by)
    parts = stack(
        [
            b.select(*by, F.col("f0_estimate").alias("bjkst_f0")),
            t.select(*by, F.col("f0_estimate").alias("tidemark_f0")),
            w.select(*by, F.col("f2_estimate").alias("tow_f2")),
        ]
    )
    return parts.groupBy(*by).agg(
        F.max("bjkst_f0").alias("bjkst_f0"), F.max("tidemark_f0").alias("tidemark_f0"), F.max("tow_f2").alias("tow_f2")
    )


def lineitem_shards_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches two shards of lineitem order keys (``l_linenumber <= 3`` and the
    rest, NULL line numbers included), merges each kind and estimates: the
    result equals sketching the whole table at once."""
    li = read_table(spark, tables_dir, "lineitem")
    first = F.coalesce(F.col("l_linenumber") <= 3, F.lit(False))
    a, b = li.filter(first), li.filter(~first)
    key = "l_orderkey"
    k = kmv.kmv_merge(kmv.kmv_sketch(a, key, KMV_K, KMV_TRIALS, SEED), kmv.kmv_sketch(b, key, KMV_K, KMV_TRIALS, SEED))
    t = tidemark.tidemark_merge(
        tidemark.tidemark_sketch(a, key, TIDEMARK_TRIALS, SEED), tidemark.tidemark_sketch(b, key, TIDEMARK_TRIALS, SEED)
    )
    w = tow.tow_merge(tow.tow_sketch(a, key, TOW_WIDTH, TOW_DEPTH, SEED), tow.tow_sketch(b, key, TOW_WIDTH, TOW_DEPTH, SEED))
    return one_row(
        kmv.kmv_f0(k).select(F.col("f0_estimate").alias("bjkst_f0")),
        tidemark.tidemark_f0_from_sketch(t).select(F.col("f0_estimate").alias("tidemark_f0")),
        tow.tow_f2_from_sketch(w).select(F.col("f2_estimate").alias("tow_f2")),
    )


def f0_report(df: DataFrame, key, tolerance: float = 0.2) -> DataFrame:
    """Bottom-k (k 1024, 5 trials) and tidemark (10 trials) estimates of one key
    column against the exact count, seed 42."""
    return f0_accuracy_report(df, key, tolerance, KMV_K, KMV_TRIALS, TIDEMARK_TRIALS, SEED)


def lineitem_f0_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy report of distinct lineitem order keys."""
    return f0_report(read_table(spark, tables_dir, "lineitem"), "l_orderkey")
