"""The moment commands over a headerless CSV export.

Each command reads the export once with one declared string column (the first
field) and returns one row.  Sizes are checked before anything is read.
``run_commands`` validates a whole list of requests first, then answers every
valid one from a single scan of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.operators import exact, kmv, tidemark, tow
from freqmoments.operators.combine import one_row, stack
from freqmoments.operators.params import check_sizes
from freqmoments.sources.csv import csv_key_scan

SEED = 42

# Command names and how many sizes each takes.
COMMAND_SIZES = {"exactF0": 0, "exactF2": 0, "BJKST": 2, "tidemark": 1, "ToW": 2}


def exact_f0_command(spark: SparkSession, path) -> DataFrame:
    """``f0``: distinct first-field keys of the export."""
    return exact.exact_f0(csv_key_scan(spark, path), "key")


def exact_f2_command(spark: SparkSession, path) -> DataFrame:
    """``f2``: self-join size of the first-field keys of the export."""
    return exact.exact_f2(csv_key_scan(spark, path), "key")


def bjkst_command(spark: SparkSession, path, k: int = 1024, trials: int = 5, seed: int = SEED) -> DataFrame:
    """``f0_estimate``: bottom-k estimate over the export."""
    check_sizes(k=k, trials=trials)
    return kmv.bjkst_f0(csv_key_scan(spark, path), "key", k, trials, seed)


def tidemark_command(spark: SparkSession, path, trials: int = 10, seed: int = SEED) -> DataFrame:
    """``f0_estimate``: tidemark estimate over the export."""
    check_sizes(trials=trials)
    return tidemark.tidemark_f0(csv_key_scan(spark, path), "key", trials, seed)


def tow_command(spark: SparkSession, path, width: int = 10, depth: int = 3, seed: int = SEED) -> DataFrame:
    """``f2_estimate``: tug-of-war estimate over the export."""
    check_sizes(width=width, depth=depth)
    return tow.tow_f2(csv_key_scan(spark, path), "key", width, depth, seed)


def parse_request(text: str):
    """``(command, sizes)`` for a valid request such as ``"BJKST 1024 5"``, else None."""
    parts = text.split()
    if not parts or parts[0] not in COMMAND_SIZES:
        return None
    name, raw = parts[0], parts[1:]
    if len(raw) != COMMAND_SIZES[name]:
        return None
    try:
        sizes = [int(v) for v in raw]
    except ValueError:
        return None
    if any(v < 1 for v in sizes):
        return None
    return name, sizes


def _answer(keys: DataFrame, name: str, sizes) -> DataFrame:
    """The result of one valid command.  All start from the same ``key_counts``, whose
    exchange Spark then reuses."""
    if name == "exactF0":
        return _exact(keys).select(F.col("f0").cast("double").alias("result"))
    if name == "exactF2":
        return _exact(keys).select(F.col("f2").cast("double").alias("result"))
    if name == "BJKST":
        return kmv.bjkst_f0(keys, "key", sizes[0], sizes[1], SEED).select(F.col("f0_estimate").alias("result"))
    if name == "tidemark":
        return tidemark.tidemark_f0(keys, "key", sizes[0], SEED).select(F.col("f0_estimate").alias("result"))
    return tow.tow_f2(keys, "key", sizes[0], sizes[1], SEED).select(F.col("f2_estimate").cast("double").alias("result"))


def _exact(keys: DataFrame) -> DataFrame:
    return exact.moments_from_frequencies(exact.key_counts(keys).withColumnRenamed("_n", "freq"))


def run_commands(spark: SparkSession, path, requests) -> DataFrame:
    """One row per request: ``request_no`` (from 1), ``command`` as given,
    ``status`` ('ok' or 'invalid') and ``result`` (NULL when invalid).  Every
    request is validated before the export is read.  The valid ones are all
    answered from one frequency table of the export, so it is scanned and
    shuffled once (Spark reuses the exchange across the answers)."""
    parsed = [parse_request(r) for r in requests]
    invalid = [(no, text, "invalid", None) for no, (text, req) in enumerate(zip(requests, parsed), start=1) if req is None]
    rows = [spark.createDataFrame(invalid, "request_no int, command string, status string, result double")]
    if any(req is not None for req in parsed):
        keys = csv_key_scan(spark, path)
        for no, (text, req) in enumerate(zip(requests, parsed), start=1):
            if req is not None:
                head = [F.lit(no).cast("int").alias("request_no"), F.lit(text).alias("command")]
                rows.append(_answer(keys, *req).select(*head, F.lit("ok").alias("status"), "result"))
    return stack(rows)


def folder_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and sketched moments of a folder of CSV exports read as one input:
    ``files, n, f0, f2, bjkst_f0, tidemark_f0, tow_f2``.  All figures derive from
    one table of key counts, so the rows are read once; ``files`` counts the
    files in the folder, those without rows included."""
    keys = csv_key_scan(spark, folder)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return one_row(
        listed.agg(F.count(F.lit(1)).alias("files")),
        _exact(keys),
        kmv.bjkst_f0(keys, "key", 1024, 5, SEED).select(F.col("f0_estimate").alias("bjkst_f0")),
        tidemark.tidemark_f0(keys, "key", 10, SEED).select(F.col("f0_estimate").alias("tidemark_f0")),
        tow.tow_f2(keys, "key", 10, 3, SEED).select(F.col("f2_estimate").alias("tow_f2")),
    )
