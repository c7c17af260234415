"""Stored state: plain Parquet, a new folder ``run=...`` for every write.

Nothing is overwritten or deleted. Spark marks a folder as complete when all its
files are in place, and readers take complete ones only, so a stopped write leaves
no trace and writers side by side both keep their rows. Sketches and counts are
merged when they are read.

State lives in a folder that the caller names, which outlives the session.
Without a name, a job gets a new one under Spark's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Spark writes a path without a host both as ``x:/`` and as ``x:///``. This pattern and
#: replacement, in Spark's notation, make the first of the second.
EMPTY_HOST = ("^([^/:]+):///", "$1:/")


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def keep(rows: DataFrame, path: str) -> DataFrame:
    """Writes ``rows`` below ``path`` beside what is there, and returns them as stored."""
    folder = f"{path}/run={time.time_ns():020d}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def without_empty_host(path: str) -> str:
    return re.sub(EMPTY_HOST[0], r"\1:/", path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, encoded, as Spark names it in the metadata of what it reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return without_empty_host(path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString())


def found(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(one.getPath().toString()) for one in listed or [])


def kept(spark: SparkSession, path: str) -> list[str]:
    """The folders of all complete writes below ``path``, oldest first."""
    return [name.removesuffix("/_SUCCESS") for name in found(spark, f"{path}/run=*/_SUCCESS")]


def every(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all complete writes below ``path``, and the write (``run``) of each."""
    folders = kept(spark, path)
    if not folders:
        return spark.createDataFrame([], f"{schema}, run string")
    return spark.read.schema(f"{schema}, run string").option("basePath", path).parquet(*folders)


def once(rows: DataFrame, unit: str) -> DataFrame:
    """``rows`` of ``every``, but of each ``unit`` (a day or a batch) only those of the first
    write that holds it. Writers that stored the same unit don't count twice."""
    first = rows.groupBy(unit).agg(F.min("run").alias("run"))
    return rows.join(first, [unit, "run"], "left_semi").drop("run")


def latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the last complete write below ``path``."""
    folders = kept(spark, path)
    return spark.read.schema(schema).parquet(folders[-1]) if folders else spark.createDataFrame([], schema)
