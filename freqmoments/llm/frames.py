"""Small helpers that the jobs share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the session's checkpoint folder.

    A local session without `spark.checkpoint.dir` gets a temporary one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


def settled(frame: DataFrame) -> DataFrame:
    """`frame` computed once and kept in the shared checkpoint folder."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """`text` and `label` (0 or 1) of up to `rows` labelled documents, not held out.

    The choice depends on the ids alone. A document labelled both ways counts as
    1; null ids, labels and texts are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
