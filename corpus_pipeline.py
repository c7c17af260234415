"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, folder), where `folder` also holds `labels`, and
reads what the stage before it kept. All but the last return documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.llm import frames, quality, queries, simhash, toxicity


def good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, queries.table(spark, folder, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= queries.GOOD)


def harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic."""
    lexicon = toxicity.learn(docs, queries.table(spark, folder, "labels"))
    return docs.where(toxicity.score(F.col("text"), lexicon) < queries.TOXIC)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    return simhash.one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return queries.packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good),
    ("toxicity", harmless),
    ("near_duplicates", distinct),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to `documents`, keeping what each returns as Parquet."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{frames.shared_folder(spark)}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
