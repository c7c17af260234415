"""Headerless CSV exports whose first field is the key.

Fields split at commas, a field opening with a double quote runs to the next
quote, an empty field or ``""`` is NULL, a header line is data, and nothing is
trimmed or case-folded.  Only empty lines are skipped: a line of spaces is a key.
Further fields are ignored, and a folder is read as one input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SCHEMA = "key string"


def csv_key_scan(spark: SparkSession, path) -> DataFrame:
    """The first field of every non-empty line of the CSV file(s) at ``path`` (a
    file, a folder or a list of them) as column ``key``.

    Lines are read as text and parsed one by one, as Spark's reader of CSV files
    skips lines that hold white space alone."""
    lines = spark.read.text(path).filter("value != ''")
    return lines.select(F.from_csv("value", KEY_SCHEMA)["key"].alias("key"))
