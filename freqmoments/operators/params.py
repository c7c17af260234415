"""Parameter checks for sketch merges.

Sketches built with different parameters merge into plausible nonsense, so
every merge checks its parameter columns inside the plan and fails the job
when they differ.  ``compare_params`` reports the first differing parameter
without merging anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.operators.combine import stack


def check_sizes(**sizes) -> None:
    """Raise ValueError unless every size is an integer of at least 1."""
    for name, value in sizes.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")


def guard_params(merged: DataFrame, params, by=(), **expected) -> DataFrame:
    """Fail the job if ``merged`` holds more than one set of parameter values
    (per group ``by``), or another value of a parameter than ``expected``.  ``merged`` is a merged sketch, so its size is bounded;
    the check is a filter, which stays whichever columns are read later.
    It rests on a window, so Spark can't move it before rows are selected."""
    group = Window.partitionBy(*by)
    sets = F.size(F.collect_set(F.struct(*params)).over(group))
    message = F.lit("cannot merge sketches whose parameters differ: " + ", ".join(params))
    wrong = F.col("_sets") > 1
    for name, value in expected.items():
        wrong |= (F.col("_sets") > 0) & (F.col(name) != value)
    checked = merged.withColumn("_sets", sets).filter(F.when(wrong, F.raise_error(message)).otherwise(True))
    return checked.drop("_sets")


def compare_params(sketches, params) -> DataFrame:
    """One row: ``merged`` (true when every sketch carries the same parameters)
    and ``reason``, the first parameter, in the order given, that differs."""
    values = stack([s.select(*params).distinct() for s in sketches])
    flags = values.agg(*[(F.count_distinct(p) > 1).alias(p) for p in params])
    reason = F.coalesce(*[F.when(F.col(p), F.lit(p)) for p in params])
    return flags.select(reason.isNull().alias("merged"), reason.alias("reason"))
