"""Accuracy reports: sketch estimates of one key column beside the exact value.

Estimates and exact values start from one aggregate of the keys, so a report
reads its input once.  ``rel_error`` is ``(estimate - exact) / exact`` (NULL
when the exact value is 0) and ``within_tolerance`` is ``|rel_error| <=
tolerance`` (false when ``rel_error`` is NULL).  A false verdict is a result,
not a failure: tidemark moves in factors of two, and a small tug-of-war sketch
has a standard deviation near 30%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqmoments.operators import exact, kmv, tidemark, tow
from freqmoments.operators.combine import attach, stack
from freqmoments.operators.params import check_sizes


def with_accuracy(rows: DataFrame, tolerance: float) -> DataFrame:
    """Adds ``rel_error`` and ``within_tolerance`` to rows of ``estimate, exact``."""
    est, ex = F.col("estimate").cast("double"), F.col("exact").cast("double")
    rel = F.when(F.col("exact") == 0, F.lit(None).cast("double")).otherwise(F.try_divide(est - ex, ex))
    return rows.withColumn("rel_error", rel).withColumn(
        "within_tolerance", F.coalesce(F.abs(F.col("rel_error")) <= tolerance, F.lit(False))
    )


def f0_accuracy_report(
    df: DataFrame,
    key="key",
    tolerance: float = 0.2,
    k: int = 1024,
    trials: int = 5,
    tidemark_trials: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Rows ``method ('bjkst', 'tidemark'), estimate, exact, rel_error,
    within_tolerance`` for the distinct keys of ``df``."""
    check_sizes(k=k, trials=trials, tidemark_trials=tidemark_trials)
    estimates = stack(
        [
            kmv.bjkst_f0(df, key, k, trials, seed).select(F.lit("bjkst").alias("method"), F.col("f0_estimate").alias("estimate")),
            tidemark.tidemark_f0(df, key, tidemark_trials, seed).select(
                F.lit("tidemark").alias("method"), F.col("f0_estimate").alias("estimate")
            ),
        ]
    )
    truth = exact.key_counts(df, key).agg(F.count(F.lit(1)).alias("exact"))
    return with_accuracy(attach(estimates, truth), tolerance)


def f2_accuracy_report(
    df: DataFrame, key="key", shapes=((10, 3), (60, 5), (200, 7)), tolerance: float = 0.2, seed: int = 42
) -> DataFrame:
    """Rows ``width, depth, estimate, exact, rel_error, within_tolerance``, one
    per tug-of-war shape.  Counters do not depend on the shape, so one sketch
    with the most cells is built and each shape takes its first cells."""
    for w, d in shapes:
        check_sizes(width=w, depth=d)
    cells = max(w * d for w, d in shapes)
    full = tow.tow_sketch(df, key, cells, 1, seed)
    rows = stack(
        [
            tow.tow_f2_from_sketch(tow.tow_slice(full, w, d)).select(
                F.lit(w).cast("int").alias("width"), F.lit(d).cast("int").alias("depth"), F.col("f2_estimate").alias("estimate")
            )
            for w, d in shapes
        ]
    )
    truth = exact.key_counts(df, key).agg(
        F.coalesce(exact.square_sum("_n"), F.lit(0).cast(exact.MOMENT_TYPE)).alias("exact")
    )
    return with_accuracy(attach(rows, truth), tolerance)
