"""Frequency-moment analytics on Spark: distinct keys (F0) and self-join size
(F2) of a column, exactly or with seeded, mergeable sketches.

The public functions live in ``freqmoments.operators`` (DataFrame in,
DataFrame out), ``freqmoments.sources`` (CSV exports, tables, stored state),
``freqmoments.plans`` (ready-made jobs over a folder of tables) and
``freqmoments.streaming`` (Structured Streaming jobs).
"""

from freqmoments import operators
from freqmoments.operators import (
    bjkst_f0,
    exact_f0,
    exact_f2,
    key_frequencies,
    kmv_estimate,
    kmv_merge,
    kmv_sketch,
    tidemark_f0,
    tidemark_merge,
    tidemark_sketch,
    tow_f2,
    tow_merge,
    tow_sketch,
)
from freqmoments.sources.csv import csv_key_scan

__all__ = [
    "bjkst_f0",
    "csv_key_scan",
    "exact_f0",
    "exact_f2",
    "key_frequencies",
    "kmv_estimate",
    "kmv_merge",
    "kmv_sketch",
    "operators",
    "tidemark_f0",
    "tidemark_merge",
    "tidemark_sketch",
    "tow_f2",
    "tow_merge",
    "tow_sketch",
]
