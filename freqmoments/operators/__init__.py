"""Exact moments and mergeable sketches, as DataFrame-to-DataFrame functions."""

from freqmoments.operators.combine import attach, one_row, stack
from freqmoments.operators.exact import (
    exact_f0,
    exact_f2,
    exact_moments,
    frequency_of_frequencies,
    join_size,
    key_frequencies,
    key_overlap,
    moments_from_frequencies,
    square_sum,
    top_keys,
)
from freqmoments.operators.kmv import (
    bjkst_f0,
    bottom_k,
    kmv_estimate,
    kmv_f0,
    kmv_merge,
    kmv_overlap,
    kmv_sketch,
    median_estimate,
)
from freqmoments.operators.params import check_sizes, compare_params, guard_params
from freqmoments.operators.reports import f0_accuracy_report, f2_accuracy_report, with_accuracy
from freqmoments.operators.tidemark import tidemark_f0, tidemark_f0_from_sketch, tidemark_merge, tidemark_sketch
from freqmoments.operators.tow import tow_f2, tow_f2_from_sketch, tow_join_estimate, tow_merge, tow_sketch, tow_slice

__all__ = [
    "attach",
    "bjkst_f0",
    "bottom_k",
    "check_sizes",
    "compare_params",
    "exact_f0",
    "exact_f2",
    "exact_moments",
    "frequency_of_frequencies",
    "guard_params",
    "join_size",
    "key_frequencies",
    "key_overlap",
    "kmv_estimate",
    "kmv_f0",
    "kmv_merge",
    "kmv_overlap",
    "kmv_sketch",
    "median_estimate",
    "moments_from_frequencies",
    "one_row",
    "square_sum",
    "stack",
    "tidemark_f0",
    "tidemark_f0_from_sketch",
    "tidemark_merge",
    "tidemark_sketch",
    "top_keys",
    "tow_f2",
    "tow_f2_from_sketch",
    "tow_join_estimate",
    "tow_merge",
    "tow_sketch",
    "tow_slice",
    "with_accuracy",
]
