"""Column expressions used by the operators."""

from freqmoments.functions.hashing import (
    HASH_BITS,
    HASH_SPACE,
    MAX_HASH,
    key_hash,
    key_text,
    trailing_zeros,
)
from freqmoments.functions.stats import floor_div, median_of_sorted, sorted_values

__all__ = [
    "HASH_BITS",
    "HASH_SPACE",
    "MAX_HASH",
    "floor_div",
    "key_hash",
    "key_text",
    "median_of_sorted",
    "sorted_values",
    "trailing_zeros",
]
