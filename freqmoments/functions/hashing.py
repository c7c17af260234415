"""Seeded 60-bit key hash shared by every sketch.

``key_hash(seed, index, key)`` is the integer value of the first 15 hex digits
(60 bits) of the MD5 of the UTF-8 text ``seed:index:key``.  A NULL key is left
out of the text (``seed:index``), so NULL hashes as one key of its own, apart
from the empty string.  The expression is built from Spark built-ins only, so
it stays inside whole-stage code generation, and any engine with MD5 can
reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPACE = float(1 << HASH_BITS)
MAX_HASH = (1 << HASH_BITS) - 1


def as_column(value) -> Column:
    """A column for a column name, an expression or a Python literal."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def key_text(key) -> Column:
    """The key as the text that is hashed: integers become plain decimal digits."""
    return as_column(key).cast("string")


def key_hash(seed, index, key) -> Column:
    """60-bit hash of ``key`` for hash function ``index`` of family ``seed``.

    ``seed`` and ``index`` may be Python integers or integer columns.
    """
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else as_column(seed).cast("string")
    index_col = F.lit(str(index)) if isinstance(index, int) else as_column(index).cast("string")
    text = F.concat_ws(":", seed_col, index_col, key_text(key))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def trailing_zeros(h: Column) -> Column:
    """Number of trailing zero bits of a 60-bit hash; 60 for a hash of 0."""
    lowest_bit = h.bitwiseAND(-h)
    return F.when(h == 0, F.lit(HASH_BITS)).otherwise(F.bit_count(lowest_bit - 1)).cast("int")
