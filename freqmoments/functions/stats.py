"""Small exact statistics over bounded lists (one value per trial or row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_values(values: Column) -> Column:
    """Aggregate: the ascending array of ``values`` in a group.

    Only used on groups whose size is fixed by a sketch parameter (trials or
    depth), never on data-sized groups.
    """
    return F.array_sort(F.collect_list(values))


def median_of_sorted(arr: Column) -> Column:
    """Median of a sorted numeric array; the mean of the middle two for an even
    length; NULL for an empty array."""
    n = F.size(arr)
    mid = F.floor(n / 2).cast("int")
    upper = F.get(arr, mid)
    lower = F.get(arr, mid - 1)
    return F.when(n == 0, F.lit(None)).when(n % 2 == 1, upper).otherwise((lower + upper) / 2)


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor of ``num / den`` for a decimal ``num`` and a positive integer
    ``den``, as ``decimal(38,0)``; rounds toward negative infinity."""
    d = den.cast("decimal(20,0)")
    rem = F.pmod(num, d)
    return ((num - rem) / d).cast("decimal(38,0)")
