"""Folding plate spellings that differ only in case, width or spacing.

A plate is normalised by Unicode compatibility composition (NFKC), deleting
every character of the categories Zs, Cc and Cf (spaces, tabs, zero-width
marks), and full Unicode upper-casing.  An empty result becomes NULL.  Spark
has no NFKC function, so this runs as a vectorised pandas UDF; callers apply it
to distinct plates only, so each spelling is normalised once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DROPPED_CATEGORIES = frozenset({"Zs", "Cc", "Cf"})


def normalize_text(text: str | None) -> str | None:
    """The folded form of one plate, or None."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text)
    kept = "".join(ch for ch in folded if unicodedata.category(ch) not in DROPPED_CATEGORIES)
    upper = kept.upper()
    return upper or None


@F.pandas_udf(StringType())
def _normalize_batch(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore").astype(object).where(values.notna(), None)


def normalized_plate(plate) -> Column:
    """Column expression: the folded plate."""
    return _normalize_batch(plate if isinstance(plate, Column) else F.col(plate))
