"""Tug-of-war (AMS) sketches for the self-join size F2.

Counter ``z_c`` for cell ``c`` sums ``freq(x) * s_c(x)`` over keys, with sign
``s_c(x) = 1 - 2 * bit (c mod 60) of key_hash(seed, c div 60, x)``.  The cells
form ``depth`` rows of ``width`` (row = ``c div width``).  The estimate is the
median over rows of the row mean of ``z_c^2``, rounded down, in exact decimal
arithmetic.

Signs depend only on the seed, the cell and the key, so counters are linear:
sketches of separate bags add up to the sketch of their union, and the sketch
of a larger shape contains every smaller shape's counters as its first cells
(``tow_slice``).  One hash supplies 60 signs; it is computed once per key and
word before the bits are expanded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_hash, key_text
from freqmoments.functions.stats import floor_div, sorted_values
from freqmoments.operators.exact import MOMENT_TYPE, key_counts
from freqmoments.operators.params import check_sizes, guard_params

TOW_PARAMS = ("seed", "width", "depth")
SIGNS_PER_HASH = 60


def tow_counters(freqs: DataFrame, key, freq, cells: int, seed, by=()) -> DataFrame:
    """``(*by, cell, z)`` for cells ``0..cells-1`` from rows of (key, freq).

    Each key is hashed once per word of 60 signs.  Per word, one aggregation
    sums ``freq`` and ``freq * bit_b`` for the 60 bits (map-side partial sums,
    no row per cell), and ``z = total - 2 * sum(freq * bit)``."""
    by = list(by)
    words = (cells + SIGNS_PER_HASH - 1) // SIGNS_PER_HASH
    f = F.col(freq) if isinstance(freq, str) else freq
    x = freqs.select(
        *by,
        key_text(key).alias("_key"),
        f.cast("bigint").alias("_f"),
        F.explode(F.sequence(F.lit(0), F.lit(words - 1))).alias("_w"),
    )
    x = x.select(*by, "_f", "_w", key_hash(seed, F.col("_w"), F.col("_key")).alias("_h"))
    # As SQL text, the sums of all bits are one call to Spark instead of hundreds.
    sums_of_bits = ", ".join(f"sum(_f * bit_get(_h, {b}))" for b in range(min(SIGNS_PER_HASH, cells)))
    sums = x.groupBy(*by, "_w").agg(F.sum("_f").alias("_total"), F.expr(f"array({sums_of_bits})").alias("_sums"))
    cellwise = sums.select(*by, "_w", "_total", F.posexplode("_sums").alias("_b", "_s"))
    cell = (F.col("_w") * SIGNS_PER_HASH + F.col("_b")).cast("int")
    z = (F.col("_total") - F.lit(2) * F.col("_s")).cast("bigint")
    return cellwise.select(*by, cell.alias("cell"), z.alias("z")).filter(F.col("cell") < cells)


def tow_sketch(
    df: DataFrame, key="key", width: int = 60, depth: int = 5, seed=42, preaggregate: bool = True, by=(), freq: str | None = None
) -> DataFrame:
    """Counters of the keys of ``df`` (per group ``by``): one row per cell with
    ``*by, seed, width, depth, cell, z``; no rows for an empty input.

    ``preaggregate=True`` counts each key first and hashes it once; with False
    every row adds its own sign, so no shuffle by key is needed.  ``freq`` names
    the count column if ``df`` is a frequency table."""
    check_sizes(width=width, depth=depth)
    by = list(by)
    if preaggregate:
        rows = key_counts(df, key, by, freq)
    else:
        rows = df.select(*by, key_text(key).alias("_k"), F.lit(1).cast("bigint").alias("_n"))
    z = tow_counters(rows, "_k", "_n", width * depth, seed, by)
    seed_col = F.lit(seed) if isinstance(seed, int) else seed
    return z.select(
        *by,
        seed_col.cast("int").alias("seed"),
        F.lit(width).cast("int").alias("width"),
        F.lit(depth).cast("int").alias("depth"),
        "cell",
        "z",
    )


def tow_slice(sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """The sketch of shape ``width x depth`` taken from a sketch with at least
    ``width * depth`` cells and the same seed."""
    check_sizes(width=width, depth=depth)
    return sketch.filter(F.col("cell") < width * depth).withColumn("width", F.lit(width).cast("int")).withColumn(
        "depth", F.lit(depth).cast("int")
    )


def tow_merge(*sketches: DataFrame, by=()) -> DataFrame:
    """Counters of both bags together (per-cell sums); fails if parameters differ."""
    by = list(by)
    rows = reduce(DataFrame.unionByName, [s.select(*by, *TOW_PARAMS, "cell", "z") for s in sketches])
    merged = rows.groupBy(*by, *TOW_PARAMS, "cell").agg(F.sum("z").cast("bigint").alias("z"))
    return guard_params(merged, TOW_PARAMS, by)


def _median_mean(sums: Column, width: Column) -> Column:
    """Median of the means of rows of ``width`` cells, from the sorted array of
    their sums (mean of the middle two for an even count), rounded down exactly."""
    n = F.size(sums)
    mid = F.floor(n / 2).cast("int")
    upper, lower = F.get(sums, mid), F.get(sums, mid - 1)
    odd = n % 2 == 1
    return floor_div(F.when(odd, upper).otherwise(lower + upper), F.when(odd, width).otherwise(width * 2))


def _median_of_row_means(cells: DataFrame, value: Column, by=(), name: str = "f2_estimate") -> DataFrame:
    """Per row ``cell div width`` the sum of ``value``; then the median of the row
    means (mean of the middle two for an even count), rounded down exactly.
    An ungrouped sketch has ``width * depth`` rows and is estimated in one
    partition without further shuffles."""
    by = list(by)
    if not by:
        cells = cells.coalesce(1)
    rows = cells.groupBy(*by, F.expr("cell div width").alias("_row")).agg(
        F.sum(value).cast(MOMENT_TYPE).alias("_s"), F.max("width").alias("_w")
    )
    per = rows.groupBy(*by).agg(sorted_values(F.col("_s")).alias("_ss"), F.max("_w").alias("_w"))
    out = per.select(*by, _median_mean(F.col("_ss"), F.col("_w")).alias(name))
    if not by:
        out = out.select(F.coalesce(F.col(name), F.lit(0).cast(MOMENT_TYPE)).alias(name))
    return out


def tow_f2_from_sketch(sketch: DataFrame, by=(), name: str = "f2_estimate") -> DataFrame:
    """F2 estimate of a stored or merged tug-of-war sketch, as decimal(38,0)."""
    z = F.col("z").cast("decimal(20,0)")
    return _median_of_row_means(sketch, z * z, by, name)


def tow_shape_estimates(sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """F2 estimates for every shape up to ``width x depth`` from one sketch of that
    shape: ``width, depth, f2_estimate``.  A shape's counters are the first ones
    of the sketch; its rows are summed once for all depths."""
    check_sizes(width=width, depth=depth)
    none = sketch.sparkSession.range(width * depth).select(F.col("id").cast("int").alias("cell"), F.lit(0).cast("bigint").alias("z"))
    z = F.col("z").cast("decimal(20,0)")
    cells = sketch.select("cell", "z").unionByName(none).select(
        "cell", (z * z).alias("_square"), F.explode(F.sequence(F.expr(f"cell div {depth} + 1").cast("int"), F.lit(width))).alias("width")
    )
    rows = cells.groupBy("width", F.expr("cell div width").alias("_row")).agg(F.sum("_square").cast(MOMENT_TYPE).alias("_s"))
    sums = rows.groupBy("width").agg(sorted_values(F.struct("_row", "_s")).alias("_rows"))
    shapes = sums.select("width", "_rows", F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("depth"))
    sums = F.array_sort(F.slice(F.col("_rows._s"), 1, F.col("depth")))
    return shapes.select("width", "depth", _median_mean(sums, F.col("width")).alias("f2_estimate"))


def tow_join_estimates(sketches: DataFrame, by: str) -> DataFrame:
    """Join-size estimates between every two of the groups ``by`` of stored sketches
    with equal parameters: ``{by}_a``, ``{by}_b`` (the smaller first) and
    ``join_estimate``, rounded down toward negative infinity."""
    # Every sketch has a cell 0, so different parameters meet there at the latest.
    checked = guard_params(sketches, TOW_PARAMS, by=["cell"])
    one = checked.select(F.col(by).alias(f"{by}_a"), "cell", "width", F.col("z").alias("_za"))
    other = checked.select(F.col(by).alias(f"{by}_b"), "cell", F.col("z").alias("_zb"))
    cells = one.join(other, "cell").filter(F.col(f"{by}_a") < F.col(f"{by}_b"))
    product = F.col("_za").cast("decimal(20,0)") * F.col("_zb").cast("decimal(20,0)")
    return _median_of_row_means(cells, product, [f"{by}_a", f"{by}_b"], "join_estimate")


def tow_f2(df: DataFrame, key="key", width: int = 60, depth: int = 5, seed: int = 42, preaggregate: bool = True, by=()) -> DataFrame:
    """Tug-of-war F2 estimate of the keys of ``df``: one row ``f2_estimate``."""
    return tow_f2_from_sketch(tow_sketch(df, key, width, depth, seed, preaggregate, by), by)


def tow_join_estimate(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join-size estimate from two sketches of the same shape and seed: per cell
    the product of the counters, then the median of row means, rounded down
    toward negative infinity.  Equals ``tow_f2`` when both bags are the same."""
    tagged = a.select(*TOW_PARAMS, "cell", F.col("z").alias("_za"), F.lit(None).cast("bigint").alias("_zb")).unionByName(
        b.select(*TOW_PARAMS, "cell", F.lit(None).cast("bigint").alias("_za"), F.col("z").alias("_zb"))
    )
    paired = tagged.groupBy(*TOW_PARAMS, "cell").agg(
        F.coalesce(F.max("_za"), F.lit(0)).alias("_za"), F.coalesce(F.max("_zb"), F.lit(0)).alias("_zb")
    )
    paired = guard_params(paired, TOW_PARAMS)
    prod = F.col("_za").cast("decimal(20,0)") * F.col("_zb").cast("decimal(20,0)")
    return _median_of_row_means(paired, prod, name="join_estimate")
