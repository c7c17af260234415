"""Keys whose counts changed most between two times, from stored sketches of fixed size.

A sketch holds counters to which every key adds its count with a sign of its own
(count-sketch; Charikar, Chen and Farach-Colton, 2002), and sums that spell keys: each
key also adds its count for every set bit of its text. All are sums, so the difference
of two sketches is the sketch of the changes. Keys that stayed alike vanish from it,
however frequent they are, and where one change outweighs the rest of its cell, the
bits of that key can be read off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_text
from freqmoments.functions.stats import median_of_sorted, sorted_values

#: Rows of counters and cells in each: a change is told to about a 128th of the size of all changes.
ROWS, CELLS = 7, 16_384
#: Rows and cells of the sums that spell keys.
SPELLING_ROWS, SPELLING_CELLS = 3, 4096
#: Parts in which the keys of one sketch are added up, side by side.
PARTS = 8
#: A cell's counter has place -1 and one sum. Place n from 0 on has 33: of the keys that are
#: so long, and of those that have each of the 32 bits there.
SKETCH_COLUMNS = "row int, cell int, place int, sums array<bigint>"


def coded(key) -> Column:
    """A key as hexadecimal digits that don't end in 0; NULL has a code of its own."""
    return F.coalesce(F.concat(F.hex(key_text(key)), F.lit("01")), F.lit("02"))


def placed(rows: DataFrame, count: int) -> DataFrame:
    """Every row of ``rows`` once per sketch row, with its ``cell`` and ``sign`` there."""
    rows = rows.withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).withColumn("hash", F.xxhash64("row", "code"))
    return rows.withColumn("cell", F.col("hash").bitwiseAND(CELLS - 1).cast("int")).withColumn("sign", 1 - 2 * F.getbit("hash", F.lit(63)))


def spelling_cell(cell: str = "cell") -> Column:
    return F.col(cell).bitwiseAND(SPELLING_CELLS - 1)


def change_sketch(freqs: DataFrame, key: str, freq: str, by: str) -> DataFrame:
    """One sketch for each value of ``by``: ``by`` and ``SKETCH_COLUMNS``, from a frequency table.

    Its size is bounded by the cells and the longest key, not by the number of keys.  Keys are
    dealt by sketch first: else every task would send on a part of every sketch, each nearly as
    large as the whole."""
    rows = freqs.select(by, F.col(key).alias("key"), F.col(freq).alias("freq")).repartition(by, F.pmod(F.xxhash64("key"), F.lit(PARTS)))
    rows = rows.select(by, coded("key").alias("code"), "freq")
    signed = placed(rows, ROWS).select(by, "row", "cell", (F.col("freq") * F.col("sign")).alias("z"))
    counters = signed.groupBy(by, "row", "cell").agg(F.array(F.sum("z")).alias("sums")).withColumn("place", F.lit(-1))
    pieces = F.posexplode(F.regexp_extract_all("code", F.lit(".{1,8}"), F.lit(0))).alias("place", "piece")
    spelt = placed(rows, SPELLING_ROWS).select(by, "row", spelling_cell().alias("cell"), (F.col("freq") * F.col("sign")).alias("z"), pieces)
    spelt = spelt.withColumn("piece", F.conv(F.rpad("piece", 8, "0"), 16, 10).cast("bigint"))
    bits = ", ".join(f"sum(z * getbit(piece, {bit}))" for bit in range(32))
    spelling = spelt.groupBy(by, "row", "cell", "place").agg(F.expr(f"array(sum(z), {bits})").alias("sums"))
    return counters.unionByName(spelling).select(by, "row", "cell", "place", "sums")


def differences(sketches: DataFrame, by: str, days: int) -> DataFrame:
    """For each date of ``by`` but the earliest, its sketch less that of ``days`` before, if any."""
    dates = sketches.select(by).distinct()
    dates = dates.withColumn("_first", F.min(by).over(Window.partitionBy())).filter(F.col(by) > F.col("_first")).select(by)
    earlier = sketches.withColumn(by, F.date_add(by, days)).withColumn("sums", F.transform("sums", lambda s: -s))
    both = sketches.unionByName(earlier).join(dates, by, "left_semi")
    pairs = both.groupBy(by, "row", "cell", "place").agg(F.collect_list("sums").alias("s"))
    total = F.when(F.size("s") == 1, F.get("s", F.lit(0))).otherwise(F.zip_with(F.get("s", F.lit(0)), F.get("s", F.lit(1)), lambda a, b: a + b))
    return pairs.select(by, "row", "cell", "place", total.alias("sums"))


def spelt_keys(changes: DataFrame, by: str) -> DataFrame:
    """``by, code``: the keys that outweigh the other changes of a cell.  What a cell without
    such a key spells isn't a key of that cell, and is left out."""
    cell = Window.partitionBy(by, "row", "cell")
    longest = changes.filter("place >= 0").withColumn("own", F.get("sums", F.lit(0)))
    longest = longest.withColumn("whole", F.max(F.when(F.col("place") == 0, F.col("own"))).over(cell)).filter("abs(own) > abs(whole - own)")
    bits = "transform(slice(sums, 2, 32), (s, bit) -> if(abs(s) > abs(own - s), shiftleft(1L, bit), 0L))"
    piece = F.lpad(F.hex(F.expr(f"aggregate({bits}, 0L, (a, b) -> a + b)")), 8, "0")
    read = longest.groupBy(by, "row", "cell").agg(sorted_values(F.struct("place", piece.alias("piece"))).alias("pieces"))
    read = read.select(by, "row", "cell", F.rtrim(F.array_join("pieces.piece", ""), F.lit("0")).alias("code"))
    own_cell = F.xxhash64("row", "code").bitwiseAND(SPELLING_CELLS - 1)
    return read.filter(own_cell == F.col("cell")).select(by, "code").distinct()


def heavy_changers(sketches: DataFrame, by: str, days: int, share: float, name: str = "key") -> DataFrame:
    """``by, name, change_estimate``: keys whose count changed from ``days`` before by about
    ``share`` or more of the size of all changes (the root of the sum of their squares).

    Only the sketches are read. A key near the limit can be on either side of it."""
    changes = differences(sketches, by, days)
    counters = changes.filter("place = -1").select(by, "row", "cell", F.get("sums", F.lit(0)).alias("z"))
    square = F.col("z").cast("double") * F.col("z")
    sizes = counters.groupBy(by, "row").agg(F.sum(square).alias("square")).groupBy(by).agg(F.sqrt(median_of_sorted(sorted_values(F.col("square")))).alias("size"))
    found = placed(spelt_keys(changes, by), ROWS).join(counters, [by, "row", "cell"], "left")
    told = F.coalesce(F.col("z"), F.lit(0)) * F.col("sign")
    found = found.groupBy(by, "code").agg(median_of_sorted(sorted_values(told)).cast("double").alias("change_estimate"))
    found = found.join(sizes, by).filter((F.col("change_estimate") != 0) & (F.abs("change_estimate") >= share * F.col("size")))
    text = F.when(F.col("code") != "02", F.unhex(F.expr("left(code, length(code) - 2)")).cast("string"))
    return found.select(by, text.alias(name), "change_estimate")
