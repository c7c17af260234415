"""Jobs over the camera-read table: what plates were read, how often, where and when.

Every function takes the session and the folder holding the tables
(``camera_reads.parquet``, ``cameras.parquet``, ...) and returns a lazy
DataFrame.  The plate is the key; plates compare exactly, and NULL is one
plate, apart from the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqmoments.functions.normalize import normalized_plate
from freqmoments.operators import exact, kmv, tidemark, tow
from freqmoments.operators.combine import stack
from freqmoments.sources.store import fresh_folder, keep
from freqmoments.sources.tables import read_table

SEED = 42
KMV_K, KMV_TRIALS = 1024, 5
WIDE_K = 20000
ROLLUP_K = 256
TIDEMARK_TRIALS = 10
TOW_WIDTH, TOW_DEPTH = 60, 5
WIDEST, DEEPEST = 200, 7
DAY_SKETCH_SCHEMA = "read_day date, seed int, k int, trials int, trial int, h bigint"


def reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "camera_reads")


def with_read_day(df: DataFrame) -> DataFrame:
    """Adds ``read_day``, the UTC calendar date of ``read_at``."""
    return df.withColumn("read_day", F.to_date("read_at"))


def plate_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads per plate: ``plate, freq``."""
    return exact.key_frequencies(reads(spark, tables_dir), "plate", name="plate")


def distinct_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct plates: ``f0``."""
    return exact.exact_f0(reads(spark, tables_dir), "plate")


def plate_self_join_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact plate self-join size: ``f2``."""
    return exact.exact_f2(reads(spark, tables_dir), "plate")


def plate_frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many plates were read exactly ``freq`` times: ``freq, plates``."""
    dist = exact.frequency_of_frequencies(reads(spark, tables_dir), "plate")
    return dist.select("freq", F.col("keys").alias("plates"))


def most_read_plates(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most-read plates with their share of reads and of F2."""
    return exact.top_keys(reads(spark, tables_dir), "plate", n, name="plate")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct values and self-join size of every column, each
    compared in its own type.  Each column is a separate, column-pruned
    aggregation, so the table's bytes are read once in total."""
    df = reads(spark, tables_dir)
    parts = [
        exact.exact_moments(df.select(F.col(c).alias("_v")), "_v").select(F.lit(c).alias("column_name"), "n", "f0", "f2")
        for c in df.columns
    ]
    return stack(parts)


def per_state_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuing state (as given, NULL its own group): ``n, f0, f2`` of plates."""
    return exact.exact_moments(reads(spark, tables_dir), "plate", by=["plate_state"])


def deduplicated_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate moments after dropping resent copies (rows equal in every column)."""
    return exact.exact_moments(reads(spark, tables_dir).distinct(), "plate")


def normalized_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate moments after folding case, width, composition and white space.
    Plates are counted first, so only distinct spellings are normalised."""
    freqs = plate_frequencies(spark, tables_dir)
    folded = freqs.select(normalized_plate(F.col("plate")).alias("plate"), "freq")
    merged = folded.groupBy("plate").agg(F.sum("freq").alias("freq"))
    return exact.moments_from_frequencies(merged)


def daily_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC read day: ``read_day, n, f0, f2`` of plates."""
    return exact.exact_moments(with_read_day(reads(spark, tables_dir)), "plate", by=["read_day"])


def approximate_distinct_check(spark: SparkSession, tables_dir: str, rsd: float = 0.05) -> DataFrame:
    """Spark's unseeded HyperLogLog++ count of distinct non-null plates
    (relative standard error ``rsd``) beside the exact count.  Both are taken over
    distinct plates, so no register buffer is kept per plate."""
    plates = reads(spark, tables_dir).select("plate").distinct()
    return plates.agg(
        F.approx_count_distinct("plate", rsd).cast("double").alias("f0_approx"),
        F.count("plate").alias("exact"),
    )


def plate_kmv_sketch(spark: SparkSession, tables_dir: str, k: int = KMV_K, trials: int = KMV_TRIALS, seed: int = SEED) -> DataFrame:
    """Bottom-k sketch of plates: ``seed, k, trials, trial, h``."""
    return kmv.kmv_sketch(reads(spark, tables_dir), "plate", k, trials, seed)


def plate_kmv_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-trial estimates of the plate sketch: ``trial, retained, estimate``."""
    return kmv.kmv_estimate(plate_kmv_sketch(spark, tables_dir))


def plate_bjkst_f0(spark: SparkSession, tables_dir: str, k: int = KMV_K, trials: int = KMV_TRIALS, seed: int = SEED) -> DataFrame:
    """Bottom-k estimate of distinct plates: ``f0_estimate``."""
    return kmv.bjkst_f0(reads(spark, tables_dir), "plate", k, trials, seed)


def plate_bjkst_f0_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom-k estimate with a wide sketch (k 20000), one scan for all trials."""
    return plate_bjkst_f0(spark, tables_dir, k=WIDE_K)


def plate_tidemark_sketch(spark: SparkSession, tables_dir: str, trials: int = TIDEMARK_TRIALS, seed: int = SEED) -> DataFrame:
    """Tidemark registers of plates: ``seed, trials, trial, z``."""
    return tidemark.tidemark_sketch(reads(spark, tables_dir), "plate", trials, seed)


def plate_tidemark_f0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidemark estimate of distinct plates: ``f0_estimate``."""
    return tidemark.tidemark_f0_from_sketch(plate_tidemark_sketch(spark, tables_dir))


def plate_tow_sketch(spark: SparkSession, tables_dir: str, width: int = TOW_WIDTH, depth: int = TOW_DEPTH, seed: int = SEED) -> DataFrame:
    """Tug-of-war counters of plates: ``seed, width, depth, cell, z``."""
    return tow.tow_sketch(reads(spark, tables_dir), "plate", width, depth, seed)


def plate_tow_f2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tug-of-war estimate of the plate self-join size: ``f2_estimate``."""
    return tow.tow_f2_from_sketch(plate_tow_sketch(spark, tables_dir))


def per_state_tow_f2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tug-of-war sketch per issuing state: ``plate_state, f2_estimate``."""
    sketch = tow.tow_sketch(reads(spark, tables_dir), "plate", TOW_WIDTH, TOW_DEPTH, SEED, by=["plate_state"])
    return tow.tow_f2_from_sketch(sketch, by=["plate_state"])


def tow_shapes(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Stores one wide tug-of-war sketch of plates (width 200, depth 7) and estimates
    F2 from it for every shape up to its own: ``width, depth, f2_estimate``."""
    sketch = keep(plate_tow_sketch(spark, tables_dir, WIDEST, DEEPEST), state or fresh_folder(spark, "tow_shapes"))
    return tow.tow_shape_estimates(sketch, WIDEST, DEEPEST)


def weekly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How plates first read in one week return in later ones: ``cohort_week,
    read_week, plates, retention``.  Weeks are named by their Monday (UTC).  A
    plate carries the set of its weeks, which the calendar bounds."""
    week = F.date_sub(F.next_day(F.to_date("read_at"), "MON"), 7)
    weeks = reads(spark, tables_dir).groupBy("plate").agg(F.collect_set(week).alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("read_week"))
    counts = seen.groupBy("cohort_week", "read_week").agg(F.count(F.lit(1)).alias("plates"))
    first = F.max(F.when(F.col("read_week") == F.col("cohort_week"), F.col("plates"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("plates") / first)


def reads_with_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera reads with the ``zone`` of their camera (NULL for unknown cameras).
    The camera table is a small dimension; Spark broadcasts it when its
    statistics are under the broadcast threshold and shuffles otherwise."""
    cams = read_table(spark, tables_dir, "cameras").select("camera_id", "zone")
    return reads(spark, tables_dir).join(cams, "camera_id", "left")


def zone_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom-k plate sketches per camera zone (k 256): ``zone, seed, k, trials, trial, h``."""
    return kmv.kmv_sketch(reads_with_zone(spark, tables_dir), "plate", ROLLUP_K, KMV_TRIALS, SEED, by=["zone"])


def store_zone_sketches(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Writes the per-zone sketches as a stored state table and returns it."""
    return keep(zone_sketches(spark, tables_dir), state or fresh_folder(spark, "zone_sketches"))


def zone_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plates per zone, and city-wide from the zone sketches merged."""
    sketches = store_zone_sketches(spark, tables_dir)
    per_zone = kmv.kmv_f0(sketches, by=["zone"]).select(F.lit(False).alias("is_total"), "zone", "f0_estimate")
    city = kmv.kmv_merge(sketches.drop("zone"), k=ROLLUP_K)
    total = kmv.kmv_f0(city).select(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("zone"), "f0_estimate")
    return per_zone.unionByName(total)


def daily_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom-k plate sketches per UTC read day (k 256)."""
    return kmv.kmv_sketch(with_read_day(reads(spark, tables_dir)), "plate", ROLLUP_K, KMV_TRIALS, SEED, by=["read_day"])


def store_daily_sketches(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Writes the daily sketches as a stored state table and returns it."""
    return keep(daily_sketches(spark, tables_dir), state or fresh_folder(spark, "daily_sketches"))


def rolling_week_f0(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Distinct plates in each trailing window of ``days`` days ending on a day
    with reads, by merging the stored daily sketches.  Each daily row is copied
    to the windows it belongs to, so the work is days x sketch size."""
    daily = store_daily_sketches(spark, tables_dir)
    ends = daily.select(F.col("read_day").alias("window_end")).distinct()
    spread = daily.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset")
    ).withColumn("window_end", F.date_add("read_day", F.col("_offset")))
    spread = spread.join(ends, "window_end", "left_semi").drop("read_day", "_offset")
    merged = kmv.kmv_merge(spread, by=["window_end"], k=ROLLUP_K)
    est = kmv.kmv_f0(merged, by=["window_end"])
    return est.select(F.col("window_end").alias("read_day"), "f0_estimate")


def exact_plate_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n, f0, f2`` of the plates of camera reads."""
    return exact.exact_moments(reads(spark, tables_dir), "plate")



def per_camera_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera: ``camera_id, n, f0, f2`` of plates.  A camera whose F2 is
    close to ``n^2`` keeps reading one plate (a stuck or misaimed reader)."""
    return exact.exact_moments(reads(spark, tables_dir), "plate", by=["camera_id"])


def per_state_bjkst_f0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom-k estimate (k 1024, 5 trials, seed 42) of distinct plates per
    issuing state, from one grouped sketch pass: ``plate_state, f0_estimate``."""
    by = ["plate_state"]
    sketch = kmv.kmv_sketch(reads(spark, tables_dir), "plate", KMV_K, KMV_TRIALS, SEED, by=by)
    return kmv.kmv_f0(sketch, by=by)
