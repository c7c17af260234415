"""Structured Streaming jobs over camera reads arriving as files.

Every job reads a folder of parquet files as a stream, keeps its state in a
Spark checkpoint (offsets, committed batches and state-store data), and
adds results to a stored table.  A restart that replays the last batch changes
nothing: whole states are published again as they are, and what batches add is
merged on reading in ways that ignore repeats.  A table of batches belongs to one
checkpoint; a job whose checkpoint and table don't match refuses to start.

- Tidemark registers, tug-of-war counters and per-plate counts are streaming
  aggregations, kept by Spark's state store.  Registers and counters are
  fixed-size and republished whole; per-plate counts are emitted in update
  mode and added to the table, so a batch costs only the plates it changed.
- Bottom-k sketches are stored per micro-batch, for the groups in it, and merged
  when they are read.
- Hourly distinct plates are a chained windowed aggregation in append mode:
  a window is written once the watermark shows it can no longer change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.functions.hashing import key_hash, key_text, trailing_zeros
from freqmoments.operators import exact, kmv, registers, tow
from freqmoments.operators.combine import attach, stack
from freqmoments.sources.store import every, found, keep, kept, latest, once

SEED = 42

READ_SCHEMA = (
    "read_id bigint, camera_id bigint, plate string, plate_state string, read_at timestamp_ntz, "
    "received_at timestamp_ntz, confidence double, lane int"
)
TIDEMARK_SCHEMA = "seed int, trials int, trial int, z int"
TOW_SCHEMA = "seed int, width int, depth int, cell int, z bigint"
COUNT_SCHEMA = "plate string, freq bigint"
KMV_SCHEMA = "seed int, k int, trials int, trial int, h bigint"
HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, n bigint, f0 bigint"


def read_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1, schema: str = READ_SCHEMA) -> DataFrame:
    """Camera reads arriving as parquet files anywhere under ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _own(spark: SparkSession, checkpoint: str, out: str) -> str:
    """The folder below ``out`` for the batches of the stream with this checkpoint.

    Fails where the checkpoint has finished batches that aren't there, or where another
    stream has written: the table would lack reads, or mix two streams."""
    folder = f"{out}/stream={hashlib.md5(checkpoint.encode()).hexdigest()}"
    others = [name for name in found(spark, f"{out}/stream=*") if not name.endswith(folder.rsplit("/", 1)[1])]
    if others:
        raise ValueError(f"{out} holds batches of another stream than {checkpoint!r}: write to a new folder")
    if found(spark, f"{checkpoint}/commits/[0-9]*") and not kept(spark, folder):
        raise ValueError(f"{checkpoint} has finished batches that {out} doesn't hold: use their folder, or a new checkpoint")
    return folder


def _added(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows that batches added below ``out``."""
    folders = found(spark, f"{out}/stream=*")
    return every(spark, folders[0] if folders else out, schema).drop("run")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _publish_each_batch(out: str, transform):
    """foreachBatch function storing the whole state, ``transform(batch_df)``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        keep(transform(batch), out)

    return publish


def tidemark_stream(reads: DataFrame, checkpoint: str, out: str, trials: int = 10, seed: int = SEED) -> None:
    """Keeps tidemark registers of plates current; every batch publishes them.
    ``max`` ignores repeats, so resent reads change nothing."""
    rows = reads.select(F.explode(F.sequence(F.lit(0), F.lit(trials - 1))).alias("trial"), key_text("plate").alias("_key"))
    hashed = rows.select("trial", key_hash(seed, F.col("trial"), F.col("_key")).alias("_h"))
    regs = hashed.groupBy("trial").agg(F.max(trailing_zeros(F.col("_h"))).alias("z"))

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(seed).cast("int").alias("seed"),
            F.lit(trials).cast("int").alias("trials"),
            F.col("trial").cast("int").alias("trial"),
            F.col("z").cast("int").alias("z"),
        )

    _run(regs.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(out, shape)), checkpoint)


def tow_stream(reads: DataFrame, checkpoint: str, out: str, width: int = 60, depth: int = 5, seed: int = SEED) -> None:
    """Keeps tug-of-war counters of plates current: every read adds its sign."""
    ones = reads.select(key_text("plate").alias("_key"), F.lit(1).cast("bigint").alias("_f"))
    counters = tow.tow_counters(ones, "_key", "_f", width * depth, seed)

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(seed).cast("int").alias("seed"),
            F.lit(width).cast("int").alias("width"),
            F.lit(depth).cast("int").alias("depth"),
            "cell",
            "z",
        )

    _run(counters.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(out, shape)), checkpoint)


def plate_count_stream(reads: DataFrame, checkpoint: str, out: str) -> None:
    """Keeps exact per-plate read counts as streaming state.  In update mode each
    micro-batch emits only the plates whose count changed and adds them to the
    table.  Counts only grow, so a plate's current count is its largest one."""
    folder = _own(reads.sparkSession, checkpoint, out)
    counts = reads.groupBy(key_text("plate").alias("plate")).agg(F.count(F.lit(1)).alias("freq"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        keep(batch.select("plate", F.col("freq").cast("bigint").alias("freq")), folder)

    _run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per plate, its latest count: ``plate, freq``."""
    return _added(spark, out, COUNT_SCHEMA).groupBy("plate").agg(F.max("freq").alias("freq"))


def kmv_stream(
    reads: DataFrame, checkpoint: str, out: str, k: int = 1024, trials: int = 5, seed: int = SEED, by=()
) -> None:
    """Keeps a bottom-k sketch of plates (per group ``by``) current: every batch stores
    the sketches of its own reads, which ``stored_sketches`` merges."""
    folder = _own(reads.sparkSession, checkpoint, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        keep(kmv.kmv_sketch(batch, "plate", k, trials, seed, by=list(by)), folder)

    _run(reads.writeStream.foreachBatch(publish), checkpoint)


def daily_kmv_stream(reads: DataFrame, checkpoint: str, out: str, k: int = 256, trials: int = 5, seed: int = SEED) -> None:
    """Stored bottom-k sketches per UTC read day: each read merges into the
    sketch of the day it was read, however late it arrives."""
    kmv_stream(reads.withColumn("read_day", F.to_date("read_at")), checkpoint, out, k, trials, seed, by=["read_day"])


def zone_kmv_stream(
    reads: DataFrame, cameras: DataFrame, checkpoint: str, out: str, k: int = 256, trials: int = 5, seed: int = SEED
) -> None:
    """Stored bottom-k sketches per camera zone: each read merges into the sketch of
    its camera's zone, or that of zone NULL if the camera is unknown."""
    placed = reads.join(cameras.select("camera_id", "zone"), "camera_id", "left")
    kmv_stream(placed, checkpoint, out, k, trials, seed, by=["zone"])


#: Microseconds in a quarter of an hour, and quarters of an hour in a day.
QUARTER, QUARTERS = 900_000_000, 96
SLIDING_SCHEMA = f"batch bigint, {registers.CHANGES_SCHEMA}"


def sliding_stream(reads: DataFrame, checkpoint: str, out: str) -> None:
    """Counts plates in when they are read and have arrived, and out a day after they were
    read, in counters per quarter of an hour.  Every batch stores its changes: their
    number depends on the time that it covers, not on its plates."""
    folder = _own(reads.sparkSession, checkpoint, out)
    read, arrived = (F.unix_micros(wall_clock_instant(c)) for c in ("read_at", "received_at"))
    after = F.floor(F.greatest(read, arrived) / QUARTER) + 1
    gone = F.floor(read / QUARTER) + QUARTERS + 1
    counted = F.array(F.struct(after.alias("at"), F.lit(1).alias("change")), F.struct(gone.alias("at"), F.lit(-1).alias("change")))
    # Arrivals are noted apart, under no register: they tell how far the stream has come.
    seen = F.array(F.struct(F.floor(arrived / QUARTER).alias("at"), F.lit(0).alias("change")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.when(after < gone, counted).otherwise(F.array().cast("array<struct<at:bigint,change:int>>")).alias("c"), registers.cell("plate").alias("p"))
        changes = rows.select(F.explode("c").alias("c"), "p").select("c.at", "p.register", "p.rank", "c.change")
        arrivals = batch.select(F.explode(seen).alias("c")).select("c.at", F.lit(None).alias("register"), F.lit(None).alias("rank"), "c.change")
        keep(registers.summed(changes.unionAll(arrivals)).select(F.lit(batch_id).cast("bigint").alias("batch"), "*"), folder)

    _run(reads.writeStream.foreachBatch(publish), checkpoint)


def sliding_distinct(spark: SparkSession, out: str) -> DataFrame:
    """For every full quarter of an hour up to the latest arrival at which reads of the 24
    hours before it are there: ``as_of, reads, f0_estimate``."""
    folders = found(spark, f"{out}/stream=*")
    changes = once(every(spark, folders[0] if folders else out, SLIDING_SCHEMA), "batch")
    span = changes.agg(F.min("at").alias("first"), F.max(F.when(F.col("register").isNull(), F.col("at"))).alias("last")).first()
    first, last = (0, -1) if span["last"] is None else (span["first"], span["last"])
    counted = registers.distinct_over_time(changes.filter("register is not null"), first, last)
    as_of = instant_wall_clock(F.timestamp_micros(F.col("at") * QUARTER))
    return counted.select(as_of.alias("as_of"), F.col("rows").alias("reads"), "f0_estimate")


def _hour_start(ts) -> F.Column:
    """The start of the clock hour of a ``timestamp_ntz``, from its fields."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_instant(ntz: str) -> F.Column:
    """A UTC wall-clock ``timestamp_ntz`` column as the matching TIMESTAMP
    instant (event-time watermarks need TIMESTAMP).  Built from the date and
    time fields, which carry no time zone, so the session time zone and its
    daylight-saving gaps play no part."""
    t = F.col(ntz)
    micros = (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")
    )
    return F.timestamp_micros(micros)


def instant_wall_clock(ts: F.Column) -> F.Column:
    """Inverse of ``wall_clock_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH))


def hourly_stream(reads: DataFrame, checkpoint: str, out: str, lateness_hours: int = 2) -> None:
    """Reads and distinct plates per clock hour of ``read_at``.  A read counts
    only if it arrives by the end of its hour plus ``lateness_hours``.  The
    watermark trails the latest read time by the window length plus the
    allowed lateness, so no counted read is dropped as late, and a window is
    written once the watermark passes its end."""
    folder = _own(reads.sparkSession, checkpoint, out)
    end = _hour_start(F.col("read_at")) + F.expr("INTERVAL 1 HOUR")
    counted = reads.filter(F.col("received_at") <= end + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    counted = counted.withColumn("_event", wall_clock_instant("read_at"))
    delay = f"{lateness_hours + 1} hours"
    per_plate = (
        counted.withWatermark("_event", delay)
        .groupBy(F.window("_event", "1 hour").alias("w"), key_text("plate").alias("plate"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_hour = per_plate.groupBy(F.window(F.window_time("w"), "1 hour").alias("w")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("f0")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            instant_wall_clock(F.col("w.start")).alias("window_start"),
            instant_wall_clock(F.col("w.end")).alias("window_end"),
            F.col("n").cast("bigint").alias("n"),
            F.col("f0").cast("bigint").alias("f0"),
        )
        keep(rows, folder)

    _run(per_hour.writeStream.outputMode("append").foreachBatch(publish), checkpoint)


def hourly_batch(reads: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """The hourly counts of ``hourly_stream`` computed over a static table."""
    start = _hour_start(F.col("read_at"))
    end = start + F.expr("INTERVAL 1 HOUR")
    counted = reads.filter(F.col("received_at") <= end + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    m = exact.exact_moments(counted.withColumn("window_start", start), "plate", by=["window_start"])
    return m.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n", "f0"
    )


def hourly_with_open_windows(spark: SparkSession, closed_out: str, source: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Windows written by ``hourly_stream`` plus, for a bounded replay that has
    ended, the windows still open, closed from the source reads after the last
    written window."""
    closed = _added(spark, closed_out, HOURLY_SCHEMA).distinct()  # a replayed batch gives the same rows
    last_end = closed.agg(F.max("window_end").alias("_last"))
    tail = attach_reads_after(source, last_end)
    return stack([closed, hourly_batch(tail, lateness_hours)])


def attach_reads_after(source: DataFrame, last_end: DataFrame) -> DataFrame:
    """Reads of hours starting at or after the one-row ``last_end`` (all reads
    when it is NULL)."""
    bound = last_end.first()["_last"]
    if bound is None:
        return source
    return source.filter(F.col("read_at") >= F.lit(bound))


def stored_sketches(spark: SparkSession, out: str, k: int, by: str | None = None) -> DataFrame:
    """The bottom-k sketches that the batches of a stream stored, merged; per group if
    ``by`` names and types the group's column."""
    rows = _added(spark, out, f"{by}, {KMV_SCHEMA}" if by else KMV_SCHEMA)
    return kmv.kmv_merge(rows, by=[by.split()[0]] if by else [], k=k)


def tidemark_state(spark: SparkSession, out: str) -> DataFrame:
    """Final registers with the tidemark estimate on every row."""
    from freqmoments.operators.tidemark import tidemark_f0_from_sketch

    regs = latest(spark, out, TIDEMARK_SCHEMA)
    return attach(regs.select("trial", "z"), tidemark_f0_from_sketch(regs))


def tow_state(spark: SparkSession, out: str) -> DataFrame:
    """Final counters with the tug-of-war estimate on every row."""
    counters = latest(spark, out, TOW_SCHEMA)
    return attach(counters.select("cell", "z"), tow.tow_f2_from_sketch(counters))


def kmv_state(spark: SparkSession, out: str, k: int = 1024) -> DataFrame:
    """Final bottom-k state with the F0 estimate on every row."""
    sketch = stored_sketches(spark, out, k)
    return attach(sketch.select("trial", "h"), kmv.kmv_f0(sketch))


def count_moments(spark: SparkSession, out: str) -> DataFrame:
    """``n, f0, f2`` of the published per-plate counts."""
    return exact.moments_from_frequencies(current_counts(spark, out))


def count_top(spark: SparkSession, out: str, n: int = 100) -> DataFrame:
    """The ``n`` most-read plates from the published per-plate counts."""
    return exact.top_from_frequencies(current_counts(spark, out), n, "plate")
