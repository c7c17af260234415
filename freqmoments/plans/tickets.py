"""Jobs relating parking tickets to camera reads by plate.

Plates compare exactly and NULL is one plate that matches NULL.  Ticket rows
count as delivered (copies and amendments included) unless a job says it
keeps only current tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqmoments.operators import exact, kmv, registers, samples, tidemark, tow
from freqmoments.operators.combine import one_row, stack
from freqmoments.operators.params import compare_params
from freqmoments.plans.camera import KMV_K, KMV_TRIALS, SEED, TIDEMARK_TRIALS, TOW_DEPTH, TOW_WIDTH, reads
from freqmoments.sources.store import every, fresh_folder, keep
from freqmoments.sources.tables import read_table


def tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickets")


def current_tickets(df: DataFrame, *columns: str) -> DataFrame:
    """``summons_id`` and ``columns`` of each summons: the delivery with the latest
    ``received_at`` wins over earlier copies and amendments (copies share summons
    and delivery time).  Each task keeps one row per summons before the shuffle."""
    latest = df.groupBy("summons_id").agg(F.max(F.struct("received_at", *columns)).alias("_t"))
    return latest.select("summons_id", *[F.col("_t")[c].alias(c) for c in columns])


def current_ticket_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate moments over current tickets: ``tickets, f0, f2``."""
    m = exact.exact_moments(current_tickets(tickets(spark, tables_dir), "plate"), "plate")
    return m.select(F.col("n").alias("tickets"), "f0", "f2")


def last_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current ticket with the last read of its plate at or before its issue:
    ``summons_id, plate, issued_at, read_id, read_at, camera_id`` (the last three
    NULL without one; a NULL plate matches nothing).

    Reads and tickets of one plate are split by hour, so a plate with very many
    reads is spread over many tasks.  What an hour needs from earlier ones is one
    row, the last read before it, found among one row per plate and hour."""
    seen = F.struct("read_at", (-F.col("read_id")).alias("order"), "camera_id")  # of equal times, the smallest id is last
    sightings = reads(spark, tables_dir).filter("plate is not null and read_at is not null")
    sightings = sightings.select("plate", F.col("read_at").alias("at"), seen.alias("seen"))
    asked = current_tickets(tickets(spark, tables_dir), "plate", "issued_at")
    asked = asked.select("plate", F.col("issued_at").alias("at"), F.struct("summons_id").alias("ticket"))
    hour = F.unix_date(F.to_date("at")) * 24 + F.hour("at")
    rows = stack([sightings, asked]).withColumn("hour", hour)

    before = Window.partitionBy("plate").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("plate", "hour").agg(F.max("seen").alias("seen"))
    carried = hours.select("plate", "hour", F.last("seen", ignorenulls=True).over(before).alias("seen")).filter("seen is not null")
    carried = carried.withColumn("at", F.col("seen.read_at"))

    so_far = Window.partitionBy("plate", "hour").orderBy("at", F.isnotnull("ticket"), "seen").rowsBetween(Window.unboundedPreceding, 0)
    found = stack([rows, carried]).withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).filter("ticket is not null")
    return found.select(
        "ticket.summons_id", "plate", F.col("at").alias("issued_at"),
        (-F.col("seen.order")).alias("read_id"), "seen.read_at", "seen.camera_id",
    )


def join_skew_plates(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` plates that produce most rows when tickets are joined with camera
    reads, with their share: a warning of skew before the join is run."""
    top = exact.join_skew(tickets(spark, tables_dir), "plate", reads(spark, tables_dir), "plate", n)
    return top.withColumnsRenamed({"key": "plate", "fa": "tickets", "fb": "reads"})


def vehicle_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles (plate with registration state) and their skew:
    ``n, f0, f2, plate_f0``."""
    df = tickets(spark, tables_dir)
    pairs = exact.exact_moments(df, F.struct("plate", "reg_state"))
    plates = exact.exact_f0(df, "plate").select(F.col("f0").alias("plate_f0"))
    return one_row(pairs, plates)


def ticket_read_join_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact size of the join of tickets with camera reads on plate."""
    return exact.join_size(tickets(spark, tables_dir), "plate", reads(spark, tables_dir), "plate")


def exact_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plates ticketed, read, both and either, with their Jaccard index."""
    o = exact.key_overlap(tickets(spark, tables_dir), "plate", reads(spark, tables_dir), "plate")
    return o.select(F.col("a_f0").alias("tickets_f0"), F.col("b_f0").alias("reads_f0"), "both", "either", "jaccard")


def _kmv_pair(spark, tables_dir, k=KMV_K):
    return (
        kmv.kmv_sketch(tickets(spark, tables_dir), "plate", k, KMV_TRIALS, SEED),
        kmv.kmv_sketch(reads(spark, tables_dir), "plate", KMV_K, KMV_TRIALS, SEED),
    )


def union_kmv_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom-k sketch of ticket and camera-read plates together, by merging."""
    return kmv.kmv_merge(*_kmv_pair(spark, tables_dir))


def union_f0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plates across tickets and camera reads from the merged sketch."""
    return kmv.kmv_f0(union_kmv_sketch(spark, tables_dir))


def overlap_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard, union and intersection estimates from the two bottom-k sketches."""
    return kmv.kmv_overlap(*_kmv_pair(spark, tables_dir))


def union_tidemark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidemark registers of both plate columns, by merging."""
    a = tidemark.tidemark_sketch(tickets(spark, tables_dir), "plate", TIDEMARK_TRIALS, SEED)
    b = tidemark.tidemark_sketch(reads(spark, tables_dir), "plate", TIDEMARK_TRIALS, SEED)
    return tidemark.tidemark_merge(a, b)


def _tow_pair(spark, tables_dir, width=TOW_WIDTH):
    return (
        tow.tow_sketch(tickets(spark, tables_dir), "plate", width, TOW_DEPTH, SEED),
        tow.tow_sketch(reads(spark, tables_dir), "plate", TOW_WIDTH, TOW_DEPTH, SEED),
    )


def union_tow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tug-of-war counters of both bags together, by adding."""
    return tow.tow_merge(*_tow_pair(spark, tables_dir))


def ticket_read_join_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join-size estimate of tickets with camera reads from two tug-of-war sketches."""
    return tow.tow_join_estimate(*_tow_pair(spark, tables_dir))


def parameter_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts merges of sketches built with different parameters and reports,
    per kind, that they were refused and which parameter differs.  Only the
    parameter columns are compared; nothing is merged."""
    t, r = tickets(spark, tables_dir), reads(spark, tables_dir)
    kmv_check = compare_params(
        [kmv.kmv_sketch(r, "plate", KMV_K, KMV_TRIALS, SEED), kmv.kmv_sketch(t, "plate", 512, KMV_TRIALS, SEED)],
        kmv.KMV_PARAMS,
    )
    tide_check = compare_params(
        [tidemark.tidemark_sketch(r, "plate", TIDEMARK_TRIALS, SEED), tidemark.tidemark_sketch(t, "plate", TIDEMARK_TRIALS, 7)],
        tidemark.TIDEMARK_PARAMS,
    )
    tow_check = compare_params(
        [tow.tow_sketch(r, "plate", TOW_WIDTH, TOW_DEPTH, SEED), tow.tow_sketch(t, "plate", 30, TOW_DEPTH, SEED)],
        tow.TOW_PARAMS,
    )
    return stack(
        [
            kmv_check.select(F.lit("kmv").alias("kind"), "merged", "reason"),
            tide_check.select(F.lit("tidemark").alias("kind"), "merged", "reason"),
            tow_check.select(F.lit("tow").alias("kind"), "merged", "reason"),
        ]
    )


def filtered_join_estimates(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Stores one sample of tickets and one of camera reads, then estimates from them how
    many pairs of rows with the same plate pass each filter: ``filter, join_estimate``."""
    root = state or fresh_folder(spark, "join_samples")
    left = keep(samples.join_sample(tickets(spark, tables_dir), "plate"), f"{root}/tickets")
    right = keep(samples.join_sample(reads(spark, tables_dir), "plate"), f"{root}/camera_reads")
    commercial, confident = F.col("plate_type") == "COM", (F.col("confidence") >= 0.9) & ~F.isnan("confidence")
    filters = {"all": (None, None), "commercial": (commercial, None), "confident": (None, confident), "both": (commercial, confident)}
    return samples.join_sizes(left, right, filters)


DELIVERY_SCHEMA = f"summons_id bigint, received_at timestamp_ntz, {registers.CHANGES_SCHEMA}"


def deliver_tickets(spark: SparkSession, delivered: DataFrame, state: str) -> None:
    """Adds delivered tickets to ``state``, where a summons counts with the plate of its
    latest delivery: what a delivery replaces is counted out again.

    One write holds both the summonses' new rows and the changes of the counters (those
    with a ``change``), so a stopped delivery leaves nothing.  Rows may come again: only
    what is newer than the stored row of its summons counts."""
    day = F.unix_date(F.to_date("received_at")).cast("bigint")
    new = delivered.withColumn("at", day).groupBy("summons_id", "at").agg(F.max(F.struct("received_at", "plate")).alias("t"))
    new = new.select("summons_id", "t.received_at", "at", registers.cell("t.plate").alias("cell")).select("summons_id", "received_at", "at", "cell.*")
    known = every(spark, state, DELIVERY_SCHEMA).filter("change is null").join(new.select("summons_id").distinct(), "summons_id", "left_semi")
    known = known.groupBy("summons_id").agg(F.max(F.struct("received_at", "at", "register", "rank")).alias("t")).select("summons_id", "t.*")
    rows = stack([known.withColumn("old", F.lit(True)), new.withColumn("old", F.lit(False))])
    stored = F.max(F.when(F.col("old"), F.col("received_at"))).over(Window.partitionBy("summons_id"))
    rows = rows.withColumn("stored", stored).filter("old or stored is null or received_at > stored")
    replaced = F.lag(F.struct("register", "rank")).over(Window.partitionBy("summons_id").orderBy("received_at"))
    rows = rows.withColumn("replaced", replaced).filter(~F.col("old"))
    moves = F.array(
        F.struct("register", "rank", F.lit(1).alias("change")),
        F.struct(F.col("replaced.register"), F.col("replaced.rank"), F.lit(-1).alias("change")),
    )
    changes = registers.summed(rows.select("at", F.inline(moves)).filter("register is not null"))
    columns = [name.split()[0] for name in DELIVERY_SCHEMA.split(", ")]
    keep(stack([rows.select("summons_id", "received_at", "at", "register", "rank"), changes]).select(*columns), state)


def delivered_plates(spark: SparkSession, state: str) -> DataFrame:
    """Per day with a delivery: ``delivery_day, tickets, f0_estimate``, the summonses so far
    and about how many distinct plates their current rows have."""
    changes = every(spark, state, DELIVERY_SCHEMA).filter("change is not null")
    span = changes.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    first, last = (0, -1) if span["last"] is None else span
    counted = registers.distinct_over_time(changes, first, last).join(changes.select("at").distinct(), "at", "left_semi")
    return counted.select(F.date_from_unix_date(F.col("at").cast("int")).alias("delivery_day"), F.col("rows").alias("tickets"), "f0_estimate")


def distinct_after_amendments(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Distinct plates of current tickets after each delivery day.  With a ``state`` folder,
    a later run adds what has been delivered since."""
    state = state or fresh_folder(spark, "delivered_tickets")
    deliver_tickets(spark, tickets(spark, tables_dir), state)
    return delivered_plates(spark, state)
