"""Jobs that follow vehicles from camera to camera.

Reads of one plate are taken hour by hour, so a plate with very many reads is spread over
many tasks. What an hour needs from earlier ones is one row, the last read before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqmoments.operators.combine import stack
from freqmoments.plans.camera import reads
from freqmoments.sources.tables import read_table

#: Minutes without a read that end a trip, and the speed in km/h that no car exceeds.
PAUSE, FASTEST = 30, 200
EARTH_RADIUS = 6371


def micros(at: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    day = F.unix_date(F.to_date(at)).cast("bigint")
    seconds = (day * 24 + F.hour(at)) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("bigint")


def located_reads(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``plate, here``: reads of known cameras, ``here`` being the time (``at``), the ``read_id``
    and ``columns`` of the camera.  NULL plates are left out."""
    cameras = read_table(spark, tables_dir, "cameras").select("camera_id", *columns)
    rows = reads(spark, tables_dir).filter("plate is not null").select("plate", "camera_id", "read_id", micros("read_at").alias("at"), "read_at")
    return rows.join(cameras, "camera_id").select("plate", F.struct("at", "read_id", "read_at", *columns).alias("here"))


def with_previous(rows: DataFrame) -> DataFrame:
    """Each read of ``rows`` (``plate, here``) once, with the plate's read ``before`` it (NULL for
    the first).  Resent copies are equal, so they follow each other and are dropped."""
    rows = rows.withColumn("hour", F.floor(F.col("here.at") / 3_600_000_000))
    hours = rows.groupBy("plate", "hour").agg(F.max("here").alias("here"))
    earlier = F.lag("here").over(Window.partitionBy("plate").orderBy("hour"))
    carried = hours.withColumn("here", earlier).filter("here is not null").withColumn("carried", F.lit(True))
    before = F.lag("here").over(Window.partitionBy("plate", "hour").orderBy("here"))
    found = stack([rows, carried]).withColumn("before", before).filter("carried is null")
    return found.filter(~F.col("before.read_id").eqNullSafe(F.col("here.read_id"))).select("plate", "here", "before")


def kilometres(a: str, b: str) -> Column:
    """The great-circle distance between two places with ``lat`` and ``lon`` in degrees."""

    def half_sine(name: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(f"{b}.{name}") - F.col(f"{a}.{name}")) / 2), 2)

    chord = half_sine("lat") + F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat")) * half_sine("lon")
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def impossible_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates read at two cameras too far apart for one car (cloned plates, misreads,
    placeholders): ``plate, moves, impossible_moves, first_at``, the last being when the
    first such move ended."""
    moves = with_previous(located_reads(spark, tables_dir, "lat", "lon")).filter("before is not null")
    hours = (F.col("here.at") - F.col("before.at")) / 3_600_000_000
    moves = moves.withColumn("impossible", kilometres("before", "here") > FASTEST * hours)
    found = moves.groupBy("plate").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if("impossible").alias("impossible_moves"),
        F.min(F.when(F.col("impossible"), F.col("here.read_at"))).alias("first_at"),
    )
    return found.filter("impossible_moves > 0")


def zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from zone to zone: ``from_zone, to_zone, trips, plates, mean_minutes``.

    A trip is a run of reads without a pause of more than ``PAUSE`` minutes. Only the reads that
    begin a run are brought together by plate; there are at most two an hour."""
    rows = located_reads(spark, tables_dir, "zone").filter("plate not in ('', 'NOPLATE')")
    begins = F.col("before").isNull() | (F.col("here.at") - F.col("before.at") > PAUSE * 60_000_000)
    runs = with_previous(rows).filter(begins).select("plate", F.col("here").alias("first"), "before")
    last = rows.groupBy("plate").agg(F.max("here").alias("before"))
    following = F.lead("before").over(Window.partitionBy("plate").orderBy(F.col("first").asc_nulls_last()))
    trips = stack([runs, last]).withColumn("last", following).filter("first.read_id != last.read_id")
    spent = F.sum(F.col("last.at") - F.col("first.at"))
    plates = trips.groupBy(F.col("first.zone").alias("from_zone"), F.col("last.zone").alias("to_zone"), "plate").agg(F.count(F.lit(1)).alias("trips"), spent.alias("spent"))
    return plates.groupBy("from_zone", "to_zone").agg(
        F.sum("trips").alias("trips"),
        F.count(F.lit(1)).alias("plates"),
        (F.sum("spent") / F.sum("trips") / 60_000_000).alias("mean_minutes"),
    )
