"""Sketch states shipped by remote collector sites.

A shipment is one ``(site_id, batch_id)``; a version of it is the rows of one
state table sharing ``site_id, batch_id, sent_at``, with exact repeats counted
once.  Versions are validated against the expected parameters and value
ranges; per shipment only the latest version counts, and only if it is valid.
Counted shipments merge into one sketch per kind (per site when compacting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqmoments.functions.hashing import MAX_HASH
from freqmoments.operators import kmv, tidemark, tow
from freqmoments.operators.combine import one_row, stack
from freqmoments.plans.camera import KMV_K, KMV_TRIALS, SEED, TIDEMARK_TRIALS, TOW_DEPTH, TOW_WIDTH, reads
from freqmoments.sources.store import fresh_folder, keep
from freqmoments.sources.tables import read_table

VERSION = ["site_id", "batch_id", "sent_at"]
SHIPMENT = ["site_id", "batch_id"]
TABLES = {"kmv": "kmv_states", "tidemark": "tidemark_states", "tow": "tow_states"}
EXPECTED = {
    "kmv": {"seed": SEED, "k": KMV_K, "trials": KMV_TRIALS},
    "tidemark": {"seed": SEED, "trials": TIDEMARK_TRIALS},
    "tow": {"seed": SEED, "width": TOW_WIDTH, "depth": TOW_DEPTH},
}


def _outside(c, low, high):
    return c.isNull() | (c < low) | (c > high)


def _wrong_params(kind: str):
    flags = [~F.col(p).eqNullSafe(F.lit(v)) for p, v in EXPECTED[kind].items()]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def validate_kind(rows: DataFrame, kind: str) -> DataFrame:
    """One row per version of one state table: ``kind, site_id, batch_id,
    sent_at, state_rows, status, reason``.  Reasons, in order of precedence:
    'parameters', 'value' (NULL or out-of-range value), 'count' (a bottom-k trial
    with more than k rows; a tidemark trial or tug-of-war cell without exactly
    one row)."""
    distinct = rows.distinct()
    if kind == "kmv":
        bad_value = _outside(F.col("h"), 0, MAX_HASH) | _outside(F.col("trial"), 0, F.col("trials") - 1)
        per = distinct.groupBy(*VERSION, "trial").agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(_wrong_params(kind)).alias("_p"),
            F.max(bad_value).alias("_v"),
            F.max("k").alias("_k"),
        )
        versions = per.groupBy(*VERSION).agg(
            F.sum("_n").alias("state_rows"),
            F.max("_p").alias("_p"),
            F.max("_v").alias("_v"),
            F.max(F.col("_n") > F.col("_k")).alias("_c"),
        )
    else:
        slot = "trial" if kind == "tidemark" else "cell"
        slots = F.col("trials") if kind == "tidemark" else F.col("width") * F.col("depth")
        if kind == "tidemark":
            bad_value = _outside(F.col("z"), 0, 60) | _outside(F.col("trial"), 0, F.col("trials") - 1)
        else:
            bad_value = _outside(F.col("cell"), 0, F.col("width") * F.col("depth") - 1) | F.col("z").isNull()
        versions = distinct.groupBy(*VERSION).agg(
            F.count(F.lit(1)).alias("state_rows"),
            F.max(_wrong_params(kind)).alias("_p"),
            F.max(bad_value).alias("_v"),
            F.count_distinct(slot).alias("_slots"),
            F.max(slots).alias("_want"),
        )
        versions = versions.withColumn(
            "_c", (F.col("_slots") != F.col("_want")) | (F.col("state_rows") != F.col("_want"))
        )
    reason = (
        F.when(F.col("_p"), F.lit("parameters"))
        .when(F.col("_v"), F.lit("value"))
        .when(F.col("_c"), F.lit("count"))
    )
    return versions.select(
        F.lit(kind).alias("kind"),
        *VERSION,
        F.col("state_rows").cast("bigint").alias("state_rows"),
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def load_states(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {kind: read_table(spark, tables_dir, name) for kind, name in TABLES.items()}


def validate_versions(states: dict[str, DataFrame]) -> DataFrame:
    """Version report over the three state tables."""
    return stack([validate_kind(states[kind], kind) for kind in TABLES])


def counted_versions(report: DataFrame) -> DataFrame:
    """``kind, site_id, batch_id, sent_at`` of the counted version of each
    shipment: its latest version, if that version is valid."""
    latest = Window.partitionBy("kind", *SHIPMENT).orderBy(F.col("sent_at").desc())
    ranked = report.withColumn("_r", F.row_number().over(latest))
    return ranked.filter((F.col("_r") == 1) & (F.col("status") == "valid")).select("kind", *VERSION)


def counted_rows(states: dict[str, DataFrame], counted: DataFrame, kind: str) -> DataFrame:
    """Distinct state rows of the counted versions of one kind."""
    chosen = counted.filter(F.col("kind") == kind).select(*VERSION)
    return states[kind].distinct().join(chosen, VERSION, "left_semi")


def quarantine_rows(states: dict[str, DataFrame], report: DataFrame, kind: str) -> DataFrame:
    """Distinct rows of the rejected versions of one kind, with their reason."""
    rejected = report.filter((F.col("kind") == kind) & (F.col("status") == "rejected")).select(*VERSION, "reason")
    return states[kind].distinct().join(rejected, VERSION, "inner")


def state_validation(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Validates every version, writes accepted versions to clean state tables
    and rejected versions' rows to quarantine tables, and returns the report
    as stored."""
    states = load_states(spark, tables_dir)
    report = validate_versions(states)
    root = state or fresh_folder(spark, "collector_validation")
    report = keep(report, f"{root}/report")
    for kind in TABLES:
        accepted = report.filter((F.col("kind") == kind) & (F.col("status") == "valid")).select(*VERSION)
        clean = states[kind].distinct().join(accepted, VERSION, "left_semi")
        keep(clean, f"{root}/clean_{kind}")
        keep(quarantine_rows(states, report, kind), f"{root}/quarantine_{kind}")
    return report


def _counted(spark: SparkSession, tables_dir: str):
    states = load_states(spark, tables_dir)
    counted = counted_versions(validate_versions(states))
    return states, counted


def _shipments(counted: DataFrame, kind: str) -> DataFrame:
    return counted.filter(F.col("kind") == kind).agg(F.count(F.lit(1)).alias("shipments"))


def merged_kmv(states, counted) -> DataFrame:
    return kmv.kmv_merge(counted_rows(states, counted, "kmv").drop(*VERSION), k=KMV_K)


def collector_kmv_f0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys seen by all counted bottom-k shipments together."""
    states, counted = _counted(spark, tables_dir)
    return one_row(_shipments(counted, "kmv"), kmv.kmv_f0(merged_kmv(states, counted)))


def collector_tidemark_f0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys from the merged registers of all counted tidemark shipments."""
    states, counted = _counted(spark, tables_dir)
    merged = tidemark.tidemark_merge(counted_rows(states, counted, "tidemark").drop(*VERSION))
    return one_row(_shipments(counted, "tidemark"), tidemark.tidemark_f0_from_sketch(merged))


def collector_tow_f2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-join size from the summed counters of all counted tug-of-war shipments."""
    states, counted = _counted(spark, tables_dir)
    merged = tow.tow_merge(counted_rows(states, counted, "tow").drop(*VERSION))
    return one_row(_shipments(counted, "tow"), tow.tow_f2_from_sketch(merged))


def site_join_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join-size estimates between every two sites that have a counted tug-of-war
    shipment: ``site_a, site_b, join_estimate``."""
    tow_states = read_table(spark, tables_dir, TABLES["tow"])
    states = {"tow": tow_states}
    counted = counted_versions(validate_kind(tow_states, "tow"))
    merged = tow.tow_merge(counted_rows(states, counted, "tow").drop("batch_id", "sent_at"), by=["site_id"])
    found = tow.tow_join_estimates(merged, "site_id")
    return found.select(F.col("site_id_a").alias("site_a"), F.col("site_id_b").alias("site_b"), "join_estimate")


def global_f0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys over local camera reads and every counted remote shipment,
    by merging the local bottom-k sketch with the remote states."""
    states, counted = _counted(spark, tables_dir)
    local = kmv.kmv_sketch(reads(spark, tables_dir), "plate", KMV_K, KMV_TRIALS, SEED)
    remote = counted_rows(states, counted, "kmv").drop(*VERSION)
    merged = kmv.kmv_merge(local, remote, k=KMV_K)
    return one_row(
        _shipments(counted, "kmv"),
        kmv.kmv_f0(local).select(F.col("f0_estimate").alias("local_f0_estimate")),
        kmv.kmv_f0(merged),
    )


def state_compaction(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Compacts each site's counted shipments into one stored state per kind
    (replacing the previous compaction) and estimates per site from the stored
    state: ``site_id, kmv_f0, tidemark_f0, tow_f2``, NULL for a kind the site
    has no counted shipment of."""
    states, counted = _counted(spark, tables_dir)
    by = ["site_id"]
    compacted = {
        "kmv": kmv.kmv_merge(counted_rows(states, counted, "kmv").drop("batch_id", "sent_at"), by=by, k=KMV_K),
        "tidemark": tidemark.tidemark_merge(counted_rows(states, counted, "tidemark").drop("batch_id", "sent_at"), by=by),
        "tow": tow.tow_merge(counted_rows(states, counted, "tow").drop("batch_id", "sent_at"), by=by),
    }
    root = state or fresh_folder(spark, "collector_compaction")
    stored = {kind: keep(df, f"{root}/{kind}") for kind, df in compacted.items()}
    sites = stack([states[kind].select("site_id") for kind in TABLES]).distinct()
    estimates = stack(
        [
            sites,
            kmv.kmv_f0(stored["kmv"], by=by).select("site_id", F.col("f0_estimate").alias("kmv_f0")),
            tidemark.tidemark_f0_from_sketch(stored["tidemark"], by=by).select("site_id", F.col("f0_estimate").alias("tidemark_f0")),
            tow.tow_f2_from_sketch(stored["tow"], by=by).select("site_id", F.col("f2_estimate").alias("tow_f2")),
        ]
    )
    return estimates.groupBy("site_id").agg(
        F.max("kmv_f0").alias("kmv_f0"), F.max("tidemark_f0").alias("tidemark_f0"), F.max("tow_f2").alias("tow_f2")
    )
