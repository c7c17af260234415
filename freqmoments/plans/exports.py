"""Loading raw lines of CSV ticket exports into a typed table.

Lines that don't fit go to a quarantine table, unchanged and with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.operators.combine import stack
from freqmoments.sources.store import fresh_folder, keep
from freqmoments.sources.tables import read_table

HEADER = "plate,state,issue_date,violation_code"


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (``line_no, file_name, line``) with their first four fields and
    ``reason``, NULL for a line that fits.  Empty lines and headers are left out.

    Fields split at commas, but not within double quotes; an empty or ``""`` field
    is NULL; nothing is trimmed."""
    rows = lines.filter((F.col("line") != "") & (F.col("line") != HEADER))
    found = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(r',("[^"]*"|[^,]*)'), F.lit(1))
    rows = rows.select("line_no", "file_name", "line", found.alias("_f"))

    def field(at: int):
        raw = F.get("_f", F.lit(at))
        return F.nullif(F.when(raw.startswith('"'), F.regexp_replace(raw, '^"|"$', "")).otherwise(raw), F.lit(""))

    rows = rows.select("*", field(0).alias("plate"), field(1).alias("state"), field(2).alias("_date"), field(3).alias("_code"))
    date = F.when(F.col("_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("_date").try_cast("date"))
    code = F.when(F.col("_code").rlike(r"\A[0-9]{1,9}\z"), F.col("_code").try_cast("int"))
    reason = (
        F.when(F.size("_f") < 4, F.lit("fields"))
        .when(date.isNull(), F.lit("issue_date"))
        .when(code.isNull(), F.lit("violation_code"))
    )
    return rows.select(
        "line_no", "file_name", "line", "plate", "state", date.alias("issue_date"), code.alias("violation_code"), reason.alias("reason")
    )


def load_export_lines(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Writes the export lines that fit to the table ``tickets`` and the others to
    ``quarantine``, both below ``state``, and returns what both hold: the typed
    columns (NULL for rejected lines) and ``reason``."""
    root = state or fresh_folder(spark, "export_load")
    parsed = parse_lines(read_table(spark, tables_dir, "ticket_lines"))
    accepted = keep(parsed.filter("reason is null").drop("line", "reason"), f"{root}/tickets")
    rejected = keep(parsed.filter("reason is not null").select("line_no", "file_name", "line", "reason"), f"{root}/quarantine")
    return stack([accepted, rejected.drop("line")])
