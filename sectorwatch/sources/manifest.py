"""The published file list: one text line per file, '<bytes> <md5> <url>'.

A line's file stamp is its last run of digits; the stamp starts with the 'yyyyMM'
month of publication. Lines without any digit (blank or comment lines) are skipped
rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.schemas import EVENT_KIND, MENTION_KIND

# The last run of digits on a line, ignoring what follows it ('.CSV.zip', blanks).
STAMP_PATTERN = r"([0-9]+)[^0-9]*$"


def parse_manifest(manifest: DataFrame) -> DataFrame:
    """One row per line holding a digit: line_no, stamp and its month as an int (yyyyMM)."""
    stamp = F.regexp_extract("line", STAMP_PATTERN, 1)
    return (manifest.where(F.col("line").rlike("[0-9]"))
                    .select("line_no", stamp.alias("stamp"),
                            F.substring(stamp, 1, 6).try_cast("int").alias("month")))


def select_files(manifest: DataFrame, start_month: int, end_month: int | None = None) -> DataFrame:
    """Event and mention files to fetch from ``start_month`` on (optionally up to ``end_month``).

    Kind is 'export' when the line contains 'export', else 'mentions' when it contains
    'mentions' (case-sensitive); other kinds drop. Repeated lines give one row. Each
    row names its archive '<stamp>.<kind>.CSV.zip' and the member '<stamp>.<kind>.CSV'.
    """
    lines = manifest.where(F.col("line").rlike("[0-9]")).select("line").distinct()
    stamp = F.regexp_extract("line", STAMP_PATTERN, 1)
    kind = (F.when(F.col("line").contains(EVENT_KIND), F.lit(EVENT_KIND))
             .when(F.col("line").contains(MENTION_KIND), F.lit(MENTION_KIND)))
    keyed = lines.select(kind.alias("kind"), stamp.alias("stamp"),
                         F.substring(stamp, 1, 6).try_cast("int").alias("month"))
    keep = F.col("kind").isNotNull() & (F.col("month") >= F.lit(start_month))
    if end_month is not None:
        keep = keep & (F.col("month") <= F.lit(end_month))
    member = F.concat_ws(".", "stamp", "kind", F.lit("CSV"))
    return (keyed.where(keep).distinct()
                 .select("kind", "stamp", "month", F.concat(member, F.lit(".zip")).alias("archive_name"),
                         member.alias("member_name")))
