"""Readers for raw feed text: unzipped feed files and the raw text zone.

Both return ``(…, line_no, line)`` rows. An unzipped feed file is read whole by one
task (it is bounded by the 15-minute publication interval) so that line numbers follow
the file's own order; files are spread across tasks. The raw zone stores each line's
number with it and is read as ordinary splittable text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorwatch.sources.feed import file_kind


def _numbered(files: DataFrame, keep) -> DataFrame:
    """Explode whole-file texts into numbered lines; a final line end adds no empty line."""
    parts = files.select(*keep, F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"),
                         F.size(F.split("value", "\n", -1)).alias("_n"))
    last_empty = (F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")
    return parts.where(~last_empty).select(*keep, (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_feed_files(spark: SparkSession, folder: str, kind: str | None = None,
                    month: str | None = None) -> DataFrame:
    """Lines of the unzipped feed files in a folder: ``(file_name, line_no, line)``.

    File suffixes match in any letter case ('.CSV' and '.csv'); ``kind`` keeps one
    kind ('export' or 'mentions'); ``month`` ('yyyyMM', zero-padded) keeps the files
    whose name starts with it, so other months' files are never listed into the scan.
    """
    if month is not None and (len(month) != 6 or not month.isdigit()):
        raise ValueError(f"month must be written yyyyMM, got {month!r}")
    glob = f"{month or ''}*.{kind}.[cC][sS][vV]" if kind else f"{month or ''}*.[cC][sS][vV]"
    files = (spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
                  .withColumn("file_name", F.col("_metadata.file_name")))
    lines = _numbered(files, ["file_name"])
    return lines.where(file_kind("file_name").isNotNull())


def read_raw_zone(spark: SparkSession, zone: str, kind: str = "*", stamp_prefix: str = "") -> DataFrame:
    """Lines stored in the raw zone: ``(kind, stamp, line_no, line)``.

    Each stored text line holds the feed line's number and the line, separated by the
    first tab. ``stamp_prefix`` selects folders by the start of their stamp (for example
    a zero-padded 'yyyyMM'), so only that month's folders are listed and read.
    """
    path = f"{zone.rstrip('/')}/kind={kind}/stamp={stamp_prefix}*"
    stored = (spark.read.schema("value string, kind string, stamp string")
                   .option("basePath", zone).option("lineSep", "\n").text(path))
    tab = F.instr("value", "\t")
    return stored.select("kind", "stamp",
                         F.substring("value", F.lit(1), tab - 1).cast("long").alias("line_no"),
                         F.substring("value", tab + 1, F.length("value")).alias("line"))
