"""Which published feed files are at hand: what still has to be fetched, and whether a month is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorwatch.functions.columns import stamp_time
from sectorwatch.schemas import EVENT_KIND, MENTION_KIND
from sectorwatch.sources.archives import REASON_MISSING_MEMBER, REASON_UNREADABLE, examine
from sectorwatch.sources.manifest import STAMP_PATTERN

QUARTERS_A_DAY = 96


def published_files(manifest: DataFrame) -> DataFrame:
    """(kind, stamp, archive_name) of every published event or mention file, once each; a line may name both kinds."""
    kinds = F.filter(F.array(F.lit(EVENT_KIND), F.lit(MENTION_KIND)), lambda kind: F.col("line").contains(kind))
    return (manifest.where(F.col("line").rlike("[0-9]"))
            .select(F.explode(kinds).alias("kind"), F.regexp_extract("line", STAMP_PATTERN, 1).alias("stamp")).distinct()
            .withColumn("archive_name", F.concat_ws(".", "stamp", "kind", F.lit("CSV.zip"))))


def archive_states(files: DataFrame, archives: DataFrame) -> DataFrame:
    """files with good and incomplete: whether any of a file's archives is good, or readable without the expected member.

    Both are NULL for files without an archive. Archives of other files are not opened.
    """
    named = archives.where(F.col("path").contains("/")).withColumn("archive_name", F.substring_index("path", "/", -1))
    wanted = named.join(files.select("archive_name"), "archive_name", "left_semi")
    states = examine(wanted).groupBy(F.substring_index("path", "/", -1).alias("archive_name")).agg(
        F.bool_or(F.col("problem").isNull()).alias("good"), F.coalesce(F.bool_or(F.col("problem") == REASON_MISSING_MEMBER), F.lit(False)).alias("incomplete"))
    return files.join(states, "archive_name", "left")


def files_to_fetch(manifest: DataFrame, archives: DataFrame, start_month: int) -> DataFrame:
    """Published files from a month (yyyyMM) on without a good archive, and why each has to be fetched."""
    files = published_files(manifest).where(F.substring("stamp", 1, 6).try_cast("int") >= start_month)
    reason = F.when(F.col("good").isNull(), "not_fetched").when(F.col("incomplete"), REASON_MISSING_MEMBER).otherwise(REASON_UNREADABLE)
    return archive_states(files, archives).where(~F.coalesce("good", F.lit(False))).select("kind", "stamp", "archive_name", reason.alias("reason"))


def month_coverage(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Per month and kind: files expected, published and fetched, and the most quarter hours in a row without one.

    The feed owes a file of each kind every 15 minutes. Months without any published file do not appear.
    """
    minute = F.substring("stamp", 11, 2).isin("00", "15", "30", "45") & F.col("stamp").endswith("00")
    files = published_files(manifest).where(stamp_time("stamp").isNotNull() & minute)
    digits = {name: F.substring("stamp", start, 2).cast("int") for name, start in (("day", 7), ("hour", 9), ("minute", 11))}
    placed = archive_states(files, archives).select(
        F.substring("stamp", 1, 6).alias("month"), "kind", "good",
        ((digits["day"] - 1) * QUARTERS_A_DAY + digits["hour"] * 4 + (digits["minute"] / 15).cast("int")).alias("quarter"))
    before = F.lag("quarter", 1, -1).over(Window.partitionBy("month", "kind").orderBy("quarter"))
    found = placed.withColumn("gap", F.col("quarter") - before - 1).groupBy("month", "kind").agg(
        F.count("*").alias("published"), F.count_if(F.coalesce("good", F.lit(False))).alias("fetched"), F.max("gap").alias("gap"), F.max("quarter").alias("last"))
    months = found.select("month").distinct().select("month", F.explode(F.array(F.lit(EVENT_KIND), F.lit(MENTION_KIND))).alias("kind"))
    expected = F.dayofmonth(F.last_day(F.to_date("month", "yyyyMM"))).cast("long") * QUARTERS_A_DAY
    rows = months.join(found, ["month", "kind"], "left").withColumn("expected", expected)
    gap = F.greatest(F.coalesce("gap", F.lit(0)), F.col("expected") - 1 - F.coalesce("last", F.lit(-1)))
    return rows.select("month", "kind", "expected", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("published", "fetched")), gap.cast("long").alias("longest_gap"))
