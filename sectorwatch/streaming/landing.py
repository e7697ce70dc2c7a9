"""Landing arriving raw feed files into lakes of their own, each line once.

Raw line files ``(file_name, line_no, line)`` are read as a file stream; progress
is kept in the checkpoint, so after a stop the job neither skips nor repeats a file.
Each micro-batch validates its lines once and writes valid event lines, valid
mention lines and rejected lines to three folders, each under the batch's own
``batch_id`` partition, replaced if the batch is replayed. The folders belong to
this job alone (a streaming sink's output is not shared with the batch writers).

Fetched archives land the same way: a stream of (path, content) rows is unpacked per
micro-batch into the raw zone, with bad archives written to a report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorwatch.schemas import EVENT_KIND, MENTION_KIND
from sectorwatch.sinks import lake as lake_sink
from sectorwatch.sources import archives, feed
from sectorwatch.workspace import new_folder

EVENTS_DIR = "events"
MENTIONS_DIR = "mentions"
QUARANTINE_DIR = "quarantine"

# Columns read back from a landed lake; partition values keep their text (no type guessing).
LANDED_SCHEMA = "file_name string, line_no long, batch_id long, part_date string"


def _land_batch(root: str):
    def _write(batch: DataFrame, batch_id: int) -> None:
        checked = feed.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok = checked.where(F.col("verdict") == feed.VERDICT_OK)
            bid = F.lit(batch_id).alias("batch_id")
            events = feed.parse_events(ok.select("file_name", "line_no", "line")).withColumn(
                "part_date", F.col("SQLDATE"))
            mentions = feed.parse_mentions(ok.select("file_name", "line_no", "line")).withColumn(
                "part_date", F.substring("MentionTimeDate", 1, 8))
            for rows, name in ((events, EVENTS_DIR), (mentions, MENTIONS_DIR)):
                (lake_sink.cluster_for_write(rows.select("*", bid), ("batch_id", "part_date")).write.mode("overwrite")
                     .option("partitionOverwriteMode", "dynamic")
                     .partitionBy("batch_id", "part_date").parquet(f"{root}/{name}"))
            (checked.where(F.col("verdict") != feed.VERDICT_OK)
                    .select("file_name", "line_no", "kind", "field_count", "verdict", "line", bid)
                    .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id").parquet(f"{root}/{QUARANTINE_DIR}"))
        finally:
            checked.unpersist()
    return _write


def start_landing(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start landing a stream of raw line files under ``root``."""
    w = (lines.writeStream.foreachBatch(_land_batch(root))
              .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line: file_name, line_no, kind and its partition date."""
    parts = []
    for name, kind in ((EVENTS_DIR, EVENT_KIND), (MENTIONS_DIR, MENTION_KIND)):
        df = spark.read.schema(LANDED_SCHEMA).parquet(f"{root}/{name}")
        parts.append(df.select("file_name", "line_no", F.lit(kind).alias("kind"), "part_date"))
    return parts[0].unionByName(parts[1])


def _land_archives(zone: str, report: str):
    def _write(batch: DataFrame, batch_id: int) -> None:
        unpacked = archives.store_unpacked(batch, new_folder(batch.sparkSession, "unpacked-archives"))
        (archives.bad_archives(unpacked).withColumn("batch_id", F.lit(batch_id))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(report))
        lake_sink.write_raw_zone(archives.member_lines(unpacked), zone, replace=True)
    return _write


def archive_stream(spark: SparkSession, archive_folder: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetched ``*.zip`` archives arriving in a folder, as a stream of (path, content)."""
    reader = (spark.readStream.format("binaryFile")
                   .schema("path string, modificationTime timestamp, length long, content binary")
                   .option("pathGlobFilter", "*.zip"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(archive_folder).select("path", "content")


def start_archive_landing(fetched: DataFrame, zone: str, report: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Unpack newly fetched archives into the raw zone, each archive once.

    ``fetched`` is a stream of (path, content) rows, such as ``archive_stream`` over the
    folder archives are fetched into. Each micro-batch's good members go to the raw zone
    by kind and stamp, and bad archives to ``report``. The checkpoint records what was
    taken, so a restart skips it.
    """
    w = (fetched.select("path", "content").writeStream
                .foreachBatch(_land_archives(zone, report)).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
