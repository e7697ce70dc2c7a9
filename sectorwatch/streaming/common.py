"""Building blocks shared by the streaming jobs.

Sources are file streams: every new file under a folder is read once, with progress
kept in the query's checkpoint, so a stopped job restarts where it left off.

Running aggregates are written in update mode through ``foreachBatch``: each
micro-batch's changed keys go to their own ``batch_id=<n>`` folder, overwritten
if the batch is replayed after a failure, so the table is exactly-once. The current
value of a key is its row in the highest batch. Snapshots (``compact_changelog``,
``fold_batches``) fold the batches so far into one folder, so views read the newest
snapshot and only the batches written after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """A Parquet table as a stream of its files (a folder, or one file within its folder).

    Without ``schema`` the table's current files give it; pass one for a folder that
    may still be empty.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream watches a folder; a table stored as one file is watched through its folder.
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names one file rather than a folder (at most two listed paths reach the driver)."""
    found = (spark.read.format("binaryFile").load(path).select("path").limit(2).collect())
    return len(found) == 1 and found[0]["path"].rstrip("/").endswith(path.rstrip("/"))


def write_batch(folder: str, reduced=lambda batch: batch):
    """A ``foreachBatch`` function writing reduced(batch) under ``batch_id=<n>`` (idempotent)."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        reduced(batch).write.mode("overwrite").parquet(f"{folder}/{BATCH_ID}={batch_id}")
    return _write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


SNAPSHOT_UPTO = "upto"


def _newest_snapshot(spark: SparkSession, snapshots: str | None):
    """(rows, batch id) of the newest snapshot under ``snapshots``, or (None, None)."""
    if not snapshots:
        return None, None
    try:
        snap = spark.read.parquet(snapshots)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None, None
        raise
    upto = snap.agg(F.max(SNAPSHOT_UPTO)).first()[0]
    if upto is None:
        return None, None
    return snap.where(F.col(SNAPSHOT_UPTO) == upto).drop(SNAPSHOT_UPTO), int(upto)


def _changelog_since(spark: SparkSession, folder: str, snapshots: str | None) -> DataFrame:
    """Changelog rows: the newest snapshot (as its batch) plus only the batches after it."""
    log = spark.read.parquet(folder)
    snap, upto = _newest_snapshot(spark, snapshots)
    if snap is None:
        return log
    return log.where(F.col(BATCH_ID) > upto).unionByName(snap.withColumn(BATCH_ID, F.lit(upto)))


def latest_rows(spark: SparkSession, folder: str, keys, snapshots: str | None = None) -> DataFrame:
    """Current value of every key of an update-mode changelog: its row in the highest batch.

    With ``snapshots`` (see ``compact_changelog``), only the newest snapshot and the
    batches after it are read.
    """
    log = _changelog_since(spark, folder, snapshots)
    values = [c for c in log.columns if c not in (*keys, BATCH_ID)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def fold_batches(spark: SparkSession, folder: str, snapshots: str, current) -> int:
    """Write current(all rows so far) as a new snapshot; returns the batch it covers."""
    upto = int(spark.read.parquet(folder).agg(F.max(BATCH_ID)).first()[0])
    _, covered = _newest_snapshot(spark, snapshots)
    if covered is not None and covered >= upto:
        return covered
    target = f"{snapshots.rstrip('/')}/{SNAPSHOT_UPTO}={upto}"
    current(_changelog_since(spark, folder, snapshots).where(F.col(BATCH_ID) <= upto)) \
        .write.mode("errorifexists").parquet(target)
    return upto


def compact_changelog(spark: SparkSession, folder: str, keys, snapshots: str) -> int:
    """Write the current value of every key as a new snapshot; returns the batch it covers.

    The snapshot goes to a new ``upto=<batch>`` folder and nothing is removed, so readers
    of the changelog are never disturbed; afterwards views read the snapshot and only the
    batches written since. Compacting again without new batches does nothing.
    """
    def current(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in (*keys, BATCH_ID)]
        newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    return fold_batches(spark, folder, snapshots, current)


def changes_since(spark: SparkSession, folder: str, snapshots: str | None = None) -> DataFrame:
    """All change rows still to be added: the newest snapshot plus later batches."""
    return _changelog_since(spark, folder, snapshots).drop(BATCH_ID)
