"""Unpacking fetched feed archives on the executors.

Each archive is a zip holding one member named like the archive without '.zip'.
A zip cannot be split, so one task opens each archive; archives are spread across
tasks and the lines come out in bounded chunks. Archives that cannot be read, or
lack the expected member, are reported by path instead of being dropped silently.

This is the only Python code that runs on the executors: the zip codec has no
built-in Spark expression.
"""

from __future__ import annotations

import io
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The functions below run on the executors. Pickling this module by value lets them run
# where the package is not installed, as long as pandas and pyspark are.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REASON_UNREADABLE = "unreadable"
REASON_MISSING_MEMBER = "missing_member"

EXTRACT_SCHEMA = "path string, line_no long, line string, problem string"

# Lines emitted per output batch: keeps Arrow batches small whatever the archive size.
CHUNK_LINES = 10_000


def expected_member(path: str) -> str:
    """Member name for an archive path: its file name without the final '.zip'."""
    name = (path or "").rsplit("/", 1)[-1]
    return name[:-4] if name.endswith(".zip") else name


def _open_member(content: bytes | None, member: str):
    """(problem, data) of an archive's member; whatever reading damaged bytes raises makes it unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        if member not in archive.namelist():
            return REASON_MISSING_MEMBER, None
        return None, archive.read(member)
    except Exception:  # damage to any header field has its own kind of error
        return REASON_UNREADABLE, None


def _frame(paths, numbers, lines, problems):
    return pd.DataFrame({"path": paths, "line_no": pd.array(numbers, dtype="Int64"),
                         "line": lines, "problem": problems})


def _extract_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            problem, data = _open_member(content, expected_member(path))
            if problem is not None:
                yield _frame([path], [None], [None], [problem])
                continue
            text = data.decode("utf-8", errors="replace").split("\n")
            if text and text[-1] == "":
                text.pop()
            for start in range(0, len(text), CHUNK_LINES):
                chunk = text[start:start + CHUNK_LINES]
                n = len(chunk)
                yield _frame([path] * n, list(range(start + 1, start + n + 1)), chunk, [None] * n)


def unpack(archives: DataFrame) -> DataFrame:
    """Lines of every archive's expected member, plus one problem row per bad archive; null content is unreadable.

    Columns: path, line_no, line, problem (NULL for a line; 'unreadable' or
    'missing_member' on the single row reported for a bad archive), is_problem.
    """
    rows = archives.select("path", "content").mapInPandas(_extract_batches, EXTRACT_SCHEMA)
    return rows.withColumn("is_problem", F.col("problem").isNotNull())


def _state_batches(batches):
    for pdf in batches:
        problems = [_open_member(content, expected_member(path))[0] for path, content in zip(pdf["path"], pdf["content"])]
        yield pd.DataFrame({"path": pdf["path"], "problem": pd.Series(problems, dtype=object)})


def examine(archives: DataFrame) -> DataFrame:
    """One row (path, problem) per archive; problem is NULL if its expected member can be read.

    Each member is read to prove the archive readable, but no lines are emitted.
    """
    return archives.select("path", "content").mapInPandas(_state_batches, "path string, problem string")


def inspect(archives: DataFrame) -> DataFrame:
    """One row (path, reason) per archive that is unreadable or lacks its expected member."""
    return examine(archives).where("problem IS NOT NULL").withColumnRenamed("problem", "reason")


def store_unpacked(archives: DataFrame, folder: str) -> DataFrame:
    """Unpack once into a table split by whether a row reports a problem, so each part is read on its own."""
    unpack(archives).write.mode("overwrite").partitionBy("is_problem").parquet(folder)
    return archives.sparkSession.read.schema(f"{EXTRACT_SCHEMA}, is_problem boolean").parquet(folder)


def member_lines(unpacked: DataFrame) -> DataFrame:
    """Lines of the good members, with the kind and stamp that the archive's name gives."""
    name = F.substring_index("path", "/", -1)
    return unpacked.where(~F.col("is_problem")).select(
        "path", "line_no", "line", F.substring_index(F.substring_index(name, ".", 2), ".", -1).alias("kind"),
        F.substring_index(name, ".", 1).alias("stamp"))


def bad_archives(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("is_problem")).select("path", F.col("problem").alias("reason"))


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched archives from a folder as (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
