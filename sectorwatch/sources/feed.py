"""Parsing and validation of raw feed lines.

Raw input is a DataFrame of ``(file_name, line_no, line)``: one row per line of an
unzipped feed file. Lines are tab-separated, headerless and unquoted. Instead of
the CSV reader's malformed-row mode (whose result depends on which columns a query
reads), each line is split once and checked explicitly: field count and the one
numeric field decide whether it is kept, so the accepted set never changes with
the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorwatch.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN
from sectorwatch.schemas import (
    EVENT_FIELDS,
    EVENT_KIND,
    EVENT_NUMERIC_FIELD,
    MENTION_FIELDS,
    MENTION_KIND,
    MENTION_NUMERIC_FIELD,
)

# Verdicts given to raw lines.
VERDICT_OK = "ok"
VERDICT_UNKNOWN_FILE = "unknown_file"
VERDICT_FIELD_COUNT = "field_count"
VERDICT_BAD_NUMBER = "bad_number"


def file_kind(file_name: Column | str = "file_name") -> Column:
    """'export' or 'mentions' from a feed file name's suffix (any letter case); NULL otherwise."""
    name = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    return (F.when(name.endswith(f".{EVENT_KIND}.csv"), F.lit(EVENT_KIND))
             .when(name.endswith(f".{MENTION_KIND}.csv"), F.lit(MENTION_KIND)))


def file_stamp(file_name: Column | str = "file_name") -> Column:
    """Feed stamp of a file name: the text before its first '.'."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(name, ".", 1)


def strip_carriage_return(line: Column) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Array of the tab-separated fields of a line, trailing empty fields kept."""
    return F.split(strip_carriage_return(line), "\t", -1)


def _verdict(kind: Column, fields: Column) -> Column:
    n = F.size(fields)
    event_score = fields.getItem(EVENT_FIELDS.index(EVENT_NUMERIC_FIELD))
    mention_conf = fields.getItem(MENTION_FIELDS.index(MENTION_NUMERIC_FIELD))
    event_ok = (event_score == "") | event_score.rlike(DECIMAL_PATTERN)
    mention_ok = (mention_conf == "") | mention_conf.rlike(INTEGER_PATTERN)
    return (
        F.when(kind.isNull(), F.lit(VERDICT_UNKNOWN_FILE))
        .when((kind == EVENT_KIND) & (n != len(EVENT_FIELDS)), F.lit(VERDICT_FIELD_COUNT))
        .when((kind == MENTION_KIND) & (n != len(MENTION_FIELDS)), F.lit(VERDICT_FIELD_COUNT))
        .when((kind == EVENT_KIND) & ~event_ok, F.lit(VERDICT_BAD_NUMBER))
        .when((kind == MENTION_KIND) & ~mention_ok, F.lit(VERDICT_BAD_NUMBER))
        .otherwise(F.lit(VERDICT_OK))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its kind, field count, verdict and split fields.

    Output columns: the input columns, ``kind``, ``fields`` (array), ``field_count``
    and ``verdict`` ('ok', 'unknown_file', 'field_count' or 'bad_number').
    """
    kind = file_kind("file_name")
    fields = split_fields(F.col("line"))
    staged = lines.withColumn("kind", kind).withColumn("fields", fields)
    return staged.withColumn("field_count", F.size("fields").cast("int")).withColumn(
        "verdict", _verdict(F.col("kind"), F.col("fields"))
    )


def line_verdicts(lines: DataFrame) -> DataFrame:
    """One row per raw line: file_name, line_no, kind, field_count, verdict."""
    return classify_lines(lines).select("file_name", "line_no", "kind", "field_count", "verdict")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, with their verdict, ready for a quarantine table."""
    return (classify_lines(lines)
            .where(F.col("verdict") != VERDICT_OK)
            .select("file_name", "line_no", "kind", "field_count", "verdict", "line"))


def _typed_fields(fields: Column, names, numeric_name: str, numeric_type: str) -> list[Column]:
    out = []
    for i, name in enumerate(names):
        value = F.nullif(fields.getItem(i), F.lit(""))
        if name == numeric_name:
            value = value.try_cast(numeric_type)
        out.append(value.alias(name))
    return out


def parse_events(lines: DataFrame, keep_position: bool = True) -> DataFrame:
    """Valid event lines as rows of the 58-field layout (empty fields are NULL).

    With ``keep_position`` the result starts with ``file_name`` and ``line_no``.
    """
    c = classify_lines(lines).where((F.col("kind") == EVENT_KIND) & (F.col("verdict") == VERDICT_OK))
    cols = _typed_fields(F.col("fields"), EVENT_FIELDS, EVENT_NUMERIC_FIELD, "double")
    lead = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return c.select(*lead, *cols)


def parse_mentions(lines: DataFrame, keep_position: bool = True) -> DataFrame:
    """Valid mention lines as rows of the 16-field layout (empty fields are NULL)."""
    c = classify_lines(lines).where((F.col("kind") == MENTION_KIND) & (F.col("verdict") == VERDICT_OK))
    cols = _typed_fields(F.col("fields"), MENTION_FIELDS, MENTION_NUMERIC_FIELD, "int")
    lead = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return c.select(*lead, *cols)


def file_quality(lines: DataFrame) -> DataFrame:
    """Per feed file of a known kind: lines read, accepted and rejected."""
    v = classify_lines(lines).where(F.col("kind").isNotNull())
    return (v.groupBy("file_name", "kind")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(F.col("verdict") == VERDICT_OK).alias("accepted"))
             .select("file_name", "kind", "lines", "accepted",
                     (F.col("lines") - F.col("accepted")).alias("rejected")))


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Raw lines of the files of one kind ('export' or 'mentions')."""
    return lines.where(file_kind("file_name") == kind)


def lines_of_month(lines: DataFrame, yyyymm: str) -> DataFrame:
    """Raw lines of files published in one month: names starting with the zero-padded 'yyyyMM'.

    Adds each file's ``kind`` ('export', 'mentions', or NULL for other files).
    """
    if len(yyyymm) != 6 or not yyyymm.isdigit():
        raise ValueError(f"month must be written yyyyMM, got {yyyymm!r}")
    return (lines.where(F.col("file_name").startswith(yyyymm))
                 .withColumn("kind", file_kind("file_name"))
                 .select("file_name", "line_no", "kind", "line"))


def lines_per_file(lines: DataFrame, kind: str = EVENT_KIND) -> DataFrame:
    """Number of raw lines in each file of one kind, empty and malformed lines included."""
    return lines_of_kind(lines, kind).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def repeated_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per feed file: lines, distinct line texts and how many lines repeat an earlier one."""
    counts = lines.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.groupBy("file_name")
                  .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
                  .withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines")))
