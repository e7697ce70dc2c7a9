"""Column expressions shared by the jobs.

Each function takes and returns Spark ``Column`` objects built from built-in
functions only, so every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score range of the feed's impact scale, mapped onto 0..100.
SCORE_MIN = -10.0
SCORE_MAX = 10.0

# Sectors (first actor type codes) the trend summary tracks.
TRACKED_SECTORS = ("COP", "GOV", "AGR", "BUS", "DEV", "EDU", "ENV", "HLH", "MED", "NGO")

# Country whose events are summarised, as it appears in the first actor's geo code.
TRACKED_COUNTRY = "US"

# A decimal number: optional sign, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_state(adm1: Column | str) -> Column:
    """Region part of a first-level admin code: characters 3-4 ('USCA' -> 'CA', 'US' -> '')."""
    return F.substring(col_of(adm1), 3, 2)


def normalize_score(score: Column | str, low: float = SCORE_MIN, high: float = SCORE_MAX) -> Column:
    """Rescale a score from [low, high] onto [0, 100] without clamping.

    Kept in the order (x - low) * 100 / (high - low) so that doubles round the same
    way as the summary has always been computed.
    """
    return ((col_of(score) - F.lit(low)) * F.lit(100) / F.lit(high - low)).cast("double")


def month_start(yyyymm: Column | str) -> Column:
    """First day of a 'yyyyMM' month as a date; NULL when the text is not such a month."""
    c = col_of(yyyymm)
    return F.when(c.rlike(r"^[0-9]{6}\z"), F.try_to_date(c, "yyyyMM"))


def month_number(yyyymm: Column | str) -> Column:
    """Months since year 0 of a 'yyyyMM' text (year * 12 + month), for calendar arithmetic."""
    c = col_of(yyyymm)
    return F.when(
        c.rlike(r"^[0-9]{6}\z"),
        F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int"),
    )


def int_or_null(text: Column | str) -> Column:
    """Integer value of a text, NULL when it is not one."""
    return col_of(text).try_cast("int")


def strip_trailing_spaces(c: Column | str) -> Column:
    """Remove trailing blanks only (the served table pads state codes to four characters)."""
    return F.rtrim(col_of(c))


def month_prefix(stamp: Column | str) -> Column:
    """'yyyyMM' prefix of a feed stamp or date string."""
    return F.substring(col_of(stamp), 1, 6)


def month_at_most(text: Column | str, yyyymm: str) -> Column:
    """The text's first six characters are at most 'yyyyMM' (string order).

    Written as ``text < 'yyyyMM' OR text startswith 'yyyyMM'``, which means the same
    thing but reaches the Parquet scan, so row groups of later months can be skipped.
    """
    c = col_of(text)
    return (c < F.lit(yyyymm)) | c.startswith(yyyymm)


def in_months(text: Column | str, months) -> Column:
    """The text starts with one of the given 'yyyyMM' months (pushable to the scan)."""
    c = col_of(text)
    cond = F.lit(False)
    for m in months:
        cond = cond | c.startswith(m)
    return cond


def row_digest(df, columns=None) -> Column:
    """A 256-bit digest identifying a row by all of its values (NULL equal to NULL).

    The digest is SHA-256 of the row's JSON form; field names are part of it, so which
    fields are NULL is never ambiguous. Doubles are normalised first (-0.0 as 0.0), as
    grouping on the columns themselves would. Grouping by the digest instead of every
    column shuffles 32 bytes per row instead of the whole row.
    """
    cols = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is zero."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def event_date_parts(sqldate: Column | str) -> dict[str, Column]:
    """Month and day texts of an event date 'yyyyMMdd'; the year comes from the feed's own column."""
    c = col_of(sqldate)
    return {"Month": F.substring(c, 5, 2), "Day": F.substring(c, 7, 2)}


# Offsets of year, month, day, hour and minute inside a 'yyyyMMddHHmmss' stamp.
TIME_PART_OFFSETS = (("Year", 1, 4), ("Month", 5, 2), ("Day", 7, 2), ("Hour", 9, 2), ("Minute", 11, 2))


def mention_time_parts(stamp: Column | str, depth: int = 5) -> dict[str, Column]:
    """The first ``depth`` of year, month, day, hour, minute texts of a mention stamp."""
    c = col_of(stamp)
    return {name: F.substring(c, pos, length) for name, pos, length in TIME_PART_OFFSETS[:depth]}


def stamp_time(stamp: Column | str) -> Column:
    """Instant of a 14-digit feed stamp's minute, read as UTC; NULL for other texts.

    The text is parsed with an explicit '+0000' offset, so the instant does not depend
    on the session time zone.
    """
    c = col_of(stamp)
    utc = F.try_to_timestamp(F.concat(F.substring(c, 1, 12), F.lit("+0000")), F.lit("yyyyMMddHHmmZ"))
    return F.when(c.rlike(r"^[0-9]{14}\z"), utc)
