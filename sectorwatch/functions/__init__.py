"""Scalar column expressions used across the jobs."""

from sectorwatch.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    SCORE_MAX,
    SCORE_MIN,
    TRACKED_COUNTRY,
    TRACKED_SECTORS,
    derive_state,
    event_date_parts,
    in_months,
    int_or_null,
    mention_time_parts,
    month_at_most,
    month_number,
    month_prefix,
    month_start,
    normalize_score,
    row_digest,
    safe_ratio,
    stamp_time,
    strip_trailing_spaces,
)

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "SCORE_MAX", "SCORE_MIN", "TRACKED_COUNTRY", "TRACKED_SECTORS",
    "derive_state", "event_date_parts", "in_months", "int_or_null", "mention_time_parts", "month_at_most",
    "month_number", "month_prefix", "month_start", "normalize_score", "row_digest", "safe_ratio",
    "stamp_time", "strip_trailing_spaces",
]
