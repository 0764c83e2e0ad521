"""Lenient text-to-type casts that never raise, whatever the ANSI setting.

Feeds send numbers as text, JSON numbers, or junk.  Every cast here returns
NULL for text it cannot read instead of failing the job, and all of them are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewise.feeds import BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP

# Optional spaces and sign, digits, optional fraction; group 1 is the integer part.
INT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
# Decimal or exponent notation.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Non-finite spellings accepted as doubles, case-insensitive.
NON_FINITE_PATTERN = r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$"
# A whole number written as text: optional spaces and sign, digits only.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?\d+\s*$"

# Text accepted as booleans, compared in lower case.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]

# First and last second of years 1 to 9999, as epoch seconds.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Integer part of numeric text as INT; NULL if unreadable or beyond 32 bits."""
    digits = F.regexp_extract(_col(c), INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def lenient_double(c: Column | str) -> Column:
    """Decimal or exponent text, NaN or Infinity as DOUBLE; else NULL."""
    c = _col(c)
    readable = c.rlike(DECIMAL_PATTERN) | c.rlike(NON_FINITE_PATTERN)
    return F.when(readable, F.trim(c).try_cast("double"))


def lenient_boolean(c: Column | str) -> Column:
    """t/true/y/yes/1 and f/false/n/no/0 in any case; else NULL."""
    lowered = F.lower(_col(c))
    return F.when(lowered.isin(TRUE_WORDS), F.lit(True)).when(
        lowered.isin(FALSE_WORDS), F.lit(False)
    )


def integer_text(c: Column | str) -> Column:
    """A whole number written as text, as BIGINT; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.trim(c).try_cast("bigint"))


def epoch_seconds_from_millis(c: Column | str) -> Column:
    """Epoch milliseconds (any numeric text) truncated to whole seconds, as
    BIGINT; NULL when unreadable, non-finite or outside years 1 to 9999."""
    millis = lenient_double(c)
    seconds = (millis / F.lit(1000.0)).try_cast("bigint")
    ok = (
        ~F.isnan(millis)
        & (F.abs(millis) != F.lit(float("inf")))
        & seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    )
    return F.when(ok, seconds)


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as text to a whole-second TIMESTAMP (truncated)."""
    return F.timestamp_seconds(epoch_seconds_from_millis(c))


def boolean_label(c: Column | str) -> Column:
    """TRUE/FALSE text for a boolean; NULL stays NULL."""
    c = _col(c)
    return F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))


def format_timestamp(c: Column | str) -> Column:
    """Timestamp as 'YYYY-MM-DD HH:MM:SS' text in the session time zone."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def is_finite(c: Column | str) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def typed_column(text: Column, staging_type: str) -> Column:
    """Cast a wire field's text to its staging type, leniently."""
    if staging_type == STRING:
        return text
    if staging_type == INT:
        return lenient_int(text)
    if staging_type == DOUBLE:
        return lenient_double(text)
    if staging_type == BOOLEAN:
        return lenient_boolean(text)
    if staging_type == TIMESTAMP:
        return epoch_millis_to_timestamp(text)
    raise ValueError(f"unknown staging type {staging_type!r}")


def year_bounds(year: int) -> tuple[Column, Column]:
    """[start, end) of a UTC calendar year as TIMESTAMP literals.

    A range on the stored column, unlike ``year(updated) = y``, reaches the
    Parquet scan as a pushed filter and does not depend on the session zone.
    """
    import calendar
    import datetime as _dt

    start = calendar.timegm(_dt.date(year, 1, 1).timetuple())
    end = calendar.timegm(_dt.date(year + 1, 1, 1).timetuple())
    return F.timestamp_seconds(F.lit(start)), F.timestamp_seconds(F.lit(end))
