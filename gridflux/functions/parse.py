"""Parsing of feed text into typed values, as native column expressions.

Feeds deliver hours, months and numbers as text.  These helpers turn them into
typed columns without leaving the JVM: every guard is a regular expression and
every conversion a ``try_`` function, so malformed input becomes null instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional surrounding white space: optional sign, digits
# with an optional fraction (or a bare fraction), optional exponent.  No
# thousands separators, no NaN or infinity.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Hour written YYYY-MM-DDTHH or YYYY-MM-DD HH:00; both keep the hour at 12-13.
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}| [0-9]{2}:00)$"
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_number(c: Column | str) -> Column:
    """Text to double: a decimal number (white space around it allowed),
    anything else null.  One pattern test guards a cast that trims itself."""
    t = _col(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_hour(c: Column | str) -> Column:
    """UTC hour text (``YYYY-MM-DDTHH`` or ``YYYY-MM-DD HH:00``) to timestamp_ntz.

    Impossible calendar dates (30 February, hour 24) and other layouts give
    null.  The layout is checked once; fields are then read by position.
    """
    t = _col(c)
    stamp = F.try_make_timestamp_ntz(_digits(t, 1, 4), _digits(t, 6, 2), _digits(t, 9, 2),
                                     _digits(t, 12, 2), F.lit(0), F.lit(0))
    return F.when(t.rlike(HOUR_PATTERN), stamp)


def parse_month(c: Column | str) -> Column:
    """``YYYY-MM`` text to the first day of that month; bad months give null."""
    t = _col(c)
    month = _digits(t, 6, 2)
    return F.when(t.rlike(MONTH_PATTERN),
                  F.when(month.between(1, 12), F.make_date(_digits(t, 1, 4), month, F.lit(1))))


def epoch_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds (UTC) to a zone-free timestamp, independent of session zone."""
    return F.timestamp_add("SECOND", _col(seconds),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
