"""Time parsing and formatting that does not depend on the session time zone.

Click times arrive as text in the exact form ``yyyy-MM-dd HH:mm:ss`` and are
read as UTC.  All arithmetic runs on whole epoch seconds (``long``), and every
formatted value is built from those seconds, so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of a click time: four-digit year, two-digit fields, one space.
CLICK_TIME_LENGTH = 19
CLICK_TIME_MARKS = {5: "-", 8: "-", 11: " ", 14: ":", 17: ":"}
SECONDS_PER_DAY = 86400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_click_ts(col) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null when it does not parse.

    The length and the marks between fields reject fractions, ``T``/``Z`` markers, padding and
    other layouts, the cast impossible dates (Feb 30), hour 24 and fields that are no numbers.  A text
    must end with a digit, or its end could be read as part of a zone.  This takes a fraction of the time
    of a regular expression.  Never raises, even with ANSI mode on.
    """
    c = _c(col)
    exact = F.length(c) == CLICK_TIME_LENGTH
    for place, mark in CLICK_TIME_MARKS.items():
        exact &= F.substring(c, place, 1) == mark
    exact &= F.substring(c, CLICK_TIME_LENGTH, 1).between("0", "9")
    return F.when(exact, read_click_ts(c))


def read_click_ts(col) -> Column:
    """The UTC instant of a click time whose layout is known to be right."""
    return F.concat(_c(col), F.lit("Z")).try_cast("timestamp")


def epoch_seconds(ts_col) -> Column:
    """Whole epoch seconds of an instant (``TIMESTAMP``), truncating fractions."""
    return F.unix_seconds(_c(ts_col))


def epoch_seconds_ntz(ts_col) -> Column:
    """Whole epoch seconds of a wall-clock ``TIMESTAMP_NTZ`` read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _c(ts_col))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def seconds_to_timestamp(sec_col) -> Column:
    """Epoch seconds back to an instant."""
    return F.timestamp_seconds(_c(sec_col))


def utc_date(sec_col) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_c(sec_col) / F.lit(SECONDS_PER_DAY)).cast("int"))


def date_parts(sec_col) -> list[Column]:
    """``yr``, ``mm``, ``dd`` of the UTC date of epoch seconds, as integers."""
    d = utc_date(sec_col)
    return [F.year(d).cast("int").alias("yr"),
            F.month(d).cast("int").alias("mm"),
            F.dayofmonth(d).cast("int").alias("dd")]


def iso_millis(sec_col, zone: str = "Z") -> Column:
    """Epoch seconds as ``yyyy-MM-ddTHH:mm:ss.000Z``; ``zone`` replaces the ``Z`` where
    the seconds stand for wall-clock time at another fixed offset, such as ``+05:30``."""
    return F.concat(F.replace(click_text(sec_col), F.lit(" "), F.lit("T")), F.lit(f".000{zone}"))


def click_text(sec_col) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC (the canonical click text)."""
    return F.timestamp_add("SECOND", _c(sec_col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("string")


def session_key(start_sec_col, user_col, zone: str = "Z") -> Column:
    """Session key: the start in ISO-8601 with milliseconds and zone, then the user."""
    return F.concat(iso_millis(start_sec_col, zone), _c(user_col).cast("string"))


def session_id(start_sec_col, user_col, zone: str = "Z") -> Column:
    """Lowercase hexadecimal MD5 of the session key's UTF-8 bytes."""
    return F.md5(session_key(start_sec_col, user_col, zone))


def seconds_between(later_sec, earlier_sec) -> Column:
    """Whole seconds from one epoch-second value to another."""
    return (_c(later_sec) - _c(earlier_sec)).cast("long")
