"""Parsing and formatting of timestamps, day-first dates and times of day.

All parsers are strict and total: text that does not match the documented form gives
null instead of raising, so dirty exports can be validated in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space removed before a timestamp is checked (space, tab, LF, CR, FF, VT).
EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

# yyyy-MM-dd, a space or T, HH:mm:ss, an optional fraction and an optional Z.
CLICK_TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

# dd-MM-yyyy with two-digit day and month and a four-digit year.
DAY_FIRST_DATE_FORM = r"^\d{2}-\d{2}-\d{4}$"

# hour:minute:second with one or two digits each.
TIME_OF_DAY_FORM = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def click_timestamp(c: Column | str) -> Column:
    """A written UTC timestamp as an instant, or null when it is not a real date and time.

    The zone is taken from the text (always UTC), never from the session.
    """
    t = trimmed(c)
    body = F.regexp_replace(F.regexp_replace(t, "Z$", ""), "T", " ")
    return F.when(t.rlike(CLICK_TIMESTAMP_FORM), _try_cast_utc(body))


def _try_cast_utc(body: Column) -> Column:
    # A trailing Z makes the cast read the text as UTC whatever the session zone is.
    return F.concat(body, F.lit("Z")).try_cast("timestamp")


def written_hour(c: Column | str) -> Column:
    """The hour as written in a valid click timestamp (its UTC hour); null when invalid."""
    return F.hour(F.convert_timezone(None, F.lit("UTC"), click_timestamp(c).cast("timestamp_ntz")))


def written_day(c: Column | str) -> Column:
    """The calendar day of a valid click timestamp (its UTC date)."""
    return F.convert_timezone(None, F.lit("UTC"), click_timestamp(c).cast("timestamp_ntz")).cast("date")


def day_first_date(c: Column | str) -> Column:
    """Parse ``dd-MM-yyyy`` to a date; anything else, empty text included, gives null."""
    x = _col(c)
    return F.when(x.rlike(DAY_FIRST_DATE_FORM), F.try_to_date(x, "dd-MM-yyyy"))


def format_day_first(c: Column | str) -> Column:
    """Format a date as ``dd-MM-yyyy``."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def time_of_day_seconds(c: Column | str) -> Column:
    """Seconds since midnight of an ``H:M:S`` time (one or two digits each), else null.

    One regular-expression check for the form, then a strict parse on the epoch day that
    rejects hours past 23 and minutes or seconds past 59.
    """
    x = _col(c)
    on_epoch_day = F.concat(F.lit("1970-01-01 "), x, F.lit(" +0000"))
    parsed = F.try_to_timestamp(on_epoch_day, F.lit("yyyy-MM-dd H:m:s Z"))
    return F.when(x.rlike(TIME_OF_DAY_FORM), F.unix_seconds(parsed).cast("int"))


def format_time_of_day(seconds: Column | str) -> Column:
    """Zero-padded ``HH:mm:ss`` of seconds since midnight."""
    s = _col(seconds)
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600).cast("int"),
                           F.floor((s % 3600) / 60).cast("int"), (s % 60).cast("int"))


def anchor_on_date(seconds: Column | str, service_date: str) -> Column:
    """Place a time of day (seconds since midnight) on a UTC calendar date."""
    base = F.lit(f"{service_date} 00:00:00Z").cast("timestamp")
    return F.timestamp_add("SECOND", _col(seconds), base)


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of a timestamp; fractions are dropped."""
    return F.unix_seconds(_col(c))


def time_interval_label(hour: Column | str) -> Column:
    """Six-hour part of the day of an hour 0 to 23: '00-06', '06-12', '12-18' or '18-24'."""
    from quarry.operators.relational import bucketize
    return bucketize(_col(hour), [6, 12, 18, 24], ["00-06", "06-12", "12-18", "18-24"], None)
