"""Capture-time parsing and UTC formatting as built-in column expressions.

Devices report local time with a numeric offset, for example
``2026-03-03T07:50:27.123-0700``.  Everything downstream works on whole
epoch seconds, so the session time zone never changes a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted capture-time form: date, 'T', time, a dot, exactly three
# fraction digits and a +HHMM / -HHMM offset.
CAPTURE_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}$"
CAPTURE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxx"

# Stored trip end times: UTC with a literal Z.
UTC_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

SECONDS_PER_DAY = 86400


def is_valid_capture_time(text: Column) -> Column:
    """True when the text has the capture-time form and names a real instant."""
    return F.coalesce(text.rlike(CAPTURE_TIME_REGEX) & capture_instant(text).isNotNull(), F.lit(False))


def capture_instant(text: Column) -> Column:
    """The instant of a capture-time text, or null when it is not of the valid form."""
    parsed = F.try_to_timestamp(text, F.lit(CAPTURE_TIME_FORMAT))
    return F.when(text.rlike(CAPTURE_TIME_REGEX), parsed)


def epoch_seconds(text: Column) -> Column:
    """Whole UTC epoch seconds of a capture-time text; the fraction is truncated."""
    return F.unix_seconds(capture_instant(text))


def utc_text(epoch_s: Column) -> Column:
    """Render epoch seconds as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC.

    Pure integer arithmetic, so the session time zone cannot shift it.
    """
    days = F.floor(epoch_s / SECONDS_PER_DAY)
    secs = epoch_s - days * SECONDS_PER_DAY
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")).cast("string")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        date, F.lit("T"),
        two(F.floor(secs / 3600)), F.lit(":"),
        two(F.floor(secs / 60) % 60), F.lit(":"),
        two(secs % 60), F.lit("Z"),
    )


def utc_day(epoch_s: Column) -> Column:
    """UTC calendar day of epoch seconds as ``yyyy-MM-dd``."""
    days = F.floor(epoch_s / SECONDS_PER_DAY)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")).cast("string")


def folder_start_seconds(day: Column, hr: Column) -> Column:
    """Epoch seconds of an hourly landing folder ``day`` + ``hr``:00:00 UTC."""
    return F.unix_date(F.try_to_date(day, "yyyy-MM-dd")).cast("long") * SECONDS_PER_DAY + hr.cast("long") * 3600


def is_valid_utc_text(text: Column) -> Column:
    """True when a stored end time is ``yyyy-MM-ddTHH:mm:ssZ`` naming a real instant."""
    parsed = F.try_to_timestamp(text, F.lit(UTC_TEXT_FORMAT))
    return F.coalesce(text.rlike(UTC_TEXT_REGEX) & parsed.isNotNull(), F.lit(False))
