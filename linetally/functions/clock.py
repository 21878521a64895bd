"""Event-time expressions for access-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import as_column

# English month abbreviations of the common log format, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# The first bracketed [dd/Mon/yyyy:HH:MM:SS +0000] of a line.
CLF_TIME = r"\[([0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000)\]"
CLF_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Characters of such a time with its brackets.
CLF_TIME_LENGTH = len("[01/Nov/2026:00:00:00 +0000]")


def clf_event_time(col: str | Column) -> Column:
    """Instant of the first common-log-format time of a line.

    NULL when the line has none, or when it does not name a real date and time
    (31/Nov, hour 24 and the like).  The +0000 offset is parsed with the time,
    so the instant does not depend on the session time zone.
    """
    return F.try_to_timestamp(F.regexp_extract(as_column(col), CLF_TIME, 1), F.lit(CLF_FORMAT))


def hour_start(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    seconds = F.unix_seconds(as_column(ts))
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * 3600)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    micros = F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
