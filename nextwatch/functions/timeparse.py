"""Strict parsing of log timestamps into UTC times without zone.

A log time looks like ``2024-03-05T12:00:01.123456+0900``: a local date and
time with exactly six fraction digits and a ``+HHMM``/``-HHMM`` offset.  The
result is the instant in UTC as ``timestamp_ntz``, independent of the session
time zone.  Anything else (other layouts or offset separators, impossible dates
such as February 30) gives null instead of an error, so ANSI mode is safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)\.(\d{6})([+-])(\d{2})"


def parse_log_time(token: Column | str, offset_separator: str = "") -> Column:
    """UTC ``timestamp_ntz`` of a strict log time token, or null when it is not one.

    ``offset_separator`` (one character or none) stands between hours and minutes of the offset.
    One regular expression checks the layout; the fields then sit at fixed
    positions, so they are cut out with ``substring`` instead of more matching.
    """
    token = F.col(token) if isinstance(token, str) else token
    ok = token.rlike(f"{LOG_TIME_PATTERN}{offset_separator}(\\d{{2}})\\z")

    def field(pos: int, size: int) -> Column:
        return F.substring(token, pos, size).try_cast("int")

    seconds = F.substring(token, 18, 9).try_cast("decimal(16,6)")
    local = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds)
    offset_h, offset_m = field(28, 2), field(30 + len(offset_separator), 2)
    sign = F.when(F.substring(token, 27, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (offset_h * 60 + offset_m)
    valid_offset = (offset_h <= 18) & (offset_m <= 59)
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(ok & valid_offset, utc)


def truncated(ts: Column | str, unit: str) -> Column:
    """A ``timestamp_ntz`` cut to the start of its ``hour`` or ``month``, whatever the session time zone.

    ``date_trunc`` would pass through the session's zone, where some local times do not exist.
    """
    text = F.col(ts).cast("string") if isinstance(ts, str) else ts.cast("string")
    kept, rest = {"hour": (13, ":00:00"), "month": (7, "-01 00:00:00")}[unit]
    return F.concat(F.substring(text, 1, kept), F.lit(rest)).cast("timestamp_ntz")
