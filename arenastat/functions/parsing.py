"""Parsing of the text fields of a match record.

Match lengths are stored as text ("1834", "1829.9", "", "NaN") and end times as
``yyyy-MM-dd HH:mm:ss +hhmm`` in the server's own offset. All functions here are
built-in Spark expressions, so they stay inside whole-stage code generation and
behave the same in any session time zone and with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End times must read exactly like this: wall time, one space, a signed 4-digit offset.
END_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}$"
END_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"

# Beyond this many seconds before a match's end, a timestamp cannot hold its start.
_MAX_SECONDS = 9.2e12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def length_number(c: str | Column = "length") -> Column:
    """The length text as a double; NULL when null, empty or unparseable. NaN stays NaN."""
    return _col(c).try_cast("double")


def length_seconds(c: str | Column = "length") -> Column:
    """The length text as seconds; NULL when null, empty, unparseable or NaN."""
    v = length_number(c)
    return F.when(~F.isnan(v), v)


def round_half_up(v: Column) -> Column:
    """Round a double to the nearest whole number, ties towards +infinity, as a long."""
    return F.floor(v + F.lit(0.5))


def duration_minutes(length: str | Column) -> Column:
    """Seconds to the nearest minute, half minutes rounding up: floor(length/60 + 0.5).

    A value beyond the integer range gives NULL instead of failing the job.
    """
    return round_half_up(_col(length) / F.lit(60.0)).try_cast("int")


def match_fraction(t: str | Column, length: str | Column) -> Column:
    """``t / length`` rounded half up to three decimals; NULL when either is NULL or length is 0.

    The ratio is taken first and scaled second, so 1001/2000 gives 0.5.
    Fractions above 1 (a ward outliving the match) are kept.
    """
    ratio = F.try_divide(_col(t), _col(length))
    return F.floor(ratio * F.lit(1000.0) + F.lit(0.5)) / F.lit(1000.0)


def end_time_is_valid(c: str | Column = "end_time") -> Column:
    """True when the text reads ``yyyy-MM-dd HH:mm:ss +hhmm`` with a real date, time and offset."""
    s = _col(c)
    return F.coalesce(s.rlike(END_TIME_REGEX) & _parsed_utc(s).isNotNull(), F.lit(False))


def _parsed_utc(s: Column) -> Column:
    return F.try_to_timestamp(s, F.lit(END_TIME_FORMAT))


def end_utc(c: str | Column = "end_time") -> Column:
    """The end instant (wall time minus offset) as a TIMESTAMP; NULL for a bad end time."""
    s = _col(c)
    return F.when(s.rlike(END_TIME_REGEX), _parsed_utc(s))


def end_local(c: str | Column = "end_time") -> Column:
    """The wall time of the end, with the offset ignored, as TIMESTAMP_NTZ; NULL for a bad end time."""
    s = _col(c)

    def part(start: int, n: int) -> Column:
        return F.substring(s, start, n).cast("int")

    wall = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(end_time_is_valid(s), wall)


def utc_offset_minutes(c: str | Column = "end_time") -> Column:
    """The written offset in minutes east of UTC (``-0700`` gives -420); NULL for a bad end time."""
    s = _col(c)
    sign = F.when(F.substring(s, 21, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(s, 22, 2).cast("int") * 60 + F.substring(s, 24, 2).cast("int")
    return F.when(end_time_is_valid(s), sign * minutes)


def start_local(end_time: str | Column = "end_time", length: str | Column = "length") -> Column:
    """Local start: end wall time minus the length truncated to whole milliseconds.

    ``length`` is a numeric column in seconds. NULL when the end time is bad or
    the length missing.
    """
    secs = _col(length)
    millis = F.when(F.abs(secs) < F.lit(_MAX_SECONDS), (secs * F.lit(1000.0)).cast("long"))
    return F.timestamp_add("MILLISECOND", -millis, end_local(end_time))


def hour_of_week(ts: str | Column) -> Column:
    """24 * weekday + hour of a local timestamp, Monday 00:00 being 0 and Sunday 23:00 167."""
    t = _col(ts)
    return F.weekday(t) * 24 + F.hour(t)


def parse_series_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text (as written in exported series) back to a DATE."""
    return F.to_date(_col(c), "yyyy-MM-dd")
