"""Parsing of time stamps written by cameras and export files.

Cameras and exports write `yyyy-MM-dd HH:mm:ss`, but hours (and sometimes
other parts) may lose their leading zero. We accept one or two digits per
part, reject anything else, and read all times as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digits per date and time part, four for the year.
FLEX_TS_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
FLEX_TIME_PATTERN = r"^\d{1,2}:\d{1,2}:\d{1,2}$"
FIXED_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
WIRE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flexible_ts(text: Column | str) -> Column:
    """'yyyy-M-d H:m:s' with one or two digits per part; NULL if it does not parse."""
    t = _col(text)
    return F.when(t.rlike(FLEX_TS_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-M-d H:m:s")))


def parse_fixed_ts(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' exactly; NULL if it does not parse."""
    t = _col(text)
    return F.when(t.rlike(FIXED_TS_PATTERN), F.try_to_timestamp(t, F.lit(WIRE_TS_FORMAT)))


def combine_day_time(day: Column | str, time_text: Column | str) -> Column:
    """A date plus an 'H:m:s' time of day (one or two digits per part) as a UTC timestamp.

    No midnight rollover is guessed: the time always belongs to `day`.
    """
    t = _col(time_text)
    full = F.concat_ws(" ", F.date_format(_col(day), "yyyy-MM-dd"), t)
    return F.when(
        _col(day).isNotNull() & t.rlike(FLEX_TIME_PATTERN),
        F.try_to_timestamp(full, F.lit("yyyy-MM-dd H:m:s")),
    )


def format_wire_ts(ts: Column | str) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss' (session time zone is UTC)."""
    return F.date_format(_col(ts), WIRE_TS_FORMAT)
