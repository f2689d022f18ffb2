"""Date and time expressions that are independent of the session and system time zones.

An *epoch* is a Unix timestamp in seconds. A *wall time* is a local wall-clock time, stored as
``timestamp_ntz``. *Wall seconds* are the seconds from 1970 to a wall time, ignoring UTC offset
changes such as DST.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    minute,
    regexp_extract,
    regexp_replace,
    replace,
    second,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    trim,
    unix_date,
    unix_seconds,
    when,
)

from kitwatch.functions.text import full_match

HOUR = 3600
DAY = 24 * HOUR

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE = "([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"
_TIME_OF_DAY = "[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"


def wall_time_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def try_parse_date(date_str: Column) -> Column:
    """Parse a string known to match ``yyyy-MM-dd``; return null for invalid dates or year 0000."""
    return replace(date_str, lit("0000-"), lit("none")).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null otherwise."""
    return try_parse_date(regexp_extract(text, rf"\A{ISO_DATE}\z", 0))


def parse_manual_timestamp(text: Column) -> Column:
    """Parse a manually entered wall time: ``yyyy-MM-dd`` or ``d-M-yyyy``, optional ``H:mm[:ss]``.

    Input that starts with the year is always year-month-day; anything else is parsed day first.
    """
    text = trim(text)
    is_valid_format = full_match(
        text, f"(?:{ISO_DATE}|{_DAY_FIRST_DATE})(?: {_TIME_OF_DAY})?"
    )
    year_first = regexp_replace(text, rf"\A{_DAY_FIRST_DATE}", "$3-$2-$1")
    return when(
        is_valid_format & ~year_first.startswith("0000"),
        year_first.try_cast("timestamp_ntz"),
    )


def to_wall_seconds(wall_time: Column) -> Column:
    """Convert a wall time to wall seconds, truncating fractional seconds."""
    days = unix_date(wall_time.cast("date")).cast("bigint")
    return (
        days * DAY + hour(wall_time) * HOUR + minute(wall_time) * 60 + second(wall_time)
    )


def seconds_since_midnight(day: Column, wall_time: Column) -> Column:
    """Return the whole seconds from the start of ``day`` to ``wall_time``, ignoring DST changes."""
    return to_wall_seconds(wall_time) - unix_date(day).cast("bigint") * DAY


def from_wall_seconds(seconds: Column) -> Column:
    return wall_time_literal(datetime(1970, 1, 1)) + seconds.cast("interval second")


def _local_seconds(epoch: Column, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch), zone))


def local_time(epoch: Column, zone: str) -> Column:
    return from_wall_seconds(_local_seconds(epoch, zone))


def local_date(epoch: Column, zone: str) -> Column:
    return date_from_unix_date(floor(_local_seconds(epoch, zone) / DAY).cast("int"))


def wall_hour(epoch: Column, zone: str) -> Column:
    """Return wall-clock hours since 1970. The hour repeated when DST ends maps to one value."""
    return floor(_local_seconds(epoch, zone) / HOUR).cast("int")


def utc_offset(epoch: Column, zone: str) -> Column:
    """Return the zone's UTC offset in seconds at the given epoch."""
    return _local_seconds(epoch, zone) - epoch


def constant_utc_offset(start_epoch: Column, end_epoch: Column, zone: str) -> Column:
    """Return the UTC offset in seconds between two epochs; null if it may change in that range."""
    start_offset, end_offset = (
        utc_offset(epoch, zone) for epoch in (start_epoch, end_epoch)
    )
    return when(
        (start_offset == end_offset) & (end_epoch - start_epoch <= 2 * DAY),
        start_offset,
    )


def midnight_epoch(day: Column, zone: str) -> Column:
    """Return the epoch at which a local date starts."""
    naive_midnight = timestamp_seconds(unix_date(day).cast("bigint") * DAY)
    return unix_seconds(to_utc_timestamp(naive_midnight, zone))


def is_in_date_range(epoch: Column, zone: str) -> Column:
    """Check whether an epoch's local date fits ``yyyy-MM-dd``, i.e. is in the years 1 to 9999."""
    lower_bound, upper_bound = (
        midnight_epoch(expr(f"make_date({y}, 1, 1)"), zone) for y in (1, 10000)
    )
    return (epoch >= lower_bound) & (epoch < upper_bound)


def last_date_before(end: Column) -> Column:
    """Return the last date that starts strictly before the wall time ``end``."""
    return (end - expr("INTERVAL 1 MICROSECOND")).cast("date")


def first_run_after(wall_time: Column, daily_run_time: time) -> Column:
    """Return the date of the first daily run that starts strictly after ``wall_time``."""
    return date_add(
        (wall_time - expr(f"INTERVAL '{daily_run_time}' HOUR TO SECOND")).cast("date"),
        1,
    )


def ascending_range(first: Column, last: Column) -> Column:
    """Return an inclusive range of dates or numbers; null where ``sequence`` would descend."""
    return when(first <= last, sequence(first, last))


def format_date_list(dates: Column) -> Column:
    """Format an array of dates as a comma-separated ISO string, empty if there are none."""
    return concat_ws(",", dates.cast("array<string>"))
