"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Regexes for the parts of an ISO 8601 timestamp. ``parse_instant`` checks that the date is valid.
DATE_TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
OFFSET_HOURS_PATTERN = r"[+-](?:[01][0-9]|2[0-3])"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> Column:
    """Return the start of ``day`` in UTC as a constant, which allows predicate pushdown."""
    return F.timestamp_micros(
        F.lit(to_micros(datetime.combine(day, time(), UTC) - _EPOCH))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket containing ``ts``, counted from the epoch."""
    ts_micros = F.unix_micros(ts)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", ts_micros - F.pmod(ts_micros, width_micros), width_micros
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(ts), "month")


def month_label(day: Column) -> Column:
    """Format a date as year and month, e.g. ``2025-03``."""
    return F.substring_index(day.cast("string"), "-", 2)


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. ``pattern`` must not contain commas or double quotes."""
    # date_format always uses the session time zone, whereas to_csv accepts an explicit one.
    return F.to_csv(F.struct(ts), {"timeZone": "UTC", "timestampFormat": pattern})


def parse_instant(local_time: Column, offset: Column) -> Column:
    """Parse an ISO local time at a UTC offset such as ``-0330``, returning null if invalid."""
    offset_hhmm = offset.try_cast("bigint")
    offset_minutes = (
        F.call_function("div", offset_hhmm, F.lit(100)) * 60 + offset_hhmm % 100
    )
    as_utc = F.concat(local_time, F.lit("Z")).try_cast("timestamp")
    return F.timestamp_micros(
        F.unix_micros(as_utc) - offset_minutes * to_micros(60 * SECOND)
    )
