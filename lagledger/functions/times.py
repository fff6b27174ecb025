"""Timestamp and duration helpers.

Log timestamps are wall-clock times without a time zone. Several Spark functions (``date_trunc``,
``date_format``, ``timestamp_diff``) first convert such values to the session time zone, which shifts timestamps
that fall in a daylight-saving gap. Nothing in this module depends on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_format,
    date_sub,
    expr,
    lit,
    substring,
    substring_index,
    unix_micros,
)

from lagledger.functions.numbers import (
    floor_to_multiple,
    divide_truncated,
    divide_rounded,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def interval_micros(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    return divide_truncated(interval, expr(_ONE_MICROSECOND))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return interval_micros(end - start)


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), time)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. This is the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_ONE_MICROSECOND) * micros


def to_local_time(instant: Column, zone: str) -> Column:
    """Convert a timezone-aware timestamp to wall-clock time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), from_micros(unix_micros(instant)))


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return from_micros(floor_to_multiple(to_micros(time), HOUR))


def day_start(day: Column | date) -> Column:
    """Return 00:00:00 on the given day."""
    return lit(day).cast("timestamp_ntz")


def day_cutoff(day: Column | date) -> Column:
    """Return exactly 23:59:59 on the given day, the inclusive upper bound of that day's reports."""
    return day_start(day) + expr("INTERVAL '23:59:59' HOUR TO SECOND")


def report_bounds(as_of: Column | date) -> tuple[Column, Column]:
    """Return the inclusive bounds of the reporting window, which is the day before ``as_of``."""
    report_date = date_sub(lit(as_of), 1)
    return day_start(report_date), day_cutoff(report_date)


def is_before_cutoff(time: Column) -> Column:
    """Return whether a timestamp is within its day's reporting window.

    Fractional seconds after 23:59:59 are excluded from every report.
    """
    return time <= day_cutoff(time.cast("date"))


def millis_to_seconds(millis: Column) -> Column:
    """Convert milliseconds to seconds, rounding to the nearest integer."""
    return divide_rounded(millis, 1_000)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to seconds, truncating toward zero."""
    return divide_truncated(micros, SECOND)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return micros_to_seconds(micros_between(start, end))


def elapsed_millis(start: Column, end: Column) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return divide_truncated(micros_between(start, end), MILLISECOND)


def display_time(time: Column) -> Column:
    """A time, date or ISO text printed like ``05 Sep 2024 15:04:05``, with the fraction cut; else null."""
    timestamp = time.try_cast("timestamp_ntz")
    time_of_day = substring(substring_index(timestamp.cast("string"), " ", -1), 1, 8)
    return concat(date_format(timestamp.cast("date"), "dd MMM yyyy "), time_of_day)
