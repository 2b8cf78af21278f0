"""Date and time arithmetic in UTC.

Spark's ``date_trunc``, ``to_date`` and ``hour`` depend on the session time zone. These helpers use
epoch seconds instead, so results are the same in every session.
"""

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_SEC = 60
HOUR_SEC = 3600
DAY_SEC = 86400

POLL_INTERVAL_SEC = 5 * MINUTE_SEC
FEED_TIME_ZONE = "US/Central"

# Above this many time ranges, query planning costs more than predicate pushdown saves.
_MAX_PUSHDOWN_RANGES = 32


def time_bucket_index(timestamp: Column | str, bucket_sec: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_sec)


def time_bucket_start(timestamp: Column | str, bucket_sec: int) -> Column:
    """Return the start of the bucket containing ``timestamp``."""
    return F.timestamp_seconds(time_bucket_index(timestamp, bucket_sec) * bucket_sec)


def hour_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return time_bucket_start(timestamp, HOUR_SEC)


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY_SEC).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of day, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR_SEC), F.lit(24)).cast("int")


def weekday_of(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day_of(timestamp)) + 1


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal. Unlike ``lit``, this supports year 1, which a reset clock may report."""
    return F.expr(f"DATE '{day.isoformat()}'")


def shift_days(days: Iterable[date], offset_days: int) -> set[date]:
    """Shift each date by ``offset_days``, clamping to the supported date range."""
    return {
        date.fromordinal(
            min(max(day.toordinal() + offset_days, 1), date.max.toordinal())
        )
        for day in days
    }


def days_of_hours(epoch_hours: Iterable[int | None]) -> set[date | None]:
    """Convert hours since the epoch to a set of dates, preserving None."""
    return {
        None if hour is None else date(1970, 1, 1) + timedelta(days=hour // 24)
        for hour in epoch_hours
    }


def in_hours(timestamp_col: str, epoch_hours: Collection[int | None]) -> Column:
    """Build a predicate matching timestamps in ``epoch_hours``, where None matches null timestamps.

    The predicate is never null. It is expressed as timestamp ranges so that scans can skip files.
    """
    hours = set(epoch_hours) - {None}
    timestamp = F.col(timestamp_col)
    starts, ends = sorted(hours - {hour + 1 for hour in hours}), sorted(
        {hour + 1 for hour in hours} - hours
    )
    predicate = timestamp.isNotNull()
    if len(starts) > _MAX_PUSHDOWN_RANGES:
        starts, ends, predicate = (
            starts[:1],
            ends[-1:],
            predicate & time_bucket_index(timestamp_col, HOUR_SEC).isin(hours),
        )
    bounds = (
        (F.timestamp_seconds(F.lit(hour * HOUR_SEC)) for hour in hour_range)
        for hour_range in zip(starts, ends)
    )
    predicate &= reduce(
        or_,
        ((timestamp >= start) & (timestamp < end) for start, end in bounds),
        F.lit(False),
    )
    return predicate | timestamp.isNull() if None in epoch_hours else predicate


def wall_time_to_instant(
    wall_time: Column | str, time_zone: str = FEED_TIME_ZONE
) -> Column:
    """Convert a wall-clock time in ``time_zone`` to a UTC instant.

    Times in the spring DST gap shift forward one hour; ambiguous autumn times use the earlier instant.
    """
    return F.to_utc_timestamp(wall_time, time_zone)
