"""Date and time arithmetic on UTC `timestamp_ntz` values.

`date_trunc`, `unix_timestamp` and `timestampdiff` use the session time zone and shift timestamps around
daylight-saving transitions. These expressions are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval, trunc, unix_micros

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def span(**timedelta_kwargs: float) -> Column:
    """Return an interval literal from `timedelta` keyword arguments, e.g. `span(days=7)`."""
    return lit(timedelta(**timedelta_kwargs))


def day_of(timestamp: Column) -> Column:
    return timestamp.cast("date")


def hour_start(timestamp: Column) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def time_bucket_index(timestamp: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket of width `seconds` that contains `timestamp`."""
    return floor(seconds_between(timestamp_literal(EPOCH), timestamp) / seconds)


def as_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to a UTC `timestamp_ntz`."""
    return timestamp_literal(EPOCH) + span(microseconds=1) * unix_micros(timestamp)
