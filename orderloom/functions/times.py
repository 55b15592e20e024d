"""Arithmetic on UTC timestamps stored as `timestamp_ntz`, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def instant(moment: datetime) -> Column:
    """Return a UTC timestamp literal. Using `lit` directly would apply the local time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return F.expr("INTERVAL '1' HOUR") * hours


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of hours from `start` to `end`, without rounding."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key component that orders `timestamp` from latest to earliest."""
    return instant(EPOCH) - timestamp


def time_bucket_index(timestamp: Column, bucket_hours: int) -> Column:
    """Return the index of the `bucket_hours`-wide bucket of `timestamp`, counted from the epoch."""
    epoch_seconds = F.floor(seconds_between(instant(EPOCH), timestamp)).cast("long")
    return F.floor(epoch_seconds / (bucket_hours * SECONDS_PER_HOUR))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return instant(EPOCH) + hours_interval(time_bucket_index(timestamp, 1))


def in_time_range(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Check whether `timestamp` is in the half-open interval [`start`, `end`)."""
    return (timestamp >= instant(start)) & (timestamp < instant(end))
