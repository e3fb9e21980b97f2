"""Integer and UTC time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds, the unit of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full bigint range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def periods_since_epoch(timestamp: Column, period_micros: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor_div(unix_micros(timestamp), period_micros)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(
        periods_since_epoch(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
