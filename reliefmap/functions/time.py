"""UTC time helpers computed from epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute(ts: Column) -> Column:
    """Timestamp truncated to its UTC minute."""
    minute = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE)
    return F.timestamp_micros(minute.cast("bigint"))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microseconds kept."""
    return (micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))).cast("double")
