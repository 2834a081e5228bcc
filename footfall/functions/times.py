"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time zone, which shifts
any that fall in a daylight-saving gap. The functions in this module are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _epoch() -> Column:
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), SECOND // MICROSECOND)


def epoch_micros(ts: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(_epoch(), ts)


def slot(ts: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of length ``width`` that contains ``ts``, counted from the Unix epoch."""
    return floor_div(epoch_micros(ts), width // MICROSECOND)


def slot_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return F.timestamp_add(
        "MICROSECOND", bucket_index * (width // MICROSECOND), _epoch()
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def from_utc_ntz(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``, as required for watermarks."""
    return F.timestamp_micros(epoch_micros(ts))


def day_of(ts: Column) -> Column:
    """Return the UTC date."""
    return ts.cast("date")


def start_of_month(ts: Column) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(day_of(ts), "month")


def start_of_day(day: date) -> Column:
    """Return midnight UTC at the start of ``day``."""
    return F.lit(day).cast("timestamp_ntz")
