"""Date and timestamp truncation in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nthwise.functions.numbers import integer_divide

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_period_start(timestamp, _MICROS_PER_HOUR))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = integer_divide(
        _period_start(timestamp, _MICROS_PER_DAY), _MICROS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def _period_start(timestamp: Column, period_micros: int) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(period_micros))
