"""Numeric parsing, conversion to double, and exact integer arithmetic on ranks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

# Quantifiers are possessive, so a long run of digits or whitespace is matched in linear time.
_PADDING = r"[\x00-\x20]*+"
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:NaN|Infinity|(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"

# Within this range the JVM formats a float with the fewest digits; outside it, Java 17 can emit extra digits.
_SHORTEST_FLOAT_REPR_RANGE = (2.0**-26, 2.0**24)


def normalize_negative_zero(value: Column) -> Column:
    """Replace -0.0 with 0.0."""
    return value + 0.0


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def parse_double(text: Column) -> Column:
    """Parse a string to the nearest double, returning null if it is not a valid number.

    A valid number is an optional sign followed by ``NaN``, ``Infinity`` or an ASCII decimal with an
    optional exponent. Surrounding spaces and control characters are ignored. This is stricter than
    Spark's cast, which also accepts ``inf``, ``1d`` and hexadecimal floats.
    """
    return _trim_if_matches(text, _NUMBER).try_cast("double")


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null if invalid."""
    return _trim_if_matches(text, _INTEGER).try_cast("int")


def is_rankable(data_type: DataType) -> bool:
    """Return whether :func:`as_double` supports this data type."""
    return isinstance(data_type, (NumericType, StringType))


def as_double(column: Column, data_type: DataType) -> Column:
    """Convert a number or string to the double nearest its decimal representation. Unparseable strings become null."""
    if isinstance(data_type, StringType):
        return parse_double(column)
    if isinstance(data_type, FloatType):
        return _shortest_float_text(column).cast("double")
    return column if isinstance(data_type, DoubleType) else column.cast("double")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact above 2^53."""
    return F.call_function("div", dividend, F.lit(divisor))


def mul_div_floor(total: Column, numerator: Column | int, denominator: int) -> Column:
    """Compute ``floor(total * numerator / denominator)`` without overflow for any 64-bit total."""
    scaled_remainder = total % denominator * numerator
    return integer_divide(total, denominator) * numerator + integer_divide(
        scaled_remainder, denominator
    )


def mul_div_ceil(total: Column, numerator: Column | int, denominator: int) -> Column:
    """Compute ``ceil(total * numerator / denominator)`` without overflow for any 64-bit total."""
    return total - mul_div_floor(total, denominator - numerator, denominator)


def tile_for_position(position: Column, total: Column, num_tiles: int) -> Column:
    """Return the quantile bucket of a 1-based position: ``ceil(num_tiles * position / total)``."""
    return (integer_divide(position * num_tiles - 1, total) + 1).cast("int")


def fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that order ratios of counts exactly: the integer part followed by 36 decimal places."""
    sort_keys = [integer_divide(numerator, denominator)]
    remainder = numerator % denominator
    for _ in range(2):
        scaled_remainder = remainder.cast("decimal(19,0)") * 10**18
        sort_keys.append(integer_divide(scaled_remainder, denominator))
        remainder = scaled_remainder % denominator
    return sort_keys


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp the value to ``[low, high]``. Null bounds are ignored."""
    return F.least(F.greatest(value, low), high)


def weighted_mean(value: Column, count: Column) -> Column:
    """Aggregate a count-weighted mean, scaled to avoid overflow and clamped so rounding stays in the input range."""
    scale = 2.0**64
    mean = F.try_divide(F.sum(value / scale * count), F.sum(count)) * scale
    return clamp(mean, F.min(value), F.max(value))


def fixed_point_sort_key(value: Column) -> Column:
    """Round to nine decimal places and scale to an integer, giving a sort key free of floating-point noise."""
    return F.rint(value * 1e9).cast("long")


def _trim_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches ``pattern``, otherwise null. This avoids expensive cast failures."""
    return F.get(
        F.regexp_extract_all(text, F.lit(rf"\A{_PADDING}({pattern}){_PADDING}\z"), 1), 0
    )


def _shortest_float_text(column: Column) -> Column:
    exact = column.cast("double")
    candidates = [F.format_string(f"%.{precision}e", exact) for precision in range(8)]
    # Float spacing doubles at a power of two, so its shortest representation may lie further above the exact value.
    candidates.append(F.format_string("%.7e", exact * (1 + 2.0**-25)))
    candidates.append(F.format_string("%.8e", exact))
    shortest_repr = F.coalesce(
        *[F.when(text.try_cast("float") == column, text) for text in candidates]
    )
    may_have_extra_digits = (
        is_finite(exact)
        & (exact != 0)
        & ~F.abs(exact).between(*_SHORTEST_FLOAT_REPR_RANGE)
    )
    return F.when(may_have_extra_digits, shortest_repr).otherwise(column.cast("string"))
