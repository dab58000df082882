"""Numeric column expressions that handle edge-case metric values without losing precision or raising errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when

# Matches a sample value: a decimal number, NaN, +Inf or -Inf.
SAMPLE_VALUE_PATTERN = (
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|[+-]Inf"
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN returns false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_infinite(value: Column) -> Column:
    """Check whether a value is positive or negative infinity. NaN returns false."""
    return F.abs(value) == math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so they never satisfy a comparison."""
    return when(is_finite(value), value)


def parse_sample_value(text: Column) -> Column:
    """Parse a sample value as a double, returning null if it is invalid."""
    return when(text.rlike(rf"\A(?:{SAMPLE_VALUE_PATTERN})\z"), text.try_cast("double"))


def format_sample_value(value: Column) -> Column:
    """Format a value as a string that round-trips exactly through ``parse_sample_value``."""
    return (
        when(value == math.inf, "+Inf")
        .when(value == -math.inf, "-Inf")
        .otherwise(value.cast("string"))
    )
