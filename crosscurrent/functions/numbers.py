"""Column functions for parsing, rounding and formatting numbers. None raise on invalid input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_VELTKAMP_SPLITTER = float(2**27 + 1)
_MAX_EXACT_INTEGER = float(2**53)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating the input once.
    return nanvl(value % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal numbers.
    """
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [low, high]. Unlike ``least``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_exact(value: Column, places: int) -> Column:
    """Round a double half to even using its exact binary value, like Python's ``round``.

    Spark's ``round`` and ``bround`` use the decimal string instead, rounding 2.675 to 2.68 even
    though the double is below the midpoint. That can push values across scoring thresholds. Scaling
    is only ambiguous when the product lands on a tie, in which case its rounding error
    (Dekker, 1971) determines the rounding direction. The result is never negative zero.

    ``value`` is referenced many times, so it should be a plain column or a very short expression.
    """
    scale = 10.0**places
    scaled = value * scale
    nearest = rint(scaled)
    split = value * _VELTKAMP_SPLITTER
    high_part = split - (split - value)
    error = (high_part * scale - scaled) + (value - high_part) * scale
    return (
        when(F.abs(scaled) >= _MAX_EXACT_INTEGER, value)
        .when(
            F.abs(scaled - nearest) == 0.5, rint(scaled + signum(error) * 0.5) / scale
        )
        .otherwise(nearest / scale)
    ) + 0.0


def round_quickly(value: Column, places: int) -> Column:
    """Round a double by simple scaling. Use when exact tie-breaking is not required."""
    scale = 10.0**places
    return rint(value * scale) / scale + 0.0


def to_decimal(value: Column, precision: int, places: int) -> Column:
    """Round a double with ``round_exact`` and cast it to decimal, returning null on overflow."""
    return round_exact(value, places).try_cast(f"decimal({precision}, {places})")


def percent_change(previous: Column, current: Column) -> Column:
    """Return the unrounded percent change, or null if an input is null or ``previous`` is zero."""
    return finite_or_null(try_divide(current - previous, previous) * 100)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100, total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or null."""
    return when(denominator != 0, numerator / denominator).otherwise(0.0)


def to_indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def format_fixed(value: Column, places: int) -> Column:
    """Format a double with exactly ``places`` decimals. Negatives keep their sign, even as -0.00."""
    digits = _format_number(F.abs(round_exact(value, places)), f"0.{'0' * places}")
    return concat(when(value < 0, "-").otherwise(""), digits)


def format_round_trip(value: Column) -> Column:
    """Format a double so it round-trips exactly, avoiding scientific notation where practical."""
    is_small = F.abs(value).between(1e-9, 1e-3)
    return when(is_small, _format_number(value, f"0.0{'#' * 29}")).otherwise(
        value.cast("string")
    )


def _format_number(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))
