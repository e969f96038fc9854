"""Numeric parsing, clipping and rounding that never fails on malformed input."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    get,
    length,
    lit,
    ltrim,
    nanvl,
    regexp_extract,
    regexp_extract_all,
    rpad,
    transform,
    when,
)

from roadlake.functions.text import strip

# Capture groups: sign, integer part, fractional part, exponent.
_NUMBER_PATTERN = r"\A([+-]?)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_MAX_LONG_DIGITS = 19


def is_number(text: Column) -> Column:
    """Check whether a string is a numeric literal such as ``+7``, ``12.``, ``.5`` or ``3e2``.

    Stricter than a cast, which also accepts ``nan``, ``inf`` and ``12d``.
    """
    return strip(text).rlike(_NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    """Check whether a string is an optionally signed integer literal that fits in a long."""
    return (
        strip(text).rlike(_INTEGER_PATTERN) & strip(text).try_cast("long").isNotNull()
    )


def to_number(text: Column) -> Column:
    """Parse a string as a double; null if it is not numeric."""
    return when(is_number(text), strip(text).try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a string as a long, truncating any fraction; null if invalid or out of range."""
    number = strip(text)
    truncated = transform(
        regexp_extract_all(number, lit(_NUMBER_PATTERN), 0), _truncate_to_integer_text
    )
    return (
        when(number.rlike(_INTEGER_PATTERN), number)
        .otherwise(get(truncated, 0))
        .try_cast("long")
    )


def _truncate_to_integer_text(number: Column) -> Column:
    """Apply the exponent and truncate as a string, since a double loses precision on long ids."""
    sign, int_part, frac_part, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, i) for i in range(1, 5)
    )
    digits = ltrim(concat(int_part, frac_part), lit("0"))
    shift = when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    width = length(digits) - length(frac_part) + shift
    shifted = concat(sign, rpad(digits, width.try_cast("int"), "0"))
    return when((digits == "") | (width <= 0), "0").when(
        width <= _MAX_LONG_DIGITS, shifted
    )


def nan_as_null(number: Column) -> Column:
    """Replace NaN with null. Spark would otherwise order NaN above every number."""
    return nanvl(number, lit(None))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def clip(number: Column, low: float | None, high: float | None) -> Column:
    """Clamp to inclusive bounds, preserving nulls. A bound of None means unbounded."""
    capped = number if high is None else when(number > high, high).otherwise(number)
    return capped if low is None else when(number < low, low).otherwise(capped)


def null_as_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def round_measure(number: Column, digits: int = 2) -> Column:
    """Round half away from zero for reporting.

    Floating-point error is rounded off first. Otherwise a mean that falls exactly on a tie would
    round up or down depending on summation order.
    """
    scale = 10**digits
    return F.round(F.round(number * scale, 7)) / scale


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one JVM call instead of one per element."""
    return expr(f"array({', '.join(f'{float(number)!r}D' for number in values)})")
