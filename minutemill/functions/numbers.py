"""Numeric string parsing and aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    ltrim,
    rpad,
    split,
    sqrt,
    substring_index,
    translate,
    when,
    zeroifnull,
)

_DECIMAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"
JSON_NUMBER = _DECIMAL + r"(?:[eE][+-]?[0-9]++)?"


def parse_double(text: Column) -> Column:
    """Parse a JSON number as a double; null if invalid."""
    return when(text.rlike(rf"\A{JSON_NUMBER}\z"), text.try_cast("double"))


def parse_truncated_long(text: Column) -> Column:
    """Parse a JSON number as a long, truncating toward zero; null if invalid or on overflow."""
    integer_part = substring_index(text, ".", 1).try_cast("long")
    return when(text.rlike(rf"\A{_DECIMAL}\z"), integer_part).otherwise(
        parse_scaled_long(text, 0)
    )


def parse_scaled_long(text: Column, power: int) -> Column:
    """Like :func:`parse_truncated_long`, but first shift the decimal point ``power`` places right."""
    parts = split(text, "[eE]")
    mantissa = parts[0]
    exponent = zeroifnull(get(parts, 1).try_cast("double")) + power
    digits = ltrim(translate(mantissa, "-.", ""), lit("0"))
    fraction_length = zeroifnull(length(get(split(mantissa, r"\."), 1)))
    # Cap the length at 20 digits, which already overflows a long.
    integer_length = least(
        greatest(length(digits) - fraction_length + exponent, lit(0)), lit(20)
    )
    sign = when(text.startswith("-"), "-0").otherwise("0")
    integer_part = concat(sign, rpad(digits, integer_length.cast("int"), "0"))
    return when(text.rlike(rf"\A{JSON_NUMBER}\z"), integer_part.try_cast("long"))


def parse_exact_long(text: Column) -> Column:
    """Parse an integral value such as ``12``, ``12.0`` or ``1.2e1`` as a long; otherwise null."""
    has_fraction = text.rlike(r"\.0*+[1-9][0-9]*+\z") | (parse_double(text) % 1 != 0)
    return when(~has_fraction, parse_truncated_long(text))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(when(condition, col(value) if isinstance(value, str) else value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def root_mean_square(error: Column) -> Column:
    """Compute the root mean square of ``error`` across rows."""
    return sqrt(avg(error**2))
