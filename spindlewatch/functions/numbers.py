"""Numeric expressions that give the same results with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spindlewatch.schemas import DOUBLE

MEASUREMENT_PLACES = 2
PROBABILITY_PLACES = 4

_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even, and scale back, all in binary floating point.

    Spark's `round` uses a number's decimal representation and turns 1.005 into 1.01. Models are
    trained on NumPy-style rounding, which gives 1.0, and a split threshold can lie between the two.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def truncate_to_integer(value: Column, integer_type: DataType) -> Column:
    """Truncate a double toward zero. Return null if it is missing or overflows the type."""
    return F.when(value < 2.0**63, value.try_cast(integer_type))


def floored(value: Column) -> Column:
    """Return the floor as a double, even for values outside the 64-bit integer range."""
    return F.when(F.abs(value) < 2.0**52, F.floor(value).cast("double")).otherwise(
        value
    )


def parse_number(text: Column, number_type: DataType) -> Column:
    """Parse a decimal string, truncating for integer types. Return null for any other string."""
    return F.when(text.rlike(_DECIMAL_PATTERN), cast_number(text, number_type))


def cast_number(text: Column, number_type: DataType) -> Column:
    """Like `parse_number`, but assumes the input has no Java-specific literals such as 12d."""
    value = text.try_cast(DOUBLE)
    if number_type == DOUBLE:
        return finite(value)
    # Cast via decimal, since a double would lose precision on large IDs.
    exact = text.try_cast("decimal(38, 18)").try_cast(number_type)
    return F.when(F.abs(value) < 2.0**53, value.try_cast(number_type)).otherwise(exact)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of two non-negative integers."""
    return F.call_function("div", dividend, divisor)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def softplus(value: Column) -> Column:
    """Compute ln(1 + e^value) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
