"""Parsing prices and quantities from strings."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import log, substring, when

# Matches a decimal number, Infinity or NaN, with optional surrounding spaces. Spark's cast is more
# lenient: it also accepts "1d", "inf" and "0x1p3".
_NUMERIC_TEXT = (
    r"^ *+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *+\z"
)


def to_number(text: Column) -> Column:
    """Parse a string as the nearest double, or return null if it is not numeric."""
    # Fast path: the cast is strict for non-hex strings that start and end with a digit, so most rows skip the regex.
    has_digit_ends = (
        (text >= "0") & (text < ":") & substring(text, -1, 1).between("0", "9")
    )
    can_skip_regex = has_digit_ends & ~text.startswith("0x") & ~text.startswith("0X")
    return when(can_skip_regex | text.rlike(_NUMERIC_TEXT), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return false for positive and negative infinity and for NaN, which Spark orders above infinity."""
    return (number > -math.inf) & (number < math.inf)


def is_positive_finite(number: Column) -> Column:
    return (number > 0) & (number < math.inf)


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the natural log of a ratio of positive numbers, even if the ratio overflows or underflows."""
    ratio = numerator / denominator
    return when(is_positive_finite(ratio), log(ratio)).otherwise(
        log(numerator) - log(denominator)
    )
