"""Column functions for parsing numbers and flags and handling non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    substring_index,
    try_divide,
    try_multiply,
    when,
)

from wakeledger.functions.text import TextFormat, matches


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(column), col(column))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def exceeds(column: str, threshold: float) -> Column:
    """Check for values above ``threshold``, excluding NaN, which Spark sorts above any number."""
    return (col(column) > threshold) & ~isnan(column)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range [``lower``, ``upper``]."""
    return least(greatest(value, lit(lower)), lit(upper))


def band(column: str, width: int) -> Column:
    """Round down to a multiple of ``width``, returning null for non-finite values."""
    return try_multiply(floor(finite_or_null(column) / width), lit(width))


def weighted_mean(value: str, weight: Column) -> Column:
    """Aggregate non-null values into a weighted mean, or null if their weights sum to 0."""
    effective_weight = when(col(value).isNotNull(), weight)
    return try_divide(F.sum(col(value) * weight), F.sum(effective_weight))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, allowing a spreadsheet-style ``.0``; null if invalid."""
    digits = substring_index(text, ".", 1)
    return when(matches(text, r"[+-]?\d+(?:\.0)?"), digits.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a number in decimal or scientific notation; null if invalid."""
    pattern = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
    return when(matches(text, pattern), text.try_cast("double"))


def _to_flag(text: Column) -> Column:
    """Convert a valid flag string to an integer based on its first character."""
    first_char = F.ascii(text)
    digit = when(first_char <= ord("9"), greatest(first_char - ord("0"), lit(0)))
    return digit.when(first_char.isin(ord("t"), ord("T")), 1).otherwise(0)


# A boolean flag, given as a case-insensitive word or a single digit. Missing flags convert to 0.
FLAG_TEXT = TextFormat(
    r"(?i)false|true|null|nan|\d(?:\.0)?",
    _to_flag,
    usual="TRUE True true FALSE False false Null nan 0 1 0.0 1.0".split(),
)
