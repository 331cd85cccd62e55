"""Column functions for matching and normalising strings."""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, rtrim, substring_index, translate, when

# Strings that represent a missing value in the input CSV files.
NULL_MARKERS = ("", "NULL", "null", "nan", "NaN", "N/A")


class TextFormat(NamedTuple):
    """A validation regex and a converter that may assume a match but must never raise.

    Values listed in ``usual`` take a fast path and are accepted without evaluating the regex.
    """

    pattern: str
    convert: Callable[[Column], Column]
    usual: Sequence[str] = ()

    def accepts(self, text: Column) -> Column:
        """Check whether the text is valid in this format."""
        is_match = matches(text, self.pattern)
        return text.isin(*self.usual) | is_match if self.usual else is_match

    def rejects(self, text: Column) -> Column:
        """Check whether the text is non-empty and invalid. The result is never null."""
        optional_format = self._replace(pattern=f"{self.pattern}|")
        return text.isNotNull() & ~optional_format.accepts(text)

    def parse(self, text: Column) -> Column:
        """Parse the text, returning null if it is invalid."""
        return when(self.accepts(text), self.convert(text))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_in_exact(text: Column, values: Sequence[str]) -> Column:
    """Check whether the text equals one of ``values`` byte for byte, regardless of collation.

    The string predicate is pushed down, but a database may ignore case or trailing spaces.
    The binary predicate cannot be pushed down, so Spark applies it to the returned rows.
    """
    return text.isin(*values) & text.cast("binary").isin(
        *(value.encode() for value in values)
    )


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, without trimming whitespace."""
    return nullif(text, lit(""))


def missing_to_null(text: Column) -> Column:
    """Replace any of the `NULL_MARKERS` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def first_word(text: Column | str) -> Column:
    """Return the text before the first space, or the whole string if there is none."""
    return substring_index(text, " ", 1)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that accented letters stay distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def loose_code(code: Column | str) -> Column:
    """Right-trim and ASCII-lowercase a code to mimic a case-insensitive database collation."""
    return ascii_lower(rtrim(code))
