"""Column expressions for parsing, formatting and converting durations.

Durations are summed as decimal seconds and converted to hours only at the end. This keeps totals
exact and independent of summation order, and avoids the overflow that ``bigint`` microseconds
would hit at about 100 million days.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    substring,
    substring_index,
    try_multiply,
    when,
)

from wakeledger.functions.text import matches
from wakeledger.functions.times import local_time_text

SECONDS_TYPE = "decimal(18,6)"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two local timestamps."""
    return (end - start).cast(SECONDS_TYPE)


def span_seconds(span_time: Column) -> Column:
    """Convert a duration stored as a time of day to seconds, treating midnight as 24 hours."""
    since_midnight = span_time - span_time.cast("date").cast("timestamp_ntz")
    is_full_day = since_midnight == expr("INTERVAL '0' SECOND")
    return when(is_full_day, lit(SECONDS_PER_DAY).cast(SECONDS_TYPE)).otherwise(
        since_midnight.cast(SECONDS_TYPE)
    )


def span_text(span_time: Column) -> Column:
    """Format the `span_seconds` duration as ``HH:mm:ss[.ffffff]``; a full day is ``24:00:00``."""
    time_part = substring_index(local_time_text(span_time), " ", -1)
    return regexp_replace(time_part, "^00:00:00$", "24:00:00")


def parse_duration(text: Column) -> Column:
    """Parse ``[N days ]HH:MM:SS[.ffffff]`` into seconds; return null for any other format."""
    return _parse_duration(text, hours=r"\d\d")


def parse_loose_duration(text: Column) -> Column:
    """Parse like `parse_duration`, but allow the single-digit hours spreadsheets write (6:30:00)."""
    return _parse_duration(text, hours=r"\d\d?")


def parse_minutes(text: Column) -> Column:
    """Parse ``HH:MM`` into minutes; return null for any other format."""
    minutes = substring(text, 1, 2).cast("int") * 60 + substring(text, 4, 2).cast("int")
    return when(matches(text, r"\d\d:[0-5]\d"), minutes)


def to_hours(seconds: Column) -> Column:
    """Convert decimal seconds to floating-point hours."""
    return seconds.cast("double") / SECONDS_PER_HOUR


def to_seconds(hours: Column) -> Column:
    """Convert hours to decimal seconds; exactly inverts `to_hours` for durations under 70 years."""
    return (hours * SECONDS_PER_HOUR).cast("decimal(28,6)")


def _parse_duration(text: Column, hours: str) -> Column:
    time_part = substring_index(text, " ", -1)
    days = when(text.contains(" "), substring_index(text, " ", 1)).otherwise("0")
    time_seconds = (
        substring_index(time_part, ":", 1).cast("int") * SECONDS_PER_HOUR
        + substring(substring_index(text, ":", -2), 1, 2).cast("int") * 60
        + substring_index(text, ":", -1).cast("decimal(8,6)")
    )
    seconds = try_multiply(days.try_cast("bigint"), lit(SECONDS_PER_DAY)) + time_seconds
    pattern = rf"(?:\d+ days )?{hours}:[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?"
    return when(matches(text, pattern), seconds)
