"""Column functions for parsing and formatting dates and timestamps.

Spark's casts are lenient, so input is validated with regexes that also enforce calendar rules.
Validation therefore needs no cast, and strings are converted only where their values are used.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    date_format,
    date_sub,
    expr,
    instr,
    length,
    lit,
    regexp_replace,
    reverse,
    rpad,
    split,
    trunc,
    unix_micros,
    when,
)

from wakeledger.functions.text import TextFormat

_YEAR = r"(?!0000)\d{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MICROSECONDS = r"(?:\.\d{1,6})?"
_NANOSECONDS = r"(?:\.\d{1,9})?"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)"
_WHOLE_SECOND_WIDTH = len("2024-01-01 12:00:00")
_MICROSECOND_WIDTH = len("2024-01-01 12:00:00.000000")


def _valid_date_pattern(template: str, pad: str = "0") -> str:
    """Build a regex for valid calendar dates. With ``pad="0?"``, leading zeros are optional."""
    cases = (
        (_YEAR, f"{pad}[1-9]|1[0-2]", rf"{pad}[1-9]|1\d|2[0-8]"),
        (_YEAR, f"{pad}[13-9]|1[0-2]", "29|30"),
        (_YEAR, f"{pad}[13578]|1[02]", "31"),
        (_LEAP_YEAR, f"{pad}2", "29"),
    )
    patterns = (
        template.format(y=f"(?:{y})", m=f"(?:{m})", d=f"(?:{d})") for y, m, d in cases
    )
    return f"(?:{'|'.join(patterns)})"


def _to_date(text: Column) -> Column:
    reordered = array_join(reverse(split(text, "-")), "-")
    return when(instr(text, "-") == 5, text).otherwise(reordered).try_cast("date")


def _to_instant(text: Column) -> Column:
    return text.try_cast("timestamp")


def _to_local_time(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def _to_span_time(text: Column) -> Column:
    with_date = when(text.contains(" "), text).otherwise(
        concat(lit("1970-01-01 "), text)
    )
    return _to_local_time(with_date)


def _to_history_time(text: Column) -> Column:
    return _to_local_time(regexp_replace(text, r"^(\d\d)-(\d\d)-(\d{4})", "$3-$2-$1"))


_DAY_FIRST = "{d}-{m}-{y}"
_YEAR_FIRST = "{y}-{m}-{d}"
_ISO_DATE = _valid_date_pattern(_YEAR_FIRST)

# 2-1-2024 or 2024-1-2, with optional leading zeros. The format is detected per row.
DATE_TEXT = TextFormat(
    f"{_valid_date_pattern(_DAY_FIRST, '0?')}|{_valid_date_pattern(_YEAR_FIRST, '0?')}",
    _to_date,
)

# Strict ISO dates only, such as 2024-01-02.
ISO_DATE_TEXT = TextFormat(_ISO_DATE, _to_date)

# 2024-01-02 03:00:00.0000000 +09:00, truncated to microseconds.
# The fractional seconds and the colon in the offset are optional.
INSTANT_TEXT = TextFormat(
    f"{_ISO_DATE} {_TIME_OF_DAY}{_NANOSECONDS} {_OFFSET}", _to_instant
)

# 2024-01-01 18:00:00+00:00, as produced by `instant_text`.
UTC_TEXT = TextFormat(f"{_ISO_DATE} {_TIME_OF_DAY}{_MICROSECONDS}[+]00:00", _to_instant)

# 2024-01-02 12:00:00, with optional fractional seconds and no time zone.
LOCAL_TIME_TEXT = TextFormat(
    f"{_ISO_DATE} {_TIME_OF_DAY}{_MICROSECONDS}", _to_local_time
)

# A local timestamp or just a time of day, since the date part of a time span is irrelevant.
SPAN_TIME_TEXT = TextFormat(
    f"(?:{_ISO_DATE} )?{_TIME_OF_DAY}{_MICROSECONDS}", _to_span_time
)

# 22-11-2023 12:00:00 or 2023-11-22 12:00:00, with no time zone.
HISTORY_TIME_TEXT = TextFormat(
    f"(?:{_valid_date_pattern(_DAY_FIRST)}|{_ISO_DATE}) {_TIME_OF_DAY}",
    _to_history_time,
)

# As above, with optional fractional seconds. Used in cumulative CSV files.
EXPORTED_TIME_TEXT = TextFormat(
    HISTORY_TIME_TEXT.pattern + _MICROSECONDS, _to_history_time
)


def to_utc_ntz(instant: Column) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + microsecond * unix_micros(
        instant
    )


def local_time_text(time: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, appending six fractional digits only if non-zero."""
    text = time.cast("string")
    has_fraction = length(text) > _WHOLE_SECOND_WIDTH
    return rpad(
        text, when(has_fraction, _MICROSECOND_WIDTH).otherwise(_WHOLE_SECOND_WIDTH), "0"
    )


def instant_text(instant: Column) -> Column:
    """An instant in UTC, such as ``2024-01-01 18:00:00+00:00``."""
    return concat(local_time_text(to_utc_ntz(instant)), lit("+00:00"))


def format_day_first(date_col: Column | str) -> Column:
    """Format a date as ``dd-MM-yyyy``, the format used in reports."""
    return date_format(date_col, "dd-MM-yyyy")


def day_before(date_col: Column | str) -> Column:
    """Return the previous day, which a run uses as its reporting and archive date."""
    return date_sub(date_col, 1)


def month_start(column: str) -> Column:
    """Truncate a date or local timestamp to the first of its month, aliased as ``month_start``."""
    return trunc(col(column).cast("date"), "month").alias("month_start")


def is_in_dates(dates: Iterable[date], column: str = "batch_date") -> Column:
    """Check whether the value of a date column is in ``dates``."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({literals})" if literals else "false")
