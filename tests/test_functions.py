"""Tests for column functions. All malformed input is synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from tests.builders import evaluate
from wakeledger.functions.durations import (
    parse_duration,
    span_seconds,
    span_text,
    to_hours,
    to_seconds,
)
from wakeledger.functions.numbers import (
    FLAG_TEXT,
    band,
    exceeds,
    parse_double,
    parse_integer,
)
from wakeledger.functions.text import loose_code
from wakeledger.functions.times import (
    DATE_TEXT,
    HISTORY_TIME_TEXT,
    INSTANT_TEXT,
    SPAN_TIME_TEXT,
    instant_text,
)


def date_or_none(year: int, month: int, day: int) -> date | None:
    try:
        return date(year, month, day)
    except ValueError:
        return None


def assert_maps(spark, function, expected: dict):
    assert dict(zip(expected, evaluate(spark, function, list(expected)))) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "{2}-{1}-{0:04}",
        "{2:02}-{1:02}-{0:04}",
        "{0:04}-{1}-{2}",
        "{0:04}-{1:02}-{2:02}",
    ],
)
def test_parses_only_valid_calendar_dates(spark, layout):
    years = (0, 1, 400, 1600, 1900, 1996, 2000, 2023, 2024, 2100, 9999)
    dates = [
        (year, month, day) for year in years for month in range(14) for day in range(33)
    ]
    expected = {layout.format(*parts): date_or_none(*parts) for parts in dates}
    assert_maps(spark, DATE_TEXT.parse, expected)
    assert_maps(
        spark,
        DATE_TEXT.rejects,
        {text: not parsed for text, parsed in expected.items()},
    )


def test_rejects_unsupported_date_formats(spark):
    texts = [
        "13/01/24",
        "45311",
        "1-1-24",
        " 1-1-2024",
        "1-1-2024\n",
        "2024-01-01T",
        "٢-1-2024",
    ]
    assert_maps(spark, DATE_TEXT.parse, dict.fromkeys([*texts, "", None]))
    assert_maps(
        spark, DATE_TEXT.rejects, dict.fromkeys(texts, True) | {"": False, None: False}
    )


def test_instant_parsing_applies_utc_offset(spark):
    offsets = ("+00:00", "+09:00", "-0330", "+0545", "-00:30", "-12:00", "+14:00")
    times = ("02:30:00", "23:59:59.5", "00:00:00.123456789")
    texts = [f"2024-03-10 {time} {offset}" for time in times for offset in offsets]
    expected = {
        text: datetime.fromisoformat("".join(text.rsplit(" ", 1))).astimezone(UTC)
        for text in texts
    }
    assert_maps(spark, INSTANT_TEXT.parse, expected)


def test_instant_parsing_requires_offset_and_valid_timestamp(spark):
    texts = [
        "2024-01-02 03:00:00",
        "2024-01-02 03:00:00+09:00",
        "2024-01-02 24:00:00 +00:00",
        "2023-02-29 03:00:00 +00:00",
        "2024-01-02 03:00:00. +00:00",
        "2024-01-02 03:00:00.0123456789 +00:00",
        "2024-01-02 03:00:00 +09:60",
    ]
    assert_maps(spark, INSTANT_TEXT.parse, dict.fromkeys(texts))


def test_instants_are_formatted_in_utc_with_optional_fractional_seconds(spark):
    expected = {
        "2024-01-02 03:00:00.0000000 +09:00": "2024-01-01 18:00:00+00:00",
        "2024-01-02 03:00:00.5 -0330": "2024-01-02 06:30:00.500000+00:00",
        "2024-03-10 02:30:00 +00:00": "2024-03-10 02:30:00+00:00",
        None: None,
    }
    assert_maps(spark, lambda text: instant_text(INSTANT_TEXT.parse(text)), expected)


def test_parses_day_first_and_year_first_history_timestamps(spark):
    noon = datetime(2023, 11, 2, 12)
    invalid = [
        "31-11-2023 12:00:00",
        "2-11-2023 12:00:00",
        "2023-11-02 12:00:00.5",
        "NaT",
    ]
    expected = {"02-11-2023 12:00:00": noon, "2023-11-02 12:00:00": noon}
    assert_maps(spark, HISTORY_TIME_TEXT.parse, expected | dict.fromkeys(invalid))


def test_span_is_parsed_as_time_of_day_with_midnight_as_24_hours(spark):
    spans = {
        "00:00:00": (86400, "24:00:00"),
        "1899-12-30 00:00:00": (86400, "24:00:00"),
        "1899-12-30 06:30:00": (23400, "06:30:00"),
        "00:00:00.5": (Decimal("0.5"), "00:00:00.500000"),
        "24:00:00": (None, None),
    }
    seconds = evaluate(
        spark, lambda text: span_seconds(SPAN_TIME_TEXT.parse(text)), list(spans)
    )
    texts = evaluate(
        spark, lambda text: span_text(SPAN_TIME_TEXT.parse(text)), list(spans)
    )
    assert list(zip(seconds, texts)) == list(spans.values())


def test_parses_durations(spark):
    valid = {
        "24:00:00": 86400,
        "1 days 00:00:00": 86400,
        "00:00:00": 0,
        "10 days 01:01:01.25": Decimal("867661.25"),
    }
    invalid = [
        "1 day 00:00:00",
        "6:30:00",
        "06:60:00",
        "06:30:00 ",
        "-1 days 06:00:00",
        "",
    ]
    assert_maps(spark, parse_duration, valid | dict.fromkeys(invalid))


def test_seconds_round_trip_exactly_through_hours(spark):
    seconds = ((pmod(xxhash64("id"), 86_400_000_000) + 1) * Decimal("0.000001")).alias(
        "exact"
    )
    durations_df = spark.range(20_000).select(seconds)
    assert durations_df.filter(
        to_seconds(to_hours(col("exact"))) != col("exact")
    ).isEmpty()


def test_parses_flags(spark):
    ones = dict.fromkeys(["TRUE", "True", "tRuE", "1", "1.0"], 1)
    zeros = dict.fromkeys(["FALSE", "false", "Null", "NaN", "0", "0.0"], 0)
    invalid = dict.fromkeys(["yes", "TRUE ", "10", "1.00", "-1", "t"])
    assert_maps(spark, FLAG_TEXT.parse, ones | zeros | {"2": 2, "9.0": 9} | invalid)
    assert_maps(spark, FLAG_TEXT.convert, {"": 0, None: 0})


def test_parses_numbers(spark):
    invalid = ["", " 6", "6 ", "1,5", "0x10", "6d", "Infinity", "NaN", "--6", "."]
    integers = {"6": 6, "+6.0": 6, "-007": -7, "6.5": None, "6e0": None, "9" * 20: None}
    assert_maps(spark, parse_integer, integers | dict.fromkeys(invalid))
    doubles = {"6": 6.0, "-.5": -0.5, "5.": 5.0, "1.5E+3": 1500.0}
    assert_maps(spark, parse_double, doubles | dict.fromkeys(invalid))


def test_nan_does_not_exceed_threshold_and_has_null_band(spark):
    numbers = [25.0, 25.1, -0.1, math.inf, math.nan, 1e300, None]
    df = spark.createDataFrame([(number,) for number in numbers], "x double")
    exceeds_flags, bands = zip(*df.select(exceeds("x", 25), band("x", 5)).collect())
    assert [bool(flag) for flag in exceeds_flags] == [
        False,
        True,
        False,
        True,
        False,
        True,
        False,
    ]
    assert bands == (25, 25, -5, None, None, None, None)


def test_loose_code_normalizes_only_ascii_case_and_trailing_spaces(spark):
    assert_maps(
        spark, loose_code, {"Sm04  ": "sm04", " A": " a", "É": "É", "a\t": "a\t"}
    )
