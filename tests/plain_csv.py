"""Pure-Python reference parser for the CSV inputs, used to compute expected results."""

import csv
import io
import re
from datetime import UTC, datetime
from fractions import Fraction

import pyarrow.parquet as pq

from wakeledger.schemas import BIGINT, DATE, DOUBLE, INSTANT, INT, LOCAL_TIME

TIME_OF_DAY_FORMATS = " %H:%M:%S", " %H:%M:%S.%f"
TIME_FORMATS = {
    DATE: ["%Y-%m-%d", "%d-%m-%Y"],
    INSTANT: [f"%Y-%m-%d{time_fmt}+00:00" for time_fmt in TIME_OF_DAY_FORMATS],
    LOCAL_TIME: [
        date_fmt + time_fmt
        for date_fmt in ("%Y-%m-%d", "%d-%m-%Y")
        for time_fmt in TIME_OF_DAY_FORMATS
    ],
}


def split(text: str) -> tuple[list[str], list[list[str]]]:
    csv.field_size_limit(10**7)
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def recover_records(text: str) -> list[str]:
    """Split CSV text with malformed quoting into records, scanning one character at a time."""
    records, start, pos = [], 0, 0
    while pos <= len(text):
        if text[pos : pos + 1] == '"' and (pos == start or text[pos - 1] == ","):
            close_pos = text.find('"', pos + 1)
            while close_pos > 0 and text[close_pos + 1 : close_pos + 2] == '"':
                close_pos = text.find('"', close_pos + 2)
            ends_field = (text[close_pos + 1 : close_pos + 3] or ",").startswith(
                (",", "\n", "\r\n")
            )
            if close_pos > 0 and (ends_field or "\n" not in text[pos:close_pos]):
                pos = close_pos
        elif text[pos : pos + 1] in ("\n", ""):
            records.append(text[start:pos].removesuffix("\r"))
            start = pos + 1
        pos += 1
    return list(filter(None, records))


def typed(text: str | None, data_type):
    if text in (None, "", "NULL", "null", "nan", "NaN", "N/A"):
        return None
    if data_type == BIGINT:
        return (
            int(text.split(".")[0]) if re.fullmatch(r"[+-]?\d+(\.0)?", text) else None
        )
    if data_type == DOUBLE:
        return (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            else None
        )
    return text


def reference_value(text: str | None, column):
    data_type = column.dataType
    for fmt in TIME_FORMATS.get(data_type, [])[
        : 1 if column.name == "delivery_date" else None
    ]:
        try:
            parsed = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        return {
            DATE: parsed.date(),
            INSTANT: parsed.replace(tzinfo=UTC),
            LOCAL_TIME: parsed,
        }[data_type]
    return (
        None
        if data_type in TIME_FORMATS
        else typed(text, BIGINT if data_type == INT else data_type)
    )


def reference_rows(path: str, layout) -> list[dict]:
    rows = []
    for text in pq.read_table(path)["csv_text"].to_pylist():
        header, lines = split(text)
        if all(header.count(name) == 1 for name in layout.required()):
            records = (
                dict(zip(header, line)) for line in lines if len(line) == len(header)
            )
            rows += [
                {
                    c.name: reference_value(record.get(layout.header(c.name)), c)
                    for c in layout.schema
                }
                for record in records
            ]
    return rows


def reference_hours(text: str | None) -> Fraction:
    match = re.fullmatch(
        r"(?:(\d+) days )?(\d\d?):([0-5]\d):([0-5]\d(?:\.\d{1,6})?)", text or ""
    )
    days, hours, minutes, seconds = map(
        Fraction, match.groups("0") if match else "0000"
    )
    return 24 * days + hours + minutes / 60 + seconds / 3600
