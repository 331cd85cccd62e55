"""Builders for small input tables, so that each test specifies only the values it needs."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from wakeledger.schemas import TABLES, TEXT, build_schema
from wakeledger.sources.csv_files import CsvLayout
from wakeledger.sources.tables import create_literal_df


def day(number: int) -> date:
    """Return the given day of January 2024."""
    return date(2024, 1, number)


def at(number: int, time_of_day: str = "12:00") -> datetime:
    """Return a local datetime on the given day of January 2024."""
    return datetime.fromisoformat(f"{day(number)} {time_of_day}")


_DEFAULTS = {
    "noon_reports": {"imono": 1, "eventtype": "5", "entered_at": at(1)},
    "roster": {"vessel_name": "ALBA", "division": "Bulk", "batch_date": day(2)},
    "active_voyages": {"batch_date": day(2)},
    "run_markers": {"feed": "control", "arrived_at": at(1)},
    "consumption": {
        "event_id": "e1",
        "voyage_id": 1,
        "vessel_id": 1,
        "vessel_name": "ALBA",
        "imono": 1,
        "division": "Bulk",
        "event_date": "01-01-2024",
        "span_name": "Propelling",
        "machine_id": 6,
        "batch_date": day(2),
    },
}


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build an input table, filling omitted values with safe defaults or null."""
    filled_rows = (_DEFAULTS.get(name, {}) | row for row in rows)
    row_values = (
        [row.get(column) for column in TABLES[name].names] for row in filled_rows
    )
    return create_literal_df(spark, row_values, TABLES[name])


def write_input_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, with rows as for `table`. Omitted tables are empty."""
    for name, schema in TABLES.items():
        filled_rows = [_DEFAULTS.get(name, {}) | row for row in tables.get(name, [])]
        arrow_table = pa.Table.from_pylist(filled_rows, to_arrow_schema(schema))
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def csv_file_row(layout: CsvLayout, *records: dict | str) -> dict:
    """Build a row holding one CSV file. Each record is a raw line or a dict of column values."""
    columns = [name for name in layout.schema.names if name not in layout.optional]
    lines = (
        (
            record
            if isinstance(record, str)
            else ",".join(str(record.get(c, "")) for c in columns)
        )
        for record in records
    )
    return {
        "file_name": "piece.csv",
        "csv_text": "\n".join([",".join(layout.required()), *lines]),
    }


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Sequence
) -> list:
    """Apply a column function to each of ``texts`` and collect the results."""
    df = create_literal_df(spark, ([text] for text in texts), build_schema(text=TEXT))
    return df.select(column_fn(col("text"))).toArrow().column(0).to_pylist()


def fail(*_arguments, **_options) -> None:
    """Raise ``OSError``. Use as a stub to inject a failure into any step."""
    raise OSError("made to fail")
