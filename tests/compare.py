"""Helpers for comparing query results with their reference SQL."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeledger.schemas import TABLES
from wakeledger.sources.warehouse import Warehouse


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(input_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL output."""
    actual = result_df.toArrow()
    expected = run_sql(sql, input_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple] | DataFrame
):
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"found {found} in place of {wanted}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def read_export(warehouse: Warehouse, name: str) -> list[list[str]]:
    """Return an export's header, followed by the records from all its part files."""
    files = sorted(Path(warehouse.export_path(name)).rglob("part-*"))
    parts = [
        list(csv.reader(path.read_text().splitlines(keepends=True))) for path in files
    ]
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def read_data_files(*roots: str) -> dict[Path, bytes]:
    """Return the contents of every Spark part file under the given directories, keyed by path."""
    return {
        file: file.read_bytes() for root in roots for file in Path(root).rglob("part-*")
    }


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(field: pa.Field) -> str:
        return "instant" if getattr(field.type, "tz", None) else str(field.type)

    return [(field.name, get_type_name(field)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple] | DataFrame) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
        ]
        floats = (value for value in row if isinstance(value, float))
        return exact, [
            (1, 0) if math.isnan(value) else (0, round(value, 7)) for value in floats
        ]

    return sorted(
        _to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else rows,
        key=sort_key,
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
