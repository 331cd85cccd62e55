"""Every run re-exports all matrix cells, so each vessel is serialized to CSV only once."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import day, fail
from wakeledger.headers import LEDGER_HEADERS
from wakeledger.jobs.dashboards import export_highlights
from wakeledger.plans.compliance import ComplianceMatrix
from wakeledger.schemas import LEDGER
from wakeledger.sources.exports import export_csv
from wakeledger.sources.tables import create_literal_df

# Synthetic names that exercise CSV quoting and escaping.
VESSEL_NAMES = ["ALBA", 'A, "B"', "two\nlines", "", " padded ", "#1", "back\\slash"]


def content(folder: str) -> tuple[set[str], list[str]]:
    """Return the distinct header lines and the sorted data lines of all part files."""
    files = [file.read_text().partition("\n") for file in Path(folder).glob("part-*")]
    lines = (line for _, _, body in files for line in body.splitlines())
    return {header for header, _, _ in files}, sorted(lines)


@pytest.mark.parametrize("names", [VESSEL_NAMES, []])
def test_highlights_export_matches_spark_csv_writer(
    spark, warehouse, monkeypatch, names
):
    rows = (
        (day(9), n, name, name, name, day(n + 1), 1, "ok")
        for n, name in enumerate(names)
    )
    matrix = ComplianceMatrix.of(create_literal_df(spark, rows, LEDGER))
    expected_path = warehouse.export_path("plain")
    export_csv(matrix.long(), expected_path, LEDGER_HEADERS)
    monkeypatch.setattr(DataFrameWriter, "csv", fail)
    export_highlights(warehouse, matrix)
    assert content(warehouse.export_path("compliance_highlights")) == content(
        expected_path
    )
