"""Imported hours history and daily runs for one vessel, small enough to verify totals by hand."""

from dataclasses import replace
from datetime import date

from tests.builders import table, values
from tests.compare import read_export
from wakeledger.jobs.dashboards import SORTED_HOURS_EXPORT, export_hours_history
from wakeledger.schemas import DATE, extend_schema


def assert_exports_match(warehouse):
    export_hours_history(warehouse, warehouse.hours_history.read())
    assert read_export(warehouse, "hours_history") == read_export(
        warehouse, SORTED_HOURS_EXPORT
    )
