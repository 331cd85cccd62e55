"""Tests of the core transformations against hand-calculated results."""

import math

import pytest

from tests.builders import at, day, table, values
from tests.compare import read_export
from wakeledger.jobs.dashboards import export_matrix
from wakeledger.plans.boiler import filter_avoidable_use, boiler_history, boiler_report
from wakeledger.plans.compliance import ComplianceMatrix, ledger
from wakeledger.plans.consumption import get_invalid_rows, get_valid_rows
from wakeledger.plans.history import (
    BOOKED_COLUMNS,
    BookingRules,
    import_history,
    import_increments,
    splice,
)
from wakeledger.plans.hours import propelling_hours
from wakeledger.schemas import GENERATOR_FLAGS, LEDGER
from wakeledger.sources.tables import create_literal_df


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def test_span_is_counted_when_previous_report_was_propelling(spark):
    reports = records(
        "eventid imono reporttime spantype spantime",
        (1, 101, at(1), 3, at(1, "05:00")),
        (2, 101, at(2), 3, at(1, "00:00")),
        (3, 101, at(3), 1, at(1, "06:30")),
        (4, 101, at(4), 3, at(1, "02:00")),
        (5, 101, at(5), 3, None),
        (6, 101, at(6), None, at(1, "01:15")),
        (7, 101, at(7), 3, at(1, "04:00")),
        (9, 102, at(2), 3, at(1, "03:00")),
        (8, 102, at(2), 3, at(1, "10:00")),
        (10, 102, None, 1, at(1, "00:30")),
        (11, None, at(2), 3, at(1, "00:30")),
    )
    history_df = propelling_hours(table(spark, "noon_reports", *reports))
    assert values(history_df, "eventid", *BOOKED_COLUMNS) == [
        (1, None, None, 0, 0),
        (2, 3, "24:00:00", 24, 24),
        (3, 3, "06:30:00", 6.5, 30.5),
        (4, 1, None, 0, 30.5),
        (5, 3, None, 0, 30.5),
        (6, 3, "01:15:00", 1.25, 31.75),
        (7, None, None, 0, 31.75),
        (8, None, None, 0, 0),
        (9, 3, "03:00:00", 3, 3),
        (10, 3, "00:30:00", 0.5, 3.5),
    ]


@pytest.mark.parametrize(
    ("carry_over", "totals"), [(False, (24, 26)), (True, (31, 33))]
)
def test_increment_overwrites_history_from_cutoff_for_all_vessels(
    spark, carry_over, totals
):
    history_rows = records(
        "eventid imono reporttime spantype prophours",
        (1, 101, "01-01-2024 12:00:00", 3, None),
        (2, 101, "02-01-2024 12:00:00", 3, "24:00:00"),
        (3, 101, "03-01-2024 12:00:00", 1, "06:30:00"),
        (4, 102, "02-01-2024 08:00:00", 3, None),
        (5, 102, "04-01-2024 08:00:00", 3, "10:00:00"),
    )
    increment_rows = records(
        "eventid imono reporttime spantype spantime batch_date",
        (6, 101, "2024-01-03 12:00:00", 3, "07:00:00", day(5)),
        (7, 101, "2024-01-04 12:00:00", 1, "02:00:00", day(5)),
    )
    history_df = import_history(table(spark, "hours_history", *history_rows))
    increment_df = import_increments(table(spark, "report_increments", *increment_rows))
    rules = BookingRules(carry_over)

    merged_df = splice(history_df, increment_df, rules=rules)
    expected = [(1, 0), (2, 24), (4, 0), (6, totals[0]), (7, totals[1])]
    assert values(merged_df, "eventid", "cumulative_hours") == expected
    assert (
        values(
            splice(merged_df, increment_df, rules=rules), "eventid", "cumulative_hours"
        )
        == expected
    )
    assert splice(history_df, increment_df.limit(0), rules=rules).count() == 5


@pytest.fixture
def small_ledger(spark):
    roster = records("imono vessel_name", (1, "A"), (2, "B"), (3, "C"))
    consumption = records(
        "imono event_date machine_id",
        (1, "01-01-2024", 6),
        (1, "2024-01-01", 6),
        (1, "1-1-2024", 1),
        (1, "03-01-2024", 6),
        (2, "01-01-2024", 6),
        (26, "02-01-2024", 6),
    )
    return ledger(
        table(spark, "consumption", *consumption), table(spark, "roster", *roster)
    )


def test_ledger_includes_only_roster_vessels(small_ledger):
    assert values(
        small_ledger, "vessel_name", "event_date", "machine_count", "report_status"
    ) == [
        ("A", day(1), 2, "ok"),
        ("A", day(3), 1, "ok"),
        ("B", day(1), 1, "ok"),
        ("C", None, None, "missing"),
    ]


def test_matrix_includes_only_reported_vessels_and_dates(small_ledger):
    assert values(
        ComplianceMatrix.of(small_ledger).summary(), "vessel_name", "cells"
    ) == [
        ("A", "01-01-2024=ok,03-01-2024=ok"),
        ("B", "01-01-2024=ok,03-01-2024=missing"),
    ]


def test_dense_matrix_includes_all_vessels_and_dates(warehouse, small_ledger):
    export_matrix(warehouse, ComplianceMatrix.of(small_ledger, dense=True))
    assert read_export(warehouse, "compliance_matrix") == [
        ["Division", "IMONo", "Vessel Name", "01-01-2024", "02-01-2024", "03-01-2024"],
        ["Bulk", "1", "A", "ok", "missing", "ok"],
        ["Bulk", "2", "B", "ok", "missing", "missing"],
        ["Bulk", "3", "C", "missing", "missing", "missing"],
    ]


def test_mistyped_year_widens_matrix_but_keeps_query_plan_small(spark, warehouse):
    event_dates = day(1), day(1).replace(year=2124)
    rows = [
        (day(2), 1, 'A, "B"', "Bulk", "A", event_date, 1, "ok")
        for event_date in event_dates
    ]
    matrix = ComplianceMatrix.of(create_literal_df(spark, rows, LEDGER), dense=True)
    export_matrix(warehouse, matrix)
    header, row = read_export(warehouse, "compliance_matrix")
    assert len(header) == len(row) == 3 + 36_525 and header[-1] == "01-01-2124"
    assert row[2:5] == ['A, "B"', "ok", "missing"] and row[-1] == "ok"
    assert (
        len(matrix.summary()._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    )


def test_cell_is_missing_when_any_ledger_row_is_missing(spark, small_ledger):
    missing_df = create_literal_df(
        spark, [(day(1), 1, "A", "Bulk", "A", day(1), 0, "missing")], LEDGER
    )
    cells_df = (
        ComplianceMatrix.of(small_ledger.unionByName(missing_df))
        .long()
        .filter("imono = 1")
    )
    assert values(cells_df, "event_date", "ledger_rows", "highlight") == [
        (day(1), 2, True),
        (day(3), 1, False),
    ]


def test_boiler_report_counts_generators_and_preserves_local_date(spark):
    flags = dict(zip(GENERATOR_FLAGS, ["TRUE", "True", "FALSE", "Null", None, "1.0"]))
    time_fields = {
        "event_datetime": "2024-01-02 03:00:00.0000000 +09:00",
        "event_date": "2024-1-2",
        "span_time2": "12:30 h",
    }
    excluded_rows = {"machine_id": 5}, {"span_name": "propelling"}
    consumption_df = table(spark, "consumption", flags | time_fields, *excluded_rows)
    report_df = boiler_report(boiler_history(consumption_df))
    assert values(
        report_df, "dg_using", "event_datetime", "event_date", "span_time"
    ) == [(3, "2024-01-01 18:00:00+00:00", "02-01-2024", "12:30 h")]


def test_invalid_row_lists_all_invalid_columns(spark):
    # These values are intentionally invalid.
    invalid_row = {"vessel_id": None, "event_date": "31-02-2024", "is_dg2_used": "yes"}
    consumption_df = table(spark, "consumption", invalid_row, {"event_date": None})
    assert values(get_invalid_rows(consumption_df), "bad_columns") == [
        ("vessel_id,event_date,is_dg2_used",)
    ]
    assert get_valid_rows(consumption_df).count() == 1


def test_boiler_thresholds_are_exclusive(spark):
    rows = records(
        "seawater_temperature ave_output oil_consumption_rate",
        (26.0, 41.0, 0.6),
        (25.0, 41.0, 0.6),
        (math.nan, 41.0, 0.6),
    )
    alerts_df = filter_avoidable_use(table(spark, "consumption", *rows))
    assert values(alerts_df, "seawater_temperature") == [(26,)]
