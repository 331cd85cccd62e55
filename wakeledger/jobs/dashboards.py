"""CSV exports for dashboards and spreadsheets, using the headers and formats they expect.

The ledger, boiler history and boiler report are partitioned by run, and each run writes only its
own partition; None identifies the adopted rows. The hours history is partitioned by month, and a
run rewrites the months from its cutoff onward. In the other exports every row changes, so they are
fully overwritten.
"""

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_csv

from wakeledger.columns import restore_headers
from wakeledger.concurrency import run_concurrently
from wakeledger.functions.times import format_day_first, instant_text, local_time_text
from wakeledger.headers import (
    BOILER_HISTORY_HEADERS,
    BOILER_REPORT_HEADERS,
    HOURS_HISTORY_HEADERS,
    LEDGER_HEADERS,
)
from wakeledger.jobs.hours_store import HoursStore, start_of_month
from wakeledger.jobs.merges import merge_ledger
from wakeledger.plans.boiler import boiler_report
from wakeledger.plans.compliance import (
    MATRIX_CELLS_SCHEMA,
    MATRIX_VESSEL_KEY,
    ComplianceMatrix,
)
from wakeledger.plans.reports import REPORT_ORDER
from wakeledger.schemas import (
    FULL_HOURS_HISTORY,
    INSTANT,
    LOCAL_TIME,
    quote_column_names,
)
from wakeledger.sources.commits import CommitConflict, redone_if_overtaken
from wakeledger.sources.csv_files import CSV_OPTIONS
from wakeledger.sources.exports import (
    export_csv,
    export_lines,
    export_runs,
    resolve_headers,
)
from wakeledger.sources.warehouse import Warehouse

Runs = Collection[date | None]

SORTED_HOURS_EXPORT = "hours_history_sorted"

_HOURS_ORDER = ("imono", *REPORT_ORDER)


def export_generator_boiler(warehouse: Warehouse, runs: Runs) -> None:
    """Refresh all exports of the stored ledger and boiler history after ``runs`` changed."""

    @redone_if_overtaken
    def export_matrix_and_highlights() -> None:
        fingerprint = warehouse.ledger.stamp(date.max)
        matrix = ComplianceMatrix.of_cells(merge_ledger(warehouse))
        run_concurrently(
            warehouse.spark,
            lambda: export_matrix(warehouse, matrix),
            lambda: export_highlights(warehouse, matrix),
        )
        # Retry if the ledger changed: this export may have overwritten a concurrent, newer one.
        if warehouse.ledger.stamp(date.max) != fingerprint:
            raise CommitConflict(
                "the ledger has changed while its matrix was being exported"
            )

    run_concurrently(
        warehouse.spark,
        export_matrix_and_highlights,
        lambda: export_ledger(warehouse, runs),
        lambda: export_boiler(warehouse, runs),
    )


def export_ledger(warehouse: Warehouse, runs: Runs) -> None:
    """Export the stored ledger rows for ``runs``."""
    path = warehouse.export_path("compliance_ledger")
    export_runs(
        format_for_display(warehouse.ledger.read(runs)), path, LEDGER_HEADERS, runs
    )


def export_matrix(warehouse: Warehouse, matrix: ComplianceMatrix) -> None:
    """Overwrite the missing-report matrix export, sorted by vessel with one column per day.

    CSV lines are concatenated from arrays, so the query plan is independent of the number of days.
    """
    line = concat_ws(",", _vessel_fields_csv(), matrix.statuses())
    lines_df = matrix.vessels.select(*MATRIX_VESSEL_KEY, line.alias("line"))
    vessel_headers = lit([LEDGER_HEADERS[name] for name in MATRIX_VESSEL_KEY])
    header = concat_ws(",", vessel_headers, matrix.labels())
    export_lines(
        lines_df, warehouse.export_path("compliance_matrix"), header, MATRIX_VESSEL_KEY
    )


def export_highlights(warehouse: Warehouse, matrix: ComplianceMatrix) -> None:
    """Overwrite the long-format export of the matrix, which flags the cells to highlight in red.

    Only the vessel fields may need quoting, so they are CSV-encoded once per vessel, not per day.
    """
    line = concat_ws(
        ",", "vessel", *MATRIX_CELLS_SCHEMA.names[len(MATRIX_VESSEL_KEY) :]
    )
    lines_df = matrix.long(vessel=_vessel_fields_csv()).select(line.alias("line"))
    header = ",".join(
        LEDGER_HEADERS.get(name, name) for name in MATRIX_CELLS_SCHEMA.names
    )
    export_lines(lines_df, warehouse.export_path("compliance_highlights"), lit(header))


def export_boiler(warehouse: Warehouse, runs: Runs) -> None:
    """Export the boiler history and boiler report partitions for ``runs``."""
    run_concurrently(
        warehouse.spark,
        lambda: export_boiler_history(warehouse, runs),
        lambda: export_boiler_report(warehouse, runs),
    )


def export_boiler_history(warehouse: Warehouse, runs: Runs) -> None:
    """Export the stored boiler history rows for ``runs``."""
    path = warehouse.export_path("boiler_history")
    export_runs(
        format_for_display(warehouse.boiler_history.read(runs)),
        path,
        BOILER_HISTORY_HEADERS,
        runs,
    )


def export_boiler_report(warehouse: Warehouse, runs: Runs) -> None:
    """Build and export the boiler report for ``runs`` from the stored history."""
    report_df = boiler_report(warehouse.boiler_history.read(runs), "batch_date")
    path = warehouse.export_path("boiler_report")
    export_runs(report_df, path, BOILER_REPORT_HEADERS, runs, show_date=False)


@redone_if_overtaken
def export_hours_months(
    warehouse: Warehouse, own_headers: Mapping[str, str] | None = None
) -> None:
    """Overwrite the monthly partitions of the hours export that differ from the stored history.

    Rewrites every month from the earliest cutoff since the last export, however many runs have
    happened in between. A corrected opening history or a header change triggers a full refresh.
    Before the first run, the opening history is exported.

    ``own_headers`` maps column names to site-specific header overrides. If the history has all 20
    columns of the hours file, only those and any others named in ``own_headers`` are exported.
    """
    # Snapshot the export first, so the history is never older than the export's source version.
    export = warehouse.hours_export.snapshot()
    store = HoursStore(warehouse)
    headers = HOURS_HISTORY_HEADERS | dict(own_headers or {})
    if versions := store.versions():
        latest_version = max(versions)
        header = resolve_headers(
            _select_hours_columns(store.history.read(), own_headers), headers
        )
        earliest_change = store.first_change(export.source(header), latest_version)
        if earliest_change == datetime.max:
            return
        start = start_of_month(earliest_change)
        source_id = versions[latest_version].descent.identity
        history_df = store.rows_from(latest_version, start)
    else:
        start = datetime.min
        source_id = None
        history_df = warehouse.opening_history.read()
    formatted_df = format_for_display(_select_hours_columns(history_df, own_headers))
    export.replace_from(
        start, formatted_df, "reporttime", headers, _HOURS_ORDER, source_id
    )


def export_hours_history(
    warehouse: Warehouse,
    history_df: DataFrame,
    own_headers: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the full hours history export, globally sorted by vessel and time."""
    headers = HOURS_HISTORY_HEADERS | dict(own_headers or {})
    formatted_df = format_for_display(_select_hours_columns(history_df, own_headers))
    export_csv(
        formatted_df, warehouse.export_path(SORTED_HOURS_EXPORT), headers, _HOURS_ORDER
    )


def format_for_display(df: DataFrame) -> DataFrame:
    """Format timestamps without zero fractions, and the ship-local event date as ``dd-MM-yyyy``."""
    formatters = {INSTANT: instant_text, LOCAL_TIME: local_time_text}
    formatted_cols = {
        field.name: formatters[field.dataType](col(name))
        for field, name in zip(df.schema, quote_column_names(df.columns))
        if field.dataType in formatters
    }
    if "event_date" in df.columns:
        formatted_cols["event_date"] = format_day_first("event_date")
    return df.withColumns(formatted_cols).select(restore_headers(df.schema))


def _vessel_fields_csv() -> Column:
    return to_csv(struct(*MATRIX_VESSEL_KEY), CSV_OPTIONS)


def _select_hours_columns(
    history_df: DataFrame, own_headers: Mapping[str, str] | None
) -> DataFrame:
    if not set(FULL_HOURS_HISTORY.names) <= set(history_df.columns):
        return history_df
    export_cols = dict.fromkeys([*FULL_HOURS_HISTORY.names, *(own_headers or {})])
    return history_df.select(
        quote_column_names(name for name in export_cols if name in history_df.columns)
    )
