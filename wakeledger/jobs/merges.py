"""Incremental merges of new batches into current-state tables.

Merges are atomic, so a failure leaves the stored table intact. Each merge records the batches it
applied, so replaying a batch is a no-op. On a commit conflict, the merge is retried on top of the
concurrent writer's result, so no update is lost.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeledger.concurrency import run_concurrently
from wakeledger.functions.times import is_in_dates
from wakeledger.plans.compliance import merge_cells, build_reported_cells
from wakeledger.plans.consumption import HAS_LINE_KEY, merge_lines
from wakeledger.plans.history import (
    get_cutoffs,
    summarise_increments,
    build_retention_predicate,
)
from wakeledger.plans.revisions import merge_reports
from wakeledger.plans.roster import merge_periods
from wakeledger.sources.commits import redone_if_overtaken
from wakeledger.sources.history_table import HistoryTable
from wakeledger.sources.keyed_table import KeyedTable
from wakeledger.sources.scratch import materialize
from wakeledger.sources.versioned_table import VersionedTable
from wakeledger.sources.warehouse import Warehouse


@redone_if_overtaken
def merge_consumption(
    warehouse: Warehouse, consumption: DataFrame, runs: Collection[date]
) -> DataFrame:
    """Merge the consumption batches for ``runs``, in any order, and quarantine rows without a key.

    Only new or changed rows are written.
    """
    table = warehouse.current_consumption.snapshot()
    pending_runs = _get_pending_runs(table.versions, runs, in_date_order=False)
    if pending_runs is not None:
        batch_df = consumption.filter(is_in_dates(pending_runs))
        run_concurrently(
            warehouse.spark,
            lambda: _upsert_changes(
                table, batch_df, batch_df.select("event_id"), merge_lines, pending_runs
            ),
            lambda: warehouse.keyless_consumption.write(
                batch_df.filter(~expr(HAS_LINE_KEY)), pending_runs
            ),
        )
    return table.read()


@redone_if_overtaken
def merge_increments(
    warehouse: Warehouse, increments: DataFrame, runs: Collection[date]
) -> DataFrame:
    """Merge the typed increments for ``runs`` by report ID.

    Only reports that the increments contain or retract are written.
    """
    table = warehouse.current_reports.snapshot()
    pending_runs = _get_pending_runs(table.versions, runs)
    if pending_runs is not None:
        batch_df = increments.filter(is_in_dates(pending_runs))
        affected_keys = batch_df.select("eventid")
        if table.versions.labels():
            in_overwrite_range = ~expr(
                build_retention_predicate(get_cutoffs(summarise_increments(batch_df)))
            )
            affected_keys = affected_keys.union(
                table.versions.read().filter(in_overwrite_range).select("eventid")
            )
        _upsert_changes(table, batch_df, affected_keys, merge_reports, pending_runs)
    return table.read()


@redone_if_overtaken
def merge_rosters(
    warehouse: Warehouse, roster: DataFrame, runs: Collection[date]
) -> DataFrame:
    """Merge the rosters for ``runs`` into the validity periods table.

    The table is fully rewritten, since it is barely larger than a single day's roster.
    """
    table = warehouse.roster_periods.snapshot()
    pending_runs = _get_pending_runs(table, runs)
    if pending_runs is not None:
        existing_df = table.read() if _get_merged_runs(table) else None
        table.replace(
            merge_periods(existing_df, roster.filter(is_in_dates(pending_runs))),
            runs=pending_runs,
        )
    return table.read()


@redone_if_overtaken
def merge_ledger(warehouse: Warehouse) -> DataFrame:
    """Sync the stored cells of the missing-report matrix with the ledger.

    Only runs after the last merged run are read. If a rerun, a late-arriving run or an adoption
    has changed the ledger up to that run, the cells are rebuilt from the full ledger.
    """
    ledger = warehouse.ledger
    table = warehouse.matrix_cells.snapshot()
    last_run = max(ledger.days(), default=date.min)
    # Take the fingerprint before reading, so it never covers a change missing from the cells.
    fingerprint = ledger.stamp(last_run)
    last_synced = _get_last_synced_run(table, ledger)
    runs = [run_date for run_date in ledger.days() if run_date <= last_run]
    if last_synced is None:
        cells_df = build_reported_cells(ledger.read([None, *runs]))
    elif pending_runs := [run_date for run_date in runs if run_date > last_synced]:
        cells_df = merge_cells(
            table.read(), build_reported_cells(ledger.read(pending_runs))
        )
    else:
        return table.read()
    return table.replace(cells_df, last_run=last_run, stamp=fingerprint)


def _get_last_synced_run(
    cells_table: VersionedTable, ledger: HistoryTable
) -> date | None:
    """Return the last run synced from the ledger, or None if the cells are missing or stale."""
    metadata = cells_table.notes()
    if not metadata:
        return None
    latest_metadata = metadata[max(metadata)]
    last_run = date.fromisoformat(latest_metadata["last_run"])
    return last_run if latest_metadata["stamp"] == ledger.stamp(last_run) else None


def _upsert_changes(
    table: KeyedTable,
    batch_df: DataFrame,
    affected_keys: DataFrame,
    merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
    runs: list[date],
) -> None:
    """Merge a batch with the existing rows for ``affected_keys`` and upsert only the changes."""
    existing_df = table.matching(affected_keys)
    if existing_df is None:
        table.upsert(merge_fn(None, batch_df), runs=runs)
    else:
        existing_df = materialize(existing_df)
        table.upsert(merge_fn(existing_df, batch_df).subtract(existing_df), runs=runs)


def _get_merged_runs(table: VersionedTable) -> set[date]:
    return {
        date.fromisoformat(run)
        for metadata in table.notes().values()
        for run in metadata["runs"]
    }


def _get_pending_runs(
    table: VersionedTable, runs: Collection[date], in_date_order: bool = True
) -> list[date] | None:
    """Return the runs not yet merged, or None if the table exists and already has them all."""
    merged_runs = _get_merged_runs(table)
    pending_runs = sorted(set(runs) - merged_runs)
    if (
        pending_runs
        and merged_runs
        and in_date_order
        and pending_runs[0] < max(merged_runs)
    ):
        raise ValueError(
            f"cannot merge the batch of {pending_runs[0]} after that of {max(merged_runs)}"
        )
    return None if table.labels() and not pending_runs else pending_runs
