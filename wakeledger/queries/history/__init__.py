"""Queries on the hours history, which is maintained from daily increments."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeledger.functions.times import is_in_dates
from wakeledger.jobs.merges import merge_increments
from wakeledger.plans import history, revisions
from wakeledger.plans.history import BookingRules
from wakeledger.plans.reports import filter_by_event_type
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.inputs import ReportDatabase
from wakeledger.sources.tables import read_validated, read_table
from wakeledger.sources.warehouse import Warehouse


def increment_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily increments as typed rows, each with its increment's cutoff."""
    rows = history.add_cutoff(revisions.add_span_hours(_load_increments(spark, folder)))
    return rows.select(
        "batch_date",
        "eventid",
        "imono",
        "reporttime",
        "spantype",
        "span_hours",
        "cutoff",
    )


def lost_propelling_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hours lost per vessel by ignoring the activity before each increment."""
    return history.lost_hours(
        _load_opening_history(spark, folder), _load_increments(spark, folder)
    )


def increment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the increments by report id, soft-deleting reports that are no longer present."""
    warehouse = Warehouse.temporary(spark)
    increments = _load_increments(spark, folder)
    run_dates = distinct_days(increments)
    merge_increments(warehouse, increments, run_dates[:-1])
    return merge_increments(warehouse, increments, run_dates[-1:])


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports that are new, late, corrected or deleted between consecutive increments."""
    return revisions.detect_revisions(_load_increments(spark, folder))


def history_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports that differ between the incrementally built history and the report database."""
    reports = filter_by_event_type(read_table(spark, folder, "noon_reports"))
    return revisions.detect_history_drift(_load_increments(spark, folder), reports)


def increment_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return each increment's size and the cutoff from which it would overwrite the history."""
    return history.compute_increment_stats(_load_increments(spark, folder))


def _load_opening_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.import_history(read_validated(spark, folder, "hours_history"))


def _load_increments(spark: SparkSession, folder: str) -> DataFrame:
    return history.import_increments(read_validated(spark, folder, "report_increments"))
