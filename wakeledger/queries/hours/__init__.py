"""Queries on propelling hours, computed from the full report database."""

from pyspark.sql import DataFrame, SparkSession

from wakeledger.jobs.dashboards import (
    SORTED_HOURS_EXPORT,
    format_for_display,
    export_hours_history,
)
from wakeledger.plans import hours
from wakeledger.plans.reports import filter_by_event_type
from wakeledger.sources.exports import read_numbered_csv_export
from wakeledger.sources.tables import read_validated, read_table
from wakeledger.sources.warehouse import Warehouse


def monthly_propelling_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute propelling hours, utilisation and the closing total per vessel and month."""
    return hours.aggregate_monthly_hours(_reports(spark, folder))


def propelling_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vessel's continuous propelling periods, with hours and mean engine output."""
    return hours.find_propelling_legs(
        _reports(spark, folder), read_table(spark, folder, "engine_info")
    )


def engine_service_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find the reports at which an inspection is due, every 250 propelling hours."""
    return hours.find_due_inspections(_reports(spark, folder))


def span_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports whose stated span differs from the time since the vessel's previous report."""
    return hours.find_inconsistent_spans(_reports(spark, folder))


def double_entered_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact and conflicting duplicate reports by vessel and time, and the hours they add."""
    return hours.find_duplicate_reports(_reports(spark, folder))


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return filter_by_event_type(read_table(spark, folder, "noon_reports"))
