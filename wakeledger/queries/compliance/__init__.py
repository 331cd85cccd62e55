"""Queries on reporting compliance: whether vessels submitted their expected reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from wakeledger.jobs.dashboards import export_ledger, export_matrix
from wakeledger.jobs.merges import merge_rosters
from wakeledger.jobs.snapshots import snapshot_missing_reports
from wakeledger.plans import compliance, reporting
from wakeledger.plans.compliance import ComplianceMatrix
from wakeledger.plans.reports import filter_by_event_type
from wakeledger.plans.roster import find_roster_exceptions
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.tables import read_validated, read_table, read_tables
from wakeledger.sources.warehouse import Warehouse


def compliance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the missing-report matrix: one row per vessel, with ``ok`` or ``missing`` per date."""
    matrix = ComplianceMatrix.of(_load_ledger(spark, folder))
    export_matrix(Warehouse.temporary(spark), matrix)
    return matrix.summary()


def compliance_matrix_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Build the matrix for all roster vessels and calendar days, even those with no reports."""
    matrix = ComplianceMatrix.of(_load_ledger(spark, folder), dense=True)
    export_matrix(Warehouse.temporary(spark), matrix)
    return matrix.summary()


def compliance_missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matrix in long format, one row per cell, flagging the cells to highlight."""
    return ComplianceMatrix.of(_load_ledger(spark, folder)).long()


def missing_report_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and vessels by division in each pre-run snapshot of the missing-report table."""
    warehouse = Warehouse.temporary(spark)
    run_dates = distinct_days(read_table(spark, folder, "roster"))
    snapshot_missing_reports(warehouse, _load_ledger(spark, folder), run_dates)
    return (
        warehouse.missing_snapshots.read()
        .groupBy("snapshot_date", "division")
        .agg(count("*").alias("row_count"), count_distinct("imono").alias("vessels"))
    )


def missing_report_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vessel's streaks of consecutive days without a report."""
    return reporting.find_missing_streaks(
        *read_tables(spark, folder, "roster", "consumption")
    )


def division_compliance_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Count expected, on-time, late and missing reports per division and week."""
    return reporting.compute_weekly_punctuality(
        *read_tables(spark, folder, "roster", "consumption")
    )


def incomplete_machine_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find days that count as reported but lack a machine the vessel nearly always reports."""
    return reporting.find_missing_machines(read_table(spark, folder, "consumption"))


def cross_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessel-days in only one feed, which indicate delivery faults, not missed reports."""
    reports, consumption = read_tables(spark, folder, "noon_reports", "consumption")
    return reporting.find_unmatched_days(filter_by_event_type(reports), consumption)


def roster_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessels that report while not on the roster, or under a name that does not match it."""
    return find_roster_exceptions(*read_tables(spark, folder, "consumption", "roster"))


def roster_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of roster additions, removals, renames and division changes."""
    warehouse = Warehouse.temporary(spark)
    roster = read_validated(spark, folder, "roster")
    run_dates = distinct_days(roster)
    merge_rosters(warehouse, roster, run_dates[:-1])
    return merge_rosters(warehouse, roster, run_dates[-1:])


def machines_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count reported machines per run, vessel and day, including vessels not on the roster."""
    return compliance.machines_per_day(read_table(spark, folder, "consumption"))


def _load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return compliance.ledger(*read_tables(spark, folder, "consumption", "roster"))
