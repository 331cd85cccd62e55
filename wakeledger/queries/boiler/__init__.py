"""Queries on auxiliary boiler and diesel generator use while a vessel is propelling."""

from pyspark.sql import DataFrame, SparkSession

from wakeledger.headers import BOILER_REPORT_HEADERS
from wakeledger.jobs.dashboards import export_boiler_history
from wakeledger.plans import boiler, generators
from wakeledger.plans.consumption import get_valid_rows
from wakeledger.plans.reports import filter_by_event_type
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.exports import export_csv, read_csv_export
from wakeledger.sources.tables import read_validated, read_table
from wakeledger.sources.warehouse import Warehouse


def boiler_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 15-column boiler consumption report, including the number of generators in use."""
    report = boiler.boiler_report(_load_boiler_history(spark, folder))
    path = Warehouse.temporary(spark).export_path("boiler_report")
    export_csv(report, path, BOILER_REPORT_HEADERS)
    return read_csv_export(spark, path, report.schema)


def boiler_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find boiler use in warm water at high engine output, where exhaust heat should suffice."""
    return boiler.filter_avoidable_use(read_table(spark, folder, "consumption"))


def boiler_use_by_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate boiler oil use by sea temperature, engine output and generators in use."""
    return boiler.aggregate_use_by_conditions(_load_boiler_history(spark, folder))


def boiler_top_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten vessels by boiler oil rate for each division and month."""
    return boiler.rank_top_consumers(_load_boiler_history(spark, folder))


def boiler_oil_per_propelling_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tonnes of boiler oil per propelling hour by vessel and month, using both feeds."""
    reports = filter_by_event_type(read_table(spark, folder, "noon_reports"))
    return boiler.compute_oil_per_propelling_hour(
        _load_boiler_history(spark, folder), reports
    )


def boiler_baseline_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vessel's baseline boiler rate and alert limit by iterative outlier clipping."""
    return boiler.compute_clipped_baselines(read_table(spark, folder, "consumption"))


def generator_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running hours per vessel and diesel generator to reveal uneven wear."""
    return generators.running_hours(
        get_valid_rows(read_table(spark, folder, "consumption"))
    )


def multi_generator_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a vessel ran two or more generators while propelling."""
    return generators.find_parallel_episodes(
        get_valid_rows(read_table(spark, folder, "consumption"))
    )


def avoidable_boiler_oil(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the tonnes of boiler oil that exhaust heat could have saved, by vessel and month."""
    return boiler.aggregate_monthly_oil(_load_boiler_history(spark, folder))


def _load_boiler_history(spark: SparkSession, folder: str) -> DataFrame:
    return boiler.boiler_history(read_table(spark, folder, "consumption"))
