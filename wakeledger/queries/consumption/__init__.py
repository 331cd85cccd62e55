"""Queries that load, validate and summarise the daily oil-consumption feed."""

from pyspark.sql import DataFrame, SparkSession
from wakeledger.jobs.merges import merge_consumption
from wakeledger.plans import volumes, voyages
from wakeledger.plans.consumption import get_invalid_rows
from wakeledger.sources.csv_files import CsvInput
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.layouts import DAILY_INPUT_LAYOUTS
from wakeledger.sources.tables import read_validated, read_table, read_tables
from wakeledger.sources.warehouse import Warehouse


def consumption_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the header and record structure of each delivered CSV file."""
    files = read_table(spark, folder, "consumption_files")
    return CsvInput.read(spark, files, DAILY_INPUT_LAYOUTS["consumption"]).verdicts()


def consumption_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows with all their failure reasons so that offices can resend them."""
    consumption = read_validated(spark, folder, "consumption")
    quarantine = Warehouse.temporary(spark).invalid_consumption
    quarantine.write(get_invalid_rows(consumption), distinct_days(consumption))
    return quarantine.read().select(
        "batch_date",
        "event_id",
        "imono",
        "machine_id",
        "oil_name",
        "event_datetime",
        "event_date",
        "bad_columns",
    )


def consumption_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily batches so that resent and corrected rows replace earlier versions."""
    warehouse = Warehouse.temporary(spark)
    consumption = read_validated(spark, folder, "consumption")
    run_dates = distinct_days(consumption)
    merge_consumption(warehouse, consumption, run_dates[:-1])
    return merge_consumption(warehouse, consumption, run_dates[-1:]).drop("batch_dates")


def distinct_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of voyage and vessel in the feed."""
    return voyages.distinct_voyages(read_table(spark, folder, "consumption"))


def voyages_without_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find each run's active voyages that have no consumption rows in that run."""
    return voyages.find_voyages_without_reports(
        *read_tables(spark, folder, "active_voyages", "consumption")
    )


def voyage_fuel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate oil consumption by voyage, machine and oil, deduplicating resent rows."""
    return voyages.summarise_fuel(read_table(spark, folder, "consumption"))


def fleet_activity_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct vessels, voyages and events per division and period from daily sketches."""
    consumption = read_table(spark, folder, "consumption")
    activity_table = Warehouse.temporary(spark).daily_activity
    activity_table.write(
        volumes.daily_activity(consumption), distinct_days(consumption)
    )
    return volumes.count_activity_by_period(activity_table.read())


def heavy_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter IMO numbers per feed, such as shared placeholders or excessive resends."""
    feeds = ("consumption", "noon_reports", "feed_rate")
    return volumes.find_heavy_hitters(
        {feed: read_table(spark, folder, feed) for feed in feeds}
    )


def stale_open_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Find open voyages with no reports for over three days, which have probably finished."""
    return voyages.find_stale_voyages(
        *read_tables(spark, folder, "active_voyages", "consumption")
    )
