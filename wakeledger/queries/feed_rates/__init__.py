"""Queries on cylinder-oil feed rates by vessel, engine type, load and time."""

from pyspark.sql import DataFrame, SparkSession

from wakeledger.plans import feed_rates
from wakeledger.plans.reports import filter_by_event_type
from wakeledger.sources.inputs import ReportDatabase
from wakeledger.sources.tables import read_table, read_tables


def feed_rate_nearest_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each report to its vessel's nearest reading within a 30-minute tolerance."""
    reports, readings = read_tables(spark, folder, "noon_reports", "feed_rate")
    return feed_rates.nearest_readings(filter_by_event_type(reports), readings)


def feed_rate_by_running_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate feed rates by engine type, cumulative propelling hours and engine load."""
    return feed_rates.aggregate_by_running_hours(
        ReportDatabase.from_folder(spark, folder)
    )


def feed_rate_fleet_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up feed rate and engine output by ownership, vessel kind and ship manager."""
    return feed_rates.compute_fleet_rollup(ReportDatabase.from_folder(spark, folder))


def feed_rate_trailing_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each vessel's daily feed rate with its trailing seven days and the seven before."""
    return feed_rates.compare_trailing_weeks(read_table(spark, folder, "feed_rate"))


def over_lubrication_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten vessels by feed rate for each engine type, alongside the peer median."""
    reports, *lookups = read_tables(
        spark, folder, "noon_reports", "feed_rate", "vessel_info"
    )
    return feed_rates.rank_over_lubricated_vessels(
        filter_by_event_type(reports), *lookups
    )


def feed_rate_vessel_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each vessel's effect on feed rate, controlling for engine load."""
    reports, *readings = read_tables(
        spark, folder, "noon_reports", "engine_info", "feed_rate"
    )
    return feed_rates.fit_vessel_effects(filter_by_event_type(reports), *readings)


def feed_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate feed-rate percentiles per engine type and month."""
    return feed_rates.compute_monthly_percentiles(
        *read_tables(spark, folder, "feed_rate", "vessel_info")
    )
