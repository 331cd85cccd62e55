"""Queries for the cylinder-oil extract and data quality checks on its source tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from wakeledger.plans import plausibility
from wakeledger.plans.reports import filter_by_event_type
from wakeledger.sources.exports import export_parquet
from wakeledger.sources.inputs import ReportDatabase
from wakeledger.sources.tables import read_table, read_tables
from wakeledger.sources.warehouse import Warehouse


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessels whose readings have the wrong unit or sign, or are ten times too high."""
    tables = read_tables(
        spark, folder, "noon_reports", "engine_info", "feed_rate", "consumption"
    )
    return plausibility.find_suspect_readings(*tables)
