"""Operational queries for the daily jobs: full runs, restarts, compaction, archiving and logs."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeledger.concurrency import run_concurrently
from wakeledger.jobs.audit import GENERATOR_BOILER_JOB
from wakeledger.jobs.compaction import compact_stores
from wakeledger.jobs.snapshots import archive_inputs, archive_report
from wakeledger.plans import plausibility
from wakeledger.plans.boiler import BoilerFilter, Thresholds
from wakeledger.plans.history import import_history
from wakeledger.schemas import BOILER_HISTORY, FULL_HOURS_HISTORY
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.inputs import Deliveries
from wakeledger.sources.markers import CONTROL_FEED, INCREMENT_FEED
from wakeledger.sources.scratch import materialize
from wakeledger.sources.tables import read_validated, read_tables
from wakeledger.sources.warehouse import Warehouse


def raw_input_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each run's raw inputs under the previous day's date and return the stored counts."""
    archive = Warehouse.temporary(spark).archive
    sources = ("consumption", "roster", "active_voyages", "report_increments")
    archive_inputs(
        archive, {source: read_validated(spark, folder, source) for source in sources}
    )
    return archive_report(archive, sources)


def marker_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches without a marker, duplicate markers and markers without data."""
    markers, consumption, increments = read_tables(
        spark, folder, "run_markers", "consumption", "report_increments"
    )
    feeds = {CONTROL_FEED: consumption, INCREMENT_FEED: increments}
    return plausibility.find_marker_faults(markers, feeds)
