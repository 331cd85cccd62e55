"""Storage layout for job outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wakeledger.schemas import (
    BOILER_HISTORY,
    CONSUMPTION,
    CSV_RECORDS,
    DATE,
    INCREMENT,
    LEDGER,
    LINE_KEY,
    TEXT,
    extend_schema,
)
from wakeledger.sources.archive import Archive
from wakeledger.sources.commits import CommitLog
from wakeledger.sources.daily_table import DailyTable
from wakeledger.sources.exports import SUPERSEDED_FOLDER
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.history_table import HistoryTable
from wakeledger.sources.ingested_files import IngestedFiles
from wakeledger.sources.keyed_table import KeyedTable
from wakeledger.sources.markers import MarkerStore
from wakeledger.sources.monthly_export import MonthlyExport
from wakeledger.sources.run_log import RunLog
from wakeledger.sources.scratch import scratch_folder
from wakeledger.sources.versioned_table import VersionedTable


class Warehouse:
    """The tables of one deployment, stored under ``root`` (a path or URI on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.log = RunLog(spark, self.path("run_log"))
        self.archive = Archive(spark, self.path("archive"))
        self.markers = MarkerStore(spark, self.path("markers"))
        # Shared by the three tables that an adoption updates, so they can be committed atomically.
        self.commits = CommitLog(spark, self.path("commits"))

        self.increments = DailyTable(
            spark,
            self.path("increments"),
            extend_schema(INCREMENT, batch_date=DATE),
            file_format="csv",
            mirrors_input=True,
        )
        self.opening_history = VersionedTable(
            spark, self.path("opening_history"), self.commits
        )
        self.hours_history = VersionedTable(spark, self.path("hours_history"))
        self.closing_rows = VersionedTable(spark, self.path("hours_closing_rows"))
        self.hours_export = MonthlyExport(spark, self.export_path("hours_history"))
        self.current_reports = KeyedTable(
            spark, self.path("current_reports"), ["eventid"]
        )

        self.ledger = HistoryTable(
            spark, self.path("compliance_ledger"), LEDGER, self.commits
        )
        self.matrix_cells = VersionedTable(spark, self.path("matrix_cells"))
        self.missing_snapshots = DailyTable(
            spark, self.path("missing_snapshots"), day_column="snapshot_date"
        )
        self.roster_periods = VersionedTable(spark, self.path("roster_periods"))

        self.boiler_history = HistoryTable(
            spark, self.path("boiler_history"), BOILER_HISTORY, self.commits
        )
        self.clean_consumption = DailyTable(
            spark, self.path("clean_consumption"), mirrors_input=True
        )
        self.current_consumption = KeyedTable(
            spark, self.path("current_consumption"), LINE_KEY
        )
        self.ingested_consumption = IngestedFiles(
            spark, self.path("ingested_consumption")
        )
        self.daily_activity = DailyTable(spark, self.path("daily_activity"))
        self.invalid_consumption = DailyTable(
            spark,
            self.path("quarantine/invalid_consumption"),
            extend_schema(CONSUMPTION, bad_columns=TEXT),
        )
        self.keyless_consumption = DailyTable(
            spark, self.path("quarantine/keyless_consumption")
        )
        self.skipped_records = DailyTable(
            spark, self.path("quarantine/csv_records"), CSV_RECORDS
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for the application's lifetime."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def superseded(self) -> list[str]:
        """Return the paths of superseded export and table folders that no job will read again."""
        keyed_tables = self.current_consumption.versions, self.current_reports.versions
        merged_tables = *keyed_tables, self.roster_periods, self.matrix_cells
        history_tables = (
            self.ledger,
            self.boiler_history,
            self.hours_history,
            self.closing_rows,
        )
        superseded_exports = Folder(self.spark, self.export_path(SUPERSEDED_FOLDER))
        return [
            *map(superseded_exports.child, superseded_exports.names()),
            *(path for table in merged_tables for path in table.superseded()),
            *(path for table in history_tables for path in table.released()),
        ]

    def export_path(self, name: str) -> str:
        """Return the path of a CSV export."""
        return self.path(f"exports/{name}")
