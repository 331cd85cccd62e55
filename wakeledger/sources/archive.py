"""Archive of the raw inputs consumed by each run."""

import math
from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, substring_index
from pyspark.sql.types import StructType

from wakeledger.functions.times import day_before, is_in_dates
from wakeledger.schemas import DATE, TABLES, TEXT, extend_schema
from wakeledger.sources.csv_records import decode_uri_escapes
from wakeledger.sources.daily_table import DailyTable
from wakeledger.sources.filesystem import Journal
from wakeledger.sources.tables import BULK_OPTIONS

SOURCE_FILE = "source_file"

# Each task sorts its rows by date before writing, and spills to disk well above this row count.
ROWS_PER_SORT = 1_000_000
# Enough passes for the largest file split that a task typically receives.
MAX_PASSES = 8


class Archive:
    """Raw input archive with one table per source, partitioned by ``archive_date``.

    ``archive_date`` is the day before the run that consumed the rows. Inputs are copied, not moved.
    A batch counts as consumed once its marker exists, and the marker is written only after the copy
    is complete. Rerunning a batch after its input has been deleted preserves the archived copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def store(
        self, source: str, rows: DataFrame, runs: Collection[date], row_count: int = 0
    ) -> None:
        """Archive the rows of ``runs`` with their source file names, and mark the runs consumed.

        If ``row_count`` exceeds what the tasks can sort in memory, the input is read in several
        passes, each covering a range of run dates. The output files are the same either way.
        """
        num_passes = _count_passes(rows, row_count)
        pass_dfs = (
            with_source_file(rows.filter(is_in_dates(chunk)))
            for chunk in _split_runs(runs, num_passes)
        )
        combined_df = reduce(DataFrame.union, pass_dfs)
        archive_df = combined_df.withColumn("archive_date", day_before("batch_date"))
        self._table(source).write(archive_df, _archive_dates(runs), clear_absent=False)
        self._marks(source).append(sorted(runs))

    def read(self, source: str, runs: Collection[date] | None = None) -> DataFrame:
        """Read the archived rows of a source, optionally filtered to the given runs."""
        return self._table(source).read(None if runs is None else _archive_dates(runs))

    def as_delivered(self, source: str, runs: Collection[date]) -> DataFrame:
        """Return the rows consumed by the given runs, without the archive metadata columns."""
        return self.read(source, runs).drop(SOURCE_FILE, "archive_date")

    def consumed(self, source: str) -> set[date]:
        """Return the dates of the runs that have been fully archived."""
        return {
            date.fromisoformat(run)
            for marker in self._marks(source).records()
            for run in marker
        }

    def _table(self, source: str) -> DailyTable:
        schema = extend_schema(
            TABLES.get(source, StructType()), source_file=TEXT, archive_date=DATE
        )
        path = f"{self.path}/{source}"
        return DailyTable(
            self.spark,
            path,
            schema,
            "archive_date",
            mirrors_input=True,
            options=BULK_OPTIONS,
        )

    def _marks(self, source: str) -> Journal:
        return Journal(self.spark, f"{self.path}/{source}/_consumed")


def with_source_file(rows: DataFrame) -> DataFrame:
    """Add a ``source_file`` column with each row's input file name, unless it already exists."""
    if SOURCE_FILE in rows.columns:
        return rows
    file_name = substring_index(input_file_name(), "/", -1)
    return rows.withColumn(SOURCE_FILE, decode_uri_escapes(file_name))


def _count_passes(rows: DataFrame, row_count: int) -> int:
    """Return the number of read passes needed to sort in memory, capped at ``MAX_PASSES``.

    The count is based on rows per task, so an input that just has more splits needs no more passes.
    """
    num_tasks = rows.sparkSession.sparkContext.defaultParallelism
    if row_count > num_tasks * ROWS_PER_SORT:
        num_tasks = max(num_tasks, rows.rdd.getNumPartitions())
    return min(math.ceil(row_count / (num_tasks * ROWS_PER_SORT)), MAX_PASSES)


def _split_runs(runs: Collection[date], count: int) -> list[list[date]]:
    """Split the sorted runs into up to ``count`` chunks of similar size, always at least one."""
    runs, count = sorted(set(runs)), max(1, min(count, len(runs)))
    return [
        runs[len(runs) * i // count : len(runs) * (i + 1) // count]
        for i in range(count)
    ]


def _archive_dates(runs: Collection[date]) -> set[date]:
    return {run - timedelta(days=1) for run in runs}
