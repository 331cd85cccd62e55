"""Cumulative history tables to which each daily run appends its rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from wakeledger.columns import align_to_schema
from wakeledger.functions.times import is_in_dates
from wakeledger.sources.commits import TableChange, CommitLog, Transaction
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.tables import STORE_OPTIONS, scan_folders

# A run date, or None for imported rows that predate the first run, which no run can overwrite.
Run = date | None

_RUN, _NO_RUN = "stored_run", "adopted"


class HistoryTable:
    """A table of rows grouped by ``batch_date`` and stored in immutable Parquet folders.

    The commit log maps each run to its folder. A run writes only its own rows, which become
    visible on commit and replace any that the run wrote before. Columns are matched by header,
    and those missing from a run are null in its rows. Before the first commit, the table is empty
    and has ``declared_schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType,
        commit_log: CommitLog,
    ):
        self.path = path
        self.folder = Folder(spark, path)
        self._declared = declared_schema
        self._commits = commit_log

    def write(self, rows: DataFrame, runs: Collection[Run]) -> None:
        """Overwrite ``runs`` with ``rows``. Rows that belong to other runs are ignored."""
        with self._commits.transaction() as transaction:
            transaction.commit(self.draft(transaction, rows, runs).change())

    def draft(
        self, transaction: Transaction, rows: DataFrame, runs: Collection[Run]
    ) -> StagedWrite:
        """Stage the rows of ``runs``, with one partition per non-empty run.

        The staged write conflicts with a concurrent schema change, whose columns it would hide.
        """
        base_schema = self._schema()
        rows, schema = align_to_schema(rows, base_schema)
        folder_name = transaction.new_folder(self.folder, "runs")
        # Rebalancing coalesces small runs into few files and splits large ones across many tasks.
        rows = rows.filter(_run_filter(runs)).hint("rebalance", "batch_date")
        # Use a literal for a single run, so tasks can skip sorting by the partition column.
        partition_value = lit(run_label(*runs)) if len(runs) == 1 else run_labels()
        writer = rows.withColumn(_RUN, partition_value).write.options(**STORE_OPTIONS)
        writer.partitionBy(_RUN).parquet(self.folder.child(folder_name))
        partitions = self.folder.subfolder(folder_name).names()
        paths_by_label = {
            part.removeprefix(f"{_RUN}="): f"{folder_name}/{part}"
            for part in partitions
        }
        folders = {run: paths_by_label.get(run_label(run)) for run in runs}
        return StagedWrite(
            self, schema, folders, lambda: self._schema() not in (base_schema, schema)
        )

    def combine(
        self, transaction: Transaction, runs: Collection[date], num_files: int
    ) -> StagedWrite:
        """Stage a compaction of ``runs`` into ``num_files`` files, without a shuffle.

        The staged write conflicts with a rerun of any of them, whose old rows it would restore.
        """

        def has_conflict() -> bool:
            return get_run_folders(self.folders()) != source_folders

        get_run_folders = itemgetter(*runs)
        source_folders = get_run_folders(self.folders())
        folder_name = transaction.new_folder(self.folder, "combined")
        rows = self.read(runs)
        rows.coalesce(num_files).write.options(**STORE_OPTIONS).parquet(
            self.folder.child(folder_name)
        )
        return StagedWrite(
            self,
            rows.schema,
            dict.fromkeys(runs, folder_name),
            has_conflict,
            same_rows=True,
        )

    def read(self, runs: Collection[Run] | None = None) -> DataFrame:
        """Return all rows, or only those of the given runs."""
        requested_runs = defaultdict(set)
        written_runs = self._written()
        folders_by_exclusion = defaultdict(list)
        for run, folder in self.folders().items():
            if folder and (runs is None or run in runs):
                requested_runs[folder].add(run)
        # A compacted folder may also contain runs that were not requested or have since been rerun.
        for folder, folder_runs in requested_runs.items():
            folders_by_exclusion[frozenset(written_runs[folder] - folder_runs)].append(
                folder
            )
        schema = self._schema() or self._declared
        scans = [
            scan_folders(self.folder, folders, schema).filter(
                ~is_in_dates(sorted(excluded_runs))
            )
            for excluded_runs, folders in folders_by_exclusion.items()
        ]
        return reduce(DataFrame.union, scans or [scan_folders(self.folder, [], schema)])

    def days(self) -> list[date]:
        """Return the sorted dates of all runs that have ever written rows."""
        return sorted(filter(None, self.folders()))

    def folders(self) -> dict[Run, str | None]:
        """Map each run to its current subfolder, or to None if a rerun left it empty."""
        run_folders = {}
        for entry in self._entries():
            run_folders |= {
                run: folder
                for run, folder in _iter_run_folders(entry)
                if folder or run in run_folders
            }
        return run_folders

    def stamp(self, end_date: date) -> int:
        """Return a version that grows with each change to imported rows or runs up to ``end_date``."""
        return sum(
            any((run or end_date) <= end_date for run, _ in _iter_run_folders(entry))
            for entry in self._changes()
        )

    def released(self) -> list[str]:
        """Return the paths of folders that no longer contain any current rows."""
        excluded_folders = (
            name for entry in self._entries() for name in entry["held_back"]
        )
        unreferenced = {*self._written(), *excluded_folders} - set(
            self.folders().values()
        )
        return [self.folder.child(name) for name in sorted(unreferenced)]

    def _entries(self) -> list[dict]:
        return self._commits.entries(self.folder.name)

    def _changes(self) -> list[dict]:
        return [entry for entry in self._entries() if not entry["same_rows"]]

    def _schema(self) -> StructType:
        changes = self._changes()
        return StructType.fromJson(changes[-1]["schema"]) if changes else StructType()

    def _written(self) -> dict[str, set[Run]]:
        runs_by_folder = defaultdict(set)
        for run, folder in (
            pair for entry in self._entries() for pair in _iter_run_folders(entry)
        ):
            if folder:
                runs_by_folder[folder].add(run)
        return runs_by_folder


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to a history table but not yet committed, with the folder of each run."""

    history: HistoryTable
    schema: StructType
    folders: dict[Run, str | None]
    overtaken: Callable[[], bool]
    same_rows: bool = False

    def read(self) -> DataFrame:
        """Return the staged rows."""
        staged_folders = sorted(set(filter(None, self.folders.values())))
        return scan_folders(self.history.folder, staged_folders, self.schema)

    def change(self, excluded_runs: Collection[Run] = ()) -> TableChange:
        """Build the table change that commits the staged rows, except for ``excluded_runs``."""
        folders = {
            run_label(run): folder
            for run, folder in self.folders.items()
            if run not in excluded_runs
        }
        entry = {
            "schema": self.schema.jsonValue(),
            "folders": folders,
            "held_back": sorted(filter(None, map(self.folders.get, excluded_runs))),
            "same_rows": self.same_rows,
        }
        return TableChange(self.history.folder.name, entry, self.overtaken)


def run_label(run: Run) -> str:
    """Return the partition value that identifies a run in folder names."""
    return str(run or _NO_RUN)


def run_labels() -> Column:
    """Return a column with the `run_label` of each row."""
    return coalesce(col("batch_date").cast("string"), lit(_NO_RUN))


def _run_filter(runs: Collection[Run]) -> Column:
    date_filter = is_in_dates(filter(None, runs))
    return date_filter | col("batch_date").isNull() if None in runs else date_filter


def _iter_run_folders(entry: dict) -> Iterable[tuple[Run, str | None]]:
    for label, folder in entry["folders"].items():
        yield None if label == _NO_RUN else date.fromisoformat(label), folder
