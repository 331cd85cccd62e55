"""Versioned tables that a job can safely read and then replace."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from copy import copy
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wakeledger.sources.commits import (
    TableChange,
    CommitLog,
    Transaction,
    redone_if_overtaken,
)
from wakeledger.sources.filesystem import Folder
from wakeledger.sources.tables import scan_folders

ALL_ROWS = "true"

_SEPARATE_FLAG = "is_apart"


class NewVersion(NamedTuple):
    """A version's metadata and the SQL predicate for the rows it inherits from its base version."""

    notes: dict[str, Any]
    keeps: str = ALL_ROWS


class VersionedTable:
    """A Parquet table whose versions are identified by sortable labels, such as ISO dates.

    Overwriting files that the same job is reading would destroy them. Instead, each version is
    written to its own folder and then committed, either to ``_versions`` or to a ``commits`` log
    shared with other tables. Readers never see uncommitted versions, and a failed write leaves all
    earlier versions intact.

    Folders are immutable, so a version that ``extends`` another references its files instead of
    copying them. Use a `snapshot` when deriving a new version from data read from the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, commits: CommitLog | None = None
    ):
        self.path = path
        self._folder = Folder(spark, path)
        self._commits = commits or CommitLog(spark, f"{path}/_versions")
        self._visible_commits: int | None = None

    def snapshot(self) -> VersionedTable:
        """Return a view pinned to the table's current state, or ``self`` if already a snapshot.

        Later versions are visible only if published through the snapshot. If another writer has
        changed the table since, publishing raises `CommitConflict` to prevent a lost update.
        """
        if self._visible_commits is not None:
            return self
        pinned = copy(self)
        pinned._visible_commits = len(self._entries())
        return pinned

    def publish(
        self,
        rows: DataFrame,
        label: str,
        extends: str | None = None,
        apart: str | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Commit a version, replacing only one with the same label, and return the written rows.

        Rows matching the SQL predicate ``apart`` go to a separate folder that `read` can prune. In
        that case ``rows`` is evaluated twice, so it must be deterministic.
        """
        with self._commits.transaction() as transaction:
            new_folders = self._write(transaction, rows, label, apart)
            versions = {label: NewVersion(notes)}
            self._commit(
                transaction,
                self._change(rows.schema, versions, {label: new_folders}, extends),
            )
        return scan_folders(self._folder, list(new_folders), rows.schema)

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Publish ``rows`` as the next version of a table whose labels are sequence numbers."""
        table = self.snapshot()
        return table.publish(rows, table._next_label(), **notes)

    def replacement(self, transaction: Transaction, rows: DataFrame) -> TableChange:
        """Stage the next version like `replace`, and return the change for the caller to commit."""
        table = self.snapshot()
        label = table._next_label()
        new_folders = table._write(transaction, rows, label)
        return table._change(rows.schema, {label: NewVersion({})}, {label: new_folders})

    def publish_each(
        self,
        rows: DataFrame,
        label_column: str,
        versions: dict[str, NewVersion],
        extends: str,
    ) -> None:
        """Publish several versions in one pass, partitioning ``rows`` by ``label_column``."""
        with self._commits.transaction() as transaction:
            partitions = self._write_parts(
                transaction, [rows], max(versions), label_column
            )
            folders_by_label = {
                label: {folder: [ALL_ROWS]} for label, folder in partitions.items()
            }
            schema = rows.drop(label_column).schema
            self._commit(
                transaction, self._change(schema, versions, folders_by_label, extends)
            )

    @redone_if_overtaken
    def retain(self, count: int) -> None:
        """Expire all but the latest ``count`` versions, keeping any folders they still reference."""
        table = self.snapshot()
        if expired := table.labels()[:-count]:
            with self._commits.transaction() as transaction:
                table._commit(
                    transaction, table._entering({"versions": dict.fromkeys(expired)})
                )

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return sorted(self._versions())

    def label_before(self, label: str) -> str | None:
        """Return the highest label below ``label``, if any."""
        return max((other for other in self.labels() if other < label), default=None)

    def notes(self) -> dict[str, dict]:
        """Return the metadata of each committed version by label, oldest first."""
        return {
            label: version["notes"]
            for label, version in sorted(self._versions().items())
        }

    def all_notes(self) -> list[dict]:
        """Return the metadata of all versions, including replaced and expired ones."""
        return [version["notes"] for version in self._ever_entered()]

    def folder_count(self, label: str) -> int:
        """Return the number of separately written folders that a version references."""
        return len(
            {folder.partition("/")[0] for folder in self._version(label)["folders"]}
        )

    def superseded(self) -> list[str]:
        """Return the paths that the latest version does not reference."""
        return self._unneeded_by(self.labels()[-1:])

    def released(self) -> list[str]:
        """Return the paths that no retained version references."""
        return self._unneeded_by(self.labels())

    def read(
        self, label: str | None = None, skip: Callable[[list[str]], bool] | None = None
    ) -> DataFrame:
        """Read a version, by default the one with the highest label.

        ``skip`` receives the SQL predicates that all rows read from a folder satisfy, and returns
        True to prune that folder.
        """
        version = self._version(label)
        schema = StructType.fromJson(version["schema"])
        folders_by_predicate = defaultdict(list)
        for folder, predicates in version["folders"].items():
            if not (skip and skip(predicates)):
                folders_by_predicate[
                    " AND ".join(f"({predicate})" for predicate in predicates)
                ].append(folder)
        scans = [
            scan_folders(self._folder, folders, schema).filter(predicate)
            for predicate, folders in folders_by_predicate.items()
        ]
        return reduce(
            DataFrame.union, scans or [scan_folders(self._folder, [], schema)]
        )

    def _next_label(self) -> str:
        return f"{int(max(self.labels(), default=-1)) + 1:06d}"

    def _write(
        self,
        transaction: Transaction,
        rows: DataFrame,
        label: str,
        apart: str | None = None,
    ) -> dict[str, list[str]]:
        """Write ``rows`` and return a mapping of each new folder to the predicates its rows satisfy."""
        if apart:
            # Write each split with a literal partition value so that tasks skip sorting their rows.
            splits = {
                True: rows.filter(apart),
                False: rows.filter(f"({apart}) IS NOT TRUE"),
            }
            flagged_dfs = [
                df.withColumn(_SEPARATE_FLAG, lit(flag)) for flag, df in splits.items()
            ]
            partitions = self._write_parts(
                transaction, flagged_dfs, label, _SEPARATE_FLAG
            )
            return {
                name: [apart if flag == "true" else ALL_ROWS]
                for flag, name in partitions.items()
            }
        name = transaction.new_folder(self._folder, label)
        rows.write.parquet(self._folder.child(name))
        return {name: [ALL_ROWS]}

    def _write_parts(
        self, transaction: Transaction, dfs: list[DataFrame], label: str, column: str
    ) -> dict[str, str]:
        """Write ``dfs`` partitioned by ``column`` and return the folder for each partition value."""
        parent = transaction.new_folder(self._folder, label)
        for df in dfs:
            df.write.partitionBy(column).parquet(
                self._folder.child(parent), mode="append"
            )
        partition_names = self._folder.subfolder(parent).names()
        return {
            name.removeprefix(f"{column}="): f"{parent}/{name}"
            for name in partition_names
        }

    def _change(
        self,
        schema: StructType,
        versions: dict[str, NewVersion],
        folders_by_label: dict[str, dict[str, list[str]]],
        extends: str | None = None,
    ) -> TableChange:
        base_folders = self._version(extends)["folders"] if extends else {}
        entries = {}
        for label, (notes, base_filter) in versions.items():
            folders = {
                folder: sorted({*predicates, base_filter})
                for folder, predicates in base_folders.items()
            }
            entries[label] = {
                "folders": folders | folders_by_label.get(label, {}),
                "notes": notes,
            }
        return self._entering({"schema": schema.jsonValue(), "versions": entries})

    def _entering(self, entry: dict[str, Any]) -> TableChange:
        name = self._folder.name
        expected_commits = self._visible_commits
        return TableChange(
            name,
            entry,
            lambda: expected_commits not in (None, len(self._commits.entries(name))),
        )

    def _commit(self, transaction: Transaction, change: TableChange) -> None:
        transaction.commit(change)
        if self._visible_commits is not None:
            self._visible_commits += 1

    def _entries(self) -> list[dict]:
        return self._commits.entries(self._folder.name)[: self._visible_commits]

    def _unneeded_by(self, labels: list[str]) -> list[str]:
        versions = self._versions()
        referenced = {
            folder for label in labels for folder in versions[label]["folders"]
        }
        all_folders = {
            folder for version in self._ever_entered() for folder in version["folders"]
        }
        return [
            self._folder.child(folder) for folder in sorted(all_folders - referenced)
        ]

    def _ever_entered(self) -> list[dict]:
        entries = self._entries()
        return [
            version
            for entry in entries
            for version in entry["versions"].values()
            if version
        ]

    def _version(self, label: str | None) -> dict:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} has no complete version yet")
        if label and label not in versions:
            raise FileNotFoundError(f"{self.path} has no complete version {label}")
        return versions[label or max(versions)]

    def _versions(self) -> dict[str, dict]:
        latest = {
            label: version and version | {"schema": entry["schema"]}
            for entry in self._entries()
            for label, version in entry["versions"].items()
        }
        return {label: version for label, version in latest.items() if version}
