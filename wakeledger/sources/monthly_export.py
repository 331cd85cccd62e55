"""Incremental CSV export of a long history in which only the latest months change."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from copy import copy
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, left, lit

from wakeledger.sources.commits import CommitConflict
from wakeledger.sources.csv_files import CSV_OPTIONS
from wakeledger.sources.exports import resolve_headers, move_to_superseded
from wakeledger.sources.filesystem import Folder, Journal

_UNDATED = "undated"
# Temporary partition column, randomized to avoid header collisions. Final folder names omit it.
_MONTH_COLUMN = f"month_{uuid.uuid4().hex}"
_MONTH_FOLDER_PATTERN = re.compile(rf"(?:\d{{4}}-\d\d|{_UNDATED})_[0-9a-f]{{32}}")


class MonthlyExport:
    """Sorted CSV files with headers, partitioned into ``yyyy-MM_<id>`` and ``undated_<id>`` folders.

    A month's files are immutable, so an update writes a new subfolder. The latest record in
    ``_manifest`` lists the current subfolders, making updates atomic for readers that use it.
    Superseded subfolders are then moved out, for readers that simply scan every file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._manifest = Journal(spark, self._folder.child("_manifest"))
        self._read_manifest = self._manifest.last

    def snapshot(self) -> MonthlyExport:
        """Return a copy pinned to the current manifest, for writers that rely on its `source`."""
        pinned = copy(self)
        manifest = self._read_manifest()
        pinned._read_manifest = lambda: manifest
        return pinned

    def months(self) -> dict[str, str]:
        """Map each month to the path of its current folder, in month order."""
        month_folders = _get_month_folders(self._read_manifest())
        return {
            month: self._folder.child(name)
            for month, name in sorted(month_folders.items())
        }

    def source(self, header: Sequence[str]) -> str | None:
        """Return the source of the last export, or None unless it was written with ``header``."""
        manifest = self._read_manifest()
        return (
            manifest["source"]
            if manifest and manifest["header"] == list(header)
            else None
        )

    def replace_from(
        self,
        first_month: date,
        df: DataFrame,
        time_column: str,
        headers: Mapping[str, str],
        sort_columns: Sequence[str],
        source: str | None = None,
    ) -> None:
        """Overwrite the months from ``first_month`` onward, and the undated partition, with ``df``.

        Values in ``time_column`` must start with ``yyyy-MM`` when cast to string. If another
        writer commits first, `CommitConflict` is raised and that writer's export is kept.
        """

        def check_for_conflict(latest_manifest: dict | None) -> dict:
            if latest_manifest != base_manifest:
                raise CommitConflict(f"another writer has changed {self._folder.path}")
            return new_manifest

        base_manifest = self._read_manifest()
        header = resolve_headers(df, headers)
        month = coalesce(left(col(time_column).cast("string"), lit(7)), lit(_UNDATED))
        sorted_df = df.withColumn(_MONTH_COLUMN, month).orderBy(
            _MONTH_COLUMN, *map(asc_nulls_last, sort_columns)
        )
        cutoff_month = first_month.isoformat()[:7]
        month_folders = {
            month: name
            for month, name in _get_month_folders(base_manifest).items()
            if month < cutoff_month
        }
        new_manifest = {"months": month_folders, "header": header, "source": source}
        new_folders, listed_folders = set(), set()
        try:
            with self._folder.temporary("_draft") as temp_path:
                staging = Folder(self._folder.spark, f"{temp_path}/months")
                writer = sorted_df.toDF(*header, _MONTH_COLUMN).write.options(
                    **CSV_OPTIONS
                )
                writer.partitionBy(_MONTH_COLUMN).csv(staging.path)
                for partition in staging.names():
                    month = partition.removeprefix(f"{_MONTH_COLUMN}=")
                    month_folders[month] = f"{month}_{uuid.uuid4().hex}"
                    new_folders.add(month_folders[month])
                    staging.move(partition, self._folder.child(month_folders[month]))
            listed_folders = set(
                filter(_MONTH_FOLDER_PATTERN.fullmatch, self._folder.names())
            )
            self._manifest.update(check_for_conflict)
        finally:
            # Only a successful commit guarantees that no other writer can commit the listed folders.
            latest_manifest = self._manifest.last()
            for name in (
                listed_folders if latest_manifest == new_manifest else new_folders
            ) - set(_get_month_folders(latest_manifest).values()):
                self._set_aside(name)

    def _set_aside(self, name: str) -> None:
        """Move a subfolder to the superseded folder, tolerating concurrent cleanup by other writers."""
        try:
            move_to_superseded(self._folder, name, self._folder.parent())
        except (OSError, Py4JJavaError):
            if self._folder.holds(name):
                raise


def _get_month_folders(manifest: dict | None) -> dict[str, str]:
    return manifest["months"] if manifest else {}
