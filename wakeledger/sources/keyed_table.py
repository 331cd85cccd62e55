"""Current-state tables that support upserts by writing only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from wakeledger.operators.skew import lookup_join
from wakeledger.sources.scratch import materialize
from wakeledger.sources.versioned_table import VersionedTable

_CHANGE_COLUMN = "_change_no"


class KeyedTable:
    """A merge-on-read table that exposes the latest row per key across numbered changes.

    Each change stores only its own rows, and readers deduplicate by key. Once ``compact_after``
    changes have accumulated, the next one compacts the table. Reusing a change number replaces
    that change, and a failed change is never visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self.versions = VersionedTable(spark, path)
        self._keys = keys
        self._compact_after = compact_after

    def snapshot(self) -> KeyedTable:
        """Return a snapshot of the table that rejects writes after a concurrent change."""
        pinned = copy(self)
        pinned.versions = self.versions.snapshot()
        return pinned

    def upsert(
        self, changes_df: DataFrame, change_number: int | None = None, **metadata: Any
    ) -> None:
        """Upsert rows, which must be unique by key. ``change_number`` defaults to the next one."""
        versions = self.versions.snapshot()
        change_number = (
            len(versions.labels()) if change_number is None else change_number
        )
        df = changes_df.withColumn(_CHANGE_COLUMN, lit(change_number).cast("bigint"))
        base_label = versions.label_before(_format_change_label(change_number))
        if base_label and versions.folder_count(base_label) >= self._compact_after:
            df = self._latest(versions.read(base_label).unionByName(df))
            base_label = None
        versions.publish(
            df, _format_change_label(change_number), extends=base_label, **metadata
        )

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns are pushed down to the scan."""
        return self._latest(self.versions.read()).drop(_CHANGE_COLUMN)

    def matching(self, keys: DataFrame, before: int | None = None) -> DataFrame | None:
        """Return the latest rows that match ``keys``, whose columns are a subset of the table key.

        Read the current state, or the state prior to change number ``before``. Return None if
        nothing had been written by then. The semi join is applied before deduplication.
        """
        labels = self.versions.labels()
        latest_label = max(
            (
                label
                for label in labels
                if before is None or label < _format_change_label(before)
            ),
            default=None,
        )
        if latest_label is None:
            return None
        distinct_keys_df = materialize(keys.distinct())
        matched_df = lookup_join(
            self.versions.read(latest_label),
            distinct_keys_df,
            keys.columns,
            "left_semi",
        )
        return self._latest(matched_df).drop(_CHANGE_COLUMN)

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest_values = (
            max_by(name, _CHANGE_COLUMN).alias(name) for name in value_columns
        )
        return df.groupBy(*self._keys).agg(*latest_values).select(df.columns)


def _format_change_label(change_number: int) -> str:
    return f"{change_number:012d}"
