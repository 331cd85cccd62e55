"""Append-only Parquet sink for streaming micro-batches."""

import json
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wakeledger.sources.filesystem import Folder
from wakeledger.sources.tables import create_literal_df

_PART, _ONLY_PART = "part", "all"

# The (folder, compaction level) pairs of one partition, oldest first.
Folders = list[tuple[str, int]]


class AppendSink:
    """Append-only table, optionally partitioned by the date column ``by``.

    A micro-batch writes only the partitions it has rows for, and reads list only the requested
    partitions. When a partition has ``fan_in`` folders at the same compaction level, they are
    compacted into one, so both folder count and write amplification grow logarithmically.

    Each micro-batch commits by writing a manifest of the current folders under its batch ID. This
    makes appends idempotent when Spark replays the last batch with the same ID after a failure.
    """

    def __init__(
        self, spark: SparkSession, path: str, by: str | None = None, fan_in: int = 8
    ):
        self.spark = spark
        self.path = path
        self._by = by
        self._fan_in = fan_in
        self._manifests = Folder(spark, f"{path}/_manifests")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping it if it is already committed."""
        if _name(batch_id) in self._manifests.names():
            return
        parts: dict[str, Folders] = self._manifest(batch_id).get("parts", {})
        pending_df, level = df, 0
        while pending_df is not None:
            to_compact = []
            for part, folder in self._write(pending_df, batch_id).items():
                folders = parts.setdefault(part, [])
                folders.append((folder, level))
                if [lvl for _, lvl in folders[-self._fan_in :]] == [
                    level
                ] * self._fan_in:
                    to_compact += folders[-self._fan_in :]
                    del folders[-self._fan_in :]
            pending_df = self._scan(to_compact, df.schema) if to_compact else None
            level = level + 1
        manifest = {"schema": df.schema.jsonValue(), "parts": parts}
        self._manifests.write_text(_name(batch_id), json.dumps(manifest))

    def read(
        self, parts: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read partitions ``parts`` (default all), optionally only batch IDs below ``before``."""
        latest_manifest = self._manifest()
        if not latest_manifest:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        snapshot = (latest_manifest if before is None else self._manifest(before)).get(
            "parts", {}
        )
        selected_parts = snapshot if parts is None else map(str, parts)
        folders = [
            folder for part in selected_parts for folder in snapshot.get(part, [])
        ]
        return self._scan(folders, StructType.fromJson(latest_manifest["schema"]))

    def _write(self, df: DataFrame, batch_id: int) -> dict[str, str]:
        batch_dir = f"{batch_id:012d}-{uuid.uuid4().hex}"
        with_part_df = df.withColumn(
            _PART, col(self._by) if self._by else lit(_ONLY_PART)
        )
        output_df = with_part_df.hint("rebalance", _PART) if self._by else with_part_df
        output_df.write.partitionBy(_PART).parquet(f"{self.path}/{batch_dir}")
        part_dirs = Folder(self.spark, f"{self.path}/{batch_dir}").names()
        return {
            name.removeprefix(f"{_PART}="): f"{batch_dir}/{name}" for name in part_dirs
        }

    def _scan(self, folders: Folders, schema: StructType) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f, _ in folders)
        )

    def _manifest(self, before: int | None = None) -> dict:
        names = [
            name
            for name in self._manifests.names()
            if before is None or name < _name(before)
        ]
        return json.loads(self._manifests.read_text(names[-1])) if names else {}


def _name(batch_id: int) -> str:
    return f"{batch_id:012d}.json"
