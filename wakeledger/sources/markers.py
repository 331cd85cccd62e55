"""Marker files that signal that a batch is complete and ready to process."""

import json
import uuid
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeledger.schemas import RUN_MARKERS
from wakeledger.sources.daily_table import distinct_days
from wakeledger.sources.filesystem import Folder

CONTROL_FEED = "control"
INCREMENT_FEED = "increment"


class MarkerStore:
    """A folder of JSON Lines markers such as ``{"feed": "control", "batch_date": "2024-01-02"}``.

    Each write creates a new file, because a streaming file source does not detect modified files.
    Markers are never deleted, so any number of jobs can consume the same folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def announce(self, feed: str, runs: Collection[date]) -> None:
        """Mark batches as complete. Call this only after their data has been written."""
        now = datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="seconds")
        markers = (
            {"feed": feed, "batch_date": str(run), "arrived_at": now} for run in runs
        )
        lines = "".join(json.dumps(marker) + "\n" for marker in markers)
        self._folder.write_text(f"{feed}-{max(runs)}-{uuid.uuid4().hex}.json", lines)

    def announced(self, feed: str) -> list[date]:
        """Return the batch dates marked as complete for ``feed``."""
        if not self._folder.names():
            return []
        reader = self.spark.read.schema(RUN_MARKERS).option(
            "recursiveFileLookup", "true"
        )
        return list_marked_runs(reader.json(self.path), feed)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the markers for all feeds."""
        self._folder.create()
        reader = self.spark.readStream.schema(RUN_MARKERS).option(
            "recursiveFileLookup", "true"
        )
        return reader.json(self.path)


def list_marked_runs(markers_df: DataFrame, feed: str) -> list[date]:
    """Return the sorted, distinct batch dates that have a marker for ``feed``."""
    return distinct_days(markers_df.filter(col("feed") == feed))
