"""Helpers for reading file streams and starting streaming queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wakeledger.session import set_defaults, get_local_mode_defaults

# Late rows are never dropped, so state is never evicted. RocksDB keeps it on disk, off the heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Return a streaming DataFrame over the files under ``path``, including subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.format(file_format).load(path)


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If omitted, the query processes
    all available data and stops. Settings already configured on the session are not overridden.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _settings_lock, _stream_defaults(spark):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Set streaming defaults temporarily, since a query copies the session config on startup."""
    state_conf = (
        {} if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) else ROCKSDB_STATE_SETTINGS
    )
    added_keys = set_defaults(spark, state_conf | get_local_mode_defaults(spark))
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
