"""Spark session setup for command-line runs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("wakeledger").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, get_local_mode_defaults(spark))
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def with_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply `set_defaults` for the duration of the ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for local mode, or an empty dict on a cluster.

    Spark's defaults assume a cluster, and storage where files are slow to list and open.
    """
    if not is_local_mode(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
