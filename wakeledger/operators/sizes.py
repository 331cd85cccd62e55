"""Table size estimates and shuffle settings used to choose an execution strategy."""

from pyspark.sql import DataFrame, SparkSession

# Minimum size of a row in a broadcast hash table, regardless of compression on disk.
_BROADCAST_ROW_BYTES = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def is_within_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the estimated size and the row count are small enough to broadcast.

    `is_within_broadcast_threshold` alone is not enough: its estimate is based on file size, and
    a repetitive table can compress to less than a byte per row.
    """
    max_rows = _get_broadcast_threshold(df.sparkSession) // _BROADCAST_ROW_BYTES
    return is_within_broadcast_threshold(df) and df.count() <= max_rows


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
