"""Readers for the input tables, stored as ``<folder>/<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeledger.schemas import TABLES, check_schema
from wakeledger.sources.filesystem import Folder

# For Parquet tables that grow with every run: zstd compresses better than Spark's default codec.
STORE_OPTIONS = {"compression": "zstd"}
# For Parquet files that are only read in full. Dictionary encoding and statistics would take about
# a third of the write time, and zstd compresses the files just as well without them.
BULK_OPTIONS = {
    **STORE_OPTIONS,
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(TABLES[table]).parquet(f"{folder}/{table}.parquet")


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several tables with `read_table`."""
    return [read_table(spark, folder, table) for table in tables]


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with the merged schema of all its files."""
    return spark.read.option("mergeSchema", "true").parquet(f"{folder}/{table}.parquet")


def read_validated(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with `read_stored`, failing if any declared column is missing.

    Use this for data that will be persisted.
    """
    return check_schema(read_stored(spark, folder, table), table)


def scan_folders(parent: Folder, names: Sequence[str], schema: StructType) -> DataFrame:
    """Read the Parquet files in zero or more subfolders. Columns missing from a file are null."""
    if not names:
        return create_literal_df(parent.spark, [], schema)
    return parent.spark.read.schema(schema).parquet(*map(parent.child, names))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples, embedded in the plan so that its size is known."""
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
